-- Request ids delivered more than once and whether the copies agree.
SELECT request_id, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
  count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) <= 1 AS same_body,
  count(DISTINCT client_id) AS clients
FROM scoring_requests GROUP BY request_id HAVING count(*) > 1
