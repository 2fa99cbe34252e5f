-- Per caller: first-delivery delays from sending to receipt, their median and 95th percentile, and the late share.
WITH f AS (SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
d AS (SELECT client_id, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM f)
SELECT client_id, count(*) AS requests, quantile_cont(delay, 0.5) AS p50_s, quantile_cont(delay, 0.95) AS p95_s,
       avg(CASE WHEN delay > 86400 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY client_id
