-- Per app: distinct events, whether they are exported, and why not.
WITH a AS (SELECT app, count(DISTINCT event_id) AS events FROM log_events GROUP BY app)
SELECT a.app, a.events, t.app IS NOT NULL AND t.log_type IS NOT NULL AS exported,
  CASE WHEN t.app IS NULL THEN 'no_target' WHEN t.log_type IS NULL THEN 'no_log_type' END AS reason
FROM a LEFT JOIN log_targets t ON t.app = a.app
