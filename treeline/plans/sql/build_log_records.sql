-- One collector record per distinct event.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM log_events)
SELECT CAST(e.event_id AS VARCHAR) AS id, e.session_id AS tracker, e.level,
  CASE WHEN t.app IS NULL THEN '' ELSE t.category END AS category, e.message, e.app
FROM e LEFT JOIN log_targets t ON t.app = e.app
