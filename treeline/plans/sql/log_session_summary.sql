-- Per logging session: app, events, errors, span and null messages.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM log_events)
SELECT session_id, min(app) AS app, count(*) AS events,
  count(*) FILTER (WHERE upper(trim(level, ' ' || chr(9) || chr(10) || chr(13))) IN ('ERROR', 'CRITICAL')) AS errors,
  min(logged_at) AS first_at, max(logged_at) AS last_at,
  count(*) FILTER (WHERE message IS NULL) AS null_messages
FROM e GROUP BY session_id
