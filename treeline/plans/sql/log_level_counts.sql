-- Distinct events per app, normalised level and UTC day.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM log_events),
n AS (SELECT app, nullif(upper(trim(level, ' ' || chr(9) || chr(10) || chr(13))), '') AS level,
             CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS day FROM e)
SELECT app, level, day, count(*) AS events FROM n GROUP BY ALL
