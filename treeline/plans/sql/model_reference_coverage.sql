-- Per UTC day of observation: rows whose own model reference resolves, and why the rest do not.
WITH r AS (
  SELECT observed_at, model_name,
    CASE WHEN regexp_full_match(model_selector, '[0-9]+')
         THEN (SELECT max(m.version) FROM model_versions m
               WHERE m.name = o.model_name AND m.version = TRY_CAST(o.model_selector AS BIGINT))
         ELSE (SELECT max(m.version) FROM model_versions m
               WHERE m.name = o.model_name AND m.stage = o.model_selector) END AS version
  FROM observations o WHERE observed_at IS NOT NULL
)
SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(version) AS resolved,
       count(*) FILTER (WHERE model_name IS NULL) AS no_model_name,
       count(*) FILTER (WHERE version IS NULL AND model_name IS NOT NULL) AS no_version,
       count(version) / count(*) AS share_resolved
FROM r GROUP BY ALL
