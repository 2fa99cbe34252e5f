-- Each distinct (model_name, model_selector) of the observations with the version it resolves to.
WITH pairs AS (SELECT model_name, model_selector, count(*) AS rows FROM observations GROUP BY ALL),
stage AS (SELECT name, stage, max(version) AS version FROM model_versions GROUP BY ALL)
SELECT model_name, model_selector, version, version IS NOT NULL AS resolved, rows FROM (
  SELECT p.model_name, p.model_selector,
    CASE WHEN regexp_full_match(p.model_selector, '[0-9]+')
         THEN (SELECT max(m.version) FROM model_versions m
               WHERE m.name = p.model_name AND m.version = TRY_CAST(p.model_selector AS BIGINT))
         ELSE (SELECT s.version FROM stage s WHERE s.name = p.model_name AND s.stage = p.model_selector) END AS version,
    p.rows
  FROM pairs p)
