-- Daily share of each prediction per model version used, on current observations.
WITH RECURSIVE
o AS (SELECT o0.rid, o0.* EXCLUDE (rid), o0.model_version AS version FROM (
         SELECT row_number() OVER () AS rid, ob.*,
           CASE WHEN regexp_full_match(ob.model_selector, '[0-9]+')
                THEN (SELECT max(m.version) FROM model_versions m
                      WHERE m.name = ob.model_name AND m.version = TRY_CAST(ob.model_selector AS BIGINT))
                ELSE (SELECT max(m.version) FROM model_versions m
                      WHERE m.name = ob.model_name AND m.stage = ob.model_selector) END AS model_version
         FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1) ob) o0),
t AS (SELECT DISTINCT model_name, version, node_id, left_child, right_child, feature, threshold, prediction
      FROM tree_nodes WHERE true),
walk AS (
  SELECT rid, 0 AS node, 0 AS depth FROM o WHERE model_version IS NOT NULL
  UNION ALL
  SELECT w.rid,
    CASE WHEN t.threshold IS NULL OR isnan(t.threshold) OR (CASE t.feature WHEN 'sepal_length' THEN o.sepal_length WHEN 'sepal_width' THEN o.sepal_width WHEN 'petal_length' THEN o.petal_length WHEN 'petal_width' THEN o.petal_width END) IS NULL OR isnan(CASE t.feature WHEN 'sepal_length' THEN o.sepal_length WHEN 'sepal_width' THEN o.sepal_width WHEN 'petal_length' THEN o.petal_length WHEN 'petal_width' THEN o.petal_width END) THEN -2
         WHEN (CASE t.feature WHEN 'sepal_length' THEN o.sepal_length WHEN 'sepal_width' THEN o.sepal_width WHEN 'petal_length' THEN o.petal_length WHEN 'petal_width' THEN o.petal_width END) <= t.threshold THEN t.left_child ELSE t.right_child END,
    w.depth + 1
  FROM walk w JOIN o ON o.rid = w.rid
  JOIN t ON t.node_id = w.node AND t.left_child <> -1 AND t.model_name = o.model_name AND t.version = o.version
),
done AS (
  SELECT w.rid, CASE WHEN w.node = -2 THEN NULL ELSE w.node END AS leaf,
         CASE WHEN w.node = -2 THEN NULL ELSE w.depth END AS depth, t.prediction
  FROM walk w JOIN o ON o.rid = w.rid
  LEFT JOIN t ON t.node_id = w.node AND t.model_name = o.model_name AND t.version = o.version
  WHERE w.node = -2 OR t.left_child = -1
),
scored AS (
  SELECT CAST(o.observed_at AT TIME ZONE 'UTC' AS DATE) AS day, o.model_name, o.model_version, d.prediction
  FROM o LEFT JOIN done d ON d.rid = o.rid
  WHERE o.model_version IS NOT NULL AND o.observed_at IS NOT NULL
),
counts AS (SELECT day, model_name, model_version, prediction, count(*) AS n FROM scored GROUP BY ALL)
SELECT day, model_name, model_version, prediction, n,
       n / sum(n) OVER (PARTITION BY day, model_name, model_version) AS share
FROM counts
