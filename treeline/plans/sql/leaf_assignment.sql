-- The leaf of petal_tree v11 each current observation reaches.
WITH RECURSIVE
o AS (SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)),
t AS (SELECT DISTINCT model_name, version, node_id, left_child, right_child, feature, threshold, prediction
      FROM tree_nodes WHERE model_name = 'petal_tree' AND version = 11),
walk AS (
  SELECT rid, 0 AS node, 0 AS depth FROM o
  UNION ALL
  SELECT w.rid,
    CASE WHEN t.threshold IS NULL OR isnan(t.threshold) OR (CASE t.feature WHEN 'sepal_length' THEN o.sepal_length WHEN 'sepal_width' THEN o.sepal_width WHEN 'petal_length' THEN o.petal_length WHEN 'petal_width' THEN o.petal_width END) IS NULL OR isnan(CASE t.feature WHEN 'sepal_length' THEN o.sepal_length WHEN 'sepal_width' THEN o.sepal_width WHEN 'petal_length' THEN o.petal_length WHEN 'petal_width' THEN o.petal_width END) THEN -2
         WHEN (CASE t.feature WHEN 'sepal_length' THEN o.sepal_length WHEN 'sepal_width' THEN o.sepal_width WHEN 'petal_length' THEN o.petal_length WHEN 'petal_width' THEN o.petal_width END) <= t.threshold THEN t.left_child ELSE t.right_child END,
    w.depth + 1
  FROM walk w JOIN o ON o.rid = w.rid
  JOIN t ON t.node_id = w.node AND t.left_child <> -1
),
done AS (
  SELECT w.rid, CASE WHEN w.node = -2 THEN NULL ELSE w.node END AS leaf,
         CASE WHEN w.node = -2 THEN NULL ELSE w.depth END AS depth, t.prediction
  FROM walk w JOIN o ON o.rid = w.rid
  LEFT JOIN t ON t.node_id = w.node
  WHERE w.node = -2 OR t.left_child = -1
)
SELECT o.obs_id, CAST(d.leaf AS INTEGER) AS leaf, CAST(d.depth AS INTEGER) AS depth, d.prediction
FROM o JOIN done d ON d.rid = o.rid
