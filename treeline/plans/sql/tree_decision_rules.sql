-- Every leaf of every stored tree with the rule that reaches it.
WITH RECURSIVE
n AS (SELECT DISTINCT model_name, version, node_id, left_child, right_child, feature, threshold, prediction FROM tree_nodes),
p AS (
  SELECT model_name, version, node_id, 0 AS depth, '' AS rule FROM n WHERE node_id = 0
  UNION ALL
  SELECT c.model_name, c.version, c.node_id, p.depth + 1,
         p.rule || CASE WHEN p.rule = '' THEN '' ELSE ' AND ' END || coalesce(s.feature, 'NULL') ||
         CASE WHEN c.node_id = s.left_child THEN ' <= ' ELSE ' > ' END || coalesce(CAST(s.threshold AS VARCHAR), 'NULL')
  FROM p JOIN n s ON s.model_name = p.model_name AND s.version = p.version AND s.node_id = p.node_id AND s.left_child <> -1
  JOIN n c ON c.model_name = p.model_name AND c.version = p.version AND c.node_id IN (s.left_child, s.right_child)
)
SELECT p.model_name, p.version, p.node_id, CAST(p.depth AS INTEGER) AS depth, n.prediction, p.rule
FROM p JOIN n USING (model_name, version, node_id) WHERE n.left_child = -1
