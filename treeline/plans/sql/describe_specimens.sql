-- Per measurement column: count, mean, sample stddev, min, interpolated quartiles, max; NaN is missing.
WITH long AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (
  SELECT 'sepal_length' AS column_name, sepal_length AS value FROM specimens
  UNION ALL SELECT 'sepal_width' AS column_name, sepal_width AS value FROM specimens
  UNION ALL SELECT 'petal_length' AS column_name, petal_length AS value FROM specimens
  UNION ALL SELECT 'petal_width' AS column_name, petal_width AS value FROM specimens
)
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
