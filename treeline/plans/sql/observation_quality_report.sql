-- Per measurement: rows, nulls, NaNs, infinities, non-positive and usable values.
SELECT column_name, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value IS NOT NULL AND isnan(value)) AS nans,
  count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND isinf(value)) AS infinite,
  count(*) FILTER (WHERE isfinite(value) AND value <= 0) AS non_positive,
  count(*) FILTER (WHERE isfinite(value) AND value > 0) AS usable
FROM (
  SELECT 'sepal_length' AS column_name, sepal_length AS value FROM observations
  UNION ALL SELECT 'sepal_width' AS column_name, sepal_width AS value FROM observations
  UNION ALL SELECT 'petal_length' AS column_name, petal_length AS value FROM observations
  UNION ALL SELECT 'petal_width' AS column_name, petal_width AS value FROM observations
)
GROUP BY column_name
