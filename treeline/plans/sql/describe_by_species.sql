-- describe_specimens per known label and measurement.
WITH lab0 AS (SELECT *, lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS label FROM specimens),
lab AS (SELECT label, sepal_length, sepal_width, petal_length, petal_width FROM lab0
        WHERE label IN ('alba', 'lutea', 'rubra', 'nivea')),
long AS (
  SELECT label, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (
  SELECT label, 'sepal_length' AS feature, sepal_length AS value FROM lab
  UNION ALL SELECT label, 'sepal_width' AS feature, sepal_width AS value FROM lab
  UNION ALL SELECT label, 'petal_length' AS feature, petal_length AS value FROM lab
  UNION ALL SELECT label, 'petal_width' AS feature, petal_width AS value FROM lab
)
)
SELECT label, feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY label, feature
