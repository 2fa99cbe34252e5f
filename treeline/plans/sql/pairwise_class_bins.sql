-- Joint 10x10 bin counts of every measurement pair per canonical label.
WITH lab AS (SELECT lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS species, * EXCLUDE (species) FROM specimens),
ok AS (SELECT * FROM lab WHERE species IS NOT NULL AND species <> ''),
b AS (
  SELECT min(CASE WHEN isfinite(sepal_length) THEN sepal_length END) AS lo1, max(CASE WHEN isfinite(sepal_length) THEN sepal_length END) AS hi1,
         min(CASE WHEN isfinite(sepal_width) THEN sepal_width END) AS lo2, max(CASE WHEN isfinite(sepal_width) THEN sepal_width END) AS hi2,
         min(CASE WHEN isfinite(petal_length) THEN petal_length END) AS lo3, max(CASE WHEN isfinite(petal_length) THEN petal_length END) AS hi3,
         min(CASE WHEN isfinite(petal_width) THEN petal_width END) AS lo4, max(CASE WHEN isfinite(petal_width) THEN petal_width END) AS hi4
  FROM ok
),
binned AS (
  SELECT species,
    CASE WHEN isfinite(sepal_length) THEN CASE WHEN hi1 = lo1 THEN 0 ELSE least(CAST(floor((sepal_length - lo1) / ((hi1 - lo1) / 10)) AS INTEGER), 9) END END AS b1,
    CASE WHEN isfinite(sepal_width) THEN CASE WHEN hi2 = lo2 THEN 0 ELSE least(CAST(floor((sepal_width - lo2) / ((hi2 - lo2) / 10)) AS INTEGER), 9) END END AS b2,
    CASE WHEN isfinite(petal_length) THEN CASE WHEN hi3 = lo3 THEN 0 ELSE least(CAST(floor((petal_length - lo3) / ((hi3 - lo3) / 10)) AS INTEGER), 9) END END AS b3,
    CASE WHEN isfinite(petal_width) THEN CASE WHEN hi4 = lo4 THEN 0 ELSE least(CAST(floor((petal_width - lo4) / ((hi4 - lo4) / 10)) AS INTEGER), 9) END END AS b4
  FROM ok, b
),
pairs AS (
  SELECT species, 'sepal_length' AS x_feature, 'sepal_width' AS y_feature, b1 AS x_bin, b2 AS y_bin FROM binned
  UNION ALL SELECT species, 'sepal_length', 'petal_length', b1, b3 FROM binned
  UNION ALL SELECT species, 'sepal_length', 'petal_width', b1, b4 FROM binned
  UNION ALL SELECT species, 'sepal_width', 'petal_length', b2, b3 FROM binned
  UNION ALL SELECT species, 'sepal_width', 'petal_width', b2, b4 FROM binned
  UNION ALL SELECT species, 'petal_length', 'petal_width', b3, b4 FROM binned
)
SELECT species, x_feature, y_feature, x_bin, y_bin, count(*) AS n
FROM pairs WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL
GROUP BY ALL
