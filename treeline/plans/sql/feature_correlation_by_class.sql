-- Pearson correlation of each measurement pair within each known label, over clean rows.
WITH clean AS (
  SELECT lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS label, * EXCLUDE (species) FROM specimens
  WHERE lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('alba', 'lutea', 'rubra', 'nivea')
    AND isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
    AND sepal_length > 0 AND sepal_width > 0 AND petal_length > 0 AND petal_width > 0
),
pairs AS (
  SELECT label, 'sepal_length' AS x_feature, 'sepal_width' AS y_feature, sepal_length AS x, sepal_width AS y FROM clean
  UNION ALL SELECT label, 'sepal_length', 'petal_length', sepal_length, petal_length FROM clean
  UNION ALL SELECT label, 'sepal_length', 'petal_width', sepal_length, petal_width FROM clean
  UNION ALL SELECT label, 'sepal_width', 'petal_length', sepal_width, petal_length FROM clean
  UNION ALL SELECT label, 'sepal_width', 'petal_width', sepal_width, petal_width FROM clean
  UNION ALL SELECT label, 'petal_length', 'petal_width', petal_length, petal_width FROM clean
)
SELECT label, x_feature, y_feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS r
FROM pairs GROUP BY ALL
