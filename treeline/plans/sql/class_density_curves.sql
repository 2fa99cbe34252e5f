-- Gaussian kernel density per canonical label and measurement on a 100-point grid (Scott's bandwidth).
WITH lab AS (SELECT lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))  AS species, * EXCLUDE (species) FROM specimens),
ok AS (SELECT * FROM lab WHERE species IS NOT NULL AND species <> ''),
long AS (
  SELECT species, 'sepal_length' AS feature, sepal_length AS value FROM ok
  UNION ALL SELECT species, 'sepal_width', sepal_width FROM ok
  UNION ALL SELECT species, 'petal_length', petal_length FROM ok
  UNION ALL SELECT species, 'petal_width', petal_width FROM ok
),
vals AS (SELECT * FROM long WHERE isfinite(value)),
stats AS (
  SELECT species, feature, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
  FROM vals GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
bw AS (SELECT *, s * pow(n, -0.2) AS h FROM stats),
grid AS (
  SELECT species, feature, n, h, k AS point, (lo - 3 * h) + k * (((hi + 3 * h) - (lo - 3 * h)) / 99) AS x
  FROM bw, range(0, 100) r(k)
)
SELECT g.species, g.feature, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-pow((g.x - v.value) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) / any_value(g.n) AS density
FROM grid g JOIN vals v ON v.species = g.species AND v.feature = g.feature
GROUP BY g.species, g.feature, g.point, g.x
