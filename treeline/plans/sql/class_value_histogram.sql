-- 20 equal-width petal_length bins shared by all labels.
WITH lab AS (SELECT lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS species, petal_length AS v FROM specimens),
ok AS (SELECT * FROM lab WHERE species IS NOT NULL AND species <> '' AND v IS NOT NULL AND isfinite(v)),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM ok),
binned AS (
  SELECT species, CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INTEGER), 19) END AS bin,
         lo, CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 20 END AS w
  FROM ok, b
)
SELECT species, bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, count(*) AS n
FROM binned GROUP BY species, bin, lo, w
