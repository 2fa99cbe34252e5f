-- Each specimen with its canonical label and first failing check.
WITH lab AS (SELECT *, lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS label FROM specimens)
SELECT sepal_length, sepal_width, petal_length, petal_width, species, label,
  CASE WHEN label IS NULL OR label = '' THEN 'missing_label'
       WHEN label NOT IN ('alba', 'lutea', 'rubra', 'nivea') THEN 'unknown_label'
       WHEN sepal_length IS NULL OR isnan(sepal_length) OR sepal_width IS NULL OR isnan(sepal_width)
         OR petal_length IS NULL OR isnan(petal_length) OR petal_width IS NULL OR isnan(petal_width) THEN 'missing_value'
       WHEN NOT (isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)) THEN 'non_finite'
       WHEN sepal_length <= 0 OR sepal_width <= 0 OR petal_length <= 0 OR petal_width <= 0 THEN 'non_positive'
  END AS reason
FROM lab
