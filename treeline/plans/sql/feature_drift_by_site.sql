-- Per site and UTC month: each measurement's median over current observations against the clean specimens.
WITH cur AS (
  SELECT site_code, CAST(date_trunc('month', CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, * EXCLUDE (site_code)
  FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
  WHERE observed_at IS NOT NULL
),
cur_long AS (
  SELECT site_code, month, 'sepal_length' AS feature, sepal_length AS value FROM cur
  UNION ALL SELECT site_code, month, 'sepal_width', sepal_width FROM cur
  UNION ALL SELECT site_code, month, 'petal_length', petal_length FROM cur
  UNION ALL SELECT site_code, month, 'petal_width', petal_width FROM cur
),
clean AS (
  SELECT * FROM specimens
  WHERE lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))  IN ('alba', 'lutea', 'rubra', 'nivea')
    AND isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
    AND sepal_length > 0 AND sepal_width > 0 AND petal_length > 0 AND petal_width > 0
),
ref_long AS (
  SELECT 'sepal_length' AS feature, sepal_length AS value FROM clean
  UNION ALL SELECT 'sepal_width', sepal_width FROM clean
  UNION ALL SELECT 'petal_length', petal_length FROM clean
  UNION ALL SELECT 'petal_width', petal_width FROM clean
),
ref AS (SELECT feature, quantile_cont(value, 0.5) AS reference_median, stddev_samp(value) AS reference_stddev
        FROM ref_long GROUP BY feature),
now AS (SELECT site_code, month, feature, count(*) AS n, quantile_cont(value, 0.5) AS median
        FROM cur_long WHERE isfinite(value) AND value > 0 GROUP BY ALL)
SELECT now.site_code, now.month, now.feature, now.n, now.median, ref.reference_median, ref.reference_stddev,
       now.median - ref.reference_median AS shift,
       CASE WHEN ref.reference_stddev > 0 THEN (now.median - ref.reference_median) / ref.reference_stddev END AS shift_sd
FROM now JOIN ref USING (feature)
