-- Arrival lag per UTC day of observation.
WITH o AS (
  SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us(loaded_at) - epoch_us(observed_at)) / 1e6 AS lag
  FROM observations WHERE observed_at IS NOT NULL
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       max(lag) AS max_lag_s, avg(lag) AS mean_lag_s
FROM o GROUP BY day
