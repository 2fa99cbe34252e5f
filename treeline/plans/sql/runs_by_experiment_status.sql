-- Runs per experiment and status, with start range and mean duration of ended runs.
SELECT experiment, status, count(*) AS runs, min(start_time) AS first_start, max(start_time) AS last_start,
       count(end_time) AS ended,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS mean_duration_s
FROM runs GROUP BY experiment, status
