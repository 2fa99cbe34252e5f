-- Observation rows that cannot be scored or placed in time, with the first failing check.
SELECT * FROM (
  SELECT obs_id, loaded_at,
    CASE WHEN sepal_length IS NULL OR isnan(sepal_length) OR sepal_width IS NULL OR isnan(sepal_width)
           OR petal_length IS NULL OR isnan(petal_length) OR petal_width IS NULL OR isnan(petal_width) THEN 'missing_value'
         WHEN NOT (isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)) THEN 'non_finite'
         WHEN sepal_length <= 0 OR sepal_width <= 0 OR petal_length <= 0 OR petal_width <= 0 THEN 'non_positive'
         WHEN observed_at IS NULL THEN 'missing_time'
         WHEN model_name IS NULL THEN 'missing_model'
    END AS reason
  FROM observations
) WHERE reason IS NOT NULL
