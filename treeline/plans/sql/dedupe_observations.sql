-- The latest delivery of each observation.
SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1
