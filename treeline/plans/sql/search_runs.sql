-- Runs of one experiment, newest first, parameters as columns.
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, run_id) AS INTEGER) AS position,
       run_id, status, start_time, end_time,
       params['criterion'] AS criterion, params['splitter'] AS splitter, params['max_depth'] AS max_depth
FROM runs WHERE experiment = '/Experiments/petal_tree'
