-- Finished runs of registered models' experiments that registered no version.
SELECT run_id, experiment, start_time FROM runs
WHERE status = 'FINISHED'
  AND experiment IN (SELECT '/Experiments/' || name FROM model_versions)
  AND run_id NOT IN (SELECT run_id FROM model_versions)
