-- Every registered version with the experiment, status and parameters of its run.
SELECT m.name, m.version, m.stage, m.run_id, m.created_at, r.experiment, r.status,
       r.params['criterion'] AS criterion, r.params['splitter'] AS splitter,
       r.run_id IS NOT NULL AS run_found
FROM model_versions m LEFT JOIN runs r ON r.run_id = m.run_id
