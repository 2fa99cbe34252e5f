-- The version each (name, stage) reference resolves to.
SELECT name, stage, max(version) AS latest_version, count(*) AS versions,
       arg_max(created_at, version) AS latest_created_at
FROM model_versions GROUP BY name, stage
