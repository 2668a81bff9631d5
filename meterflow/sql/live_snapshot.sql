-- The publication with the greatest run id, then the greatest version.
SELECT run_id, version, path FROM (SELECT DISTINCT * FROM snapshot_publications)
ORDER BY run_id DESC, version DESC LIMIT 1
