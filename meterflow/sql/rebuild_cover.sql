-- After the rebuild, the copy holds exactly the latest run's typed rows.
SELECT {stored} FROM fact WHERE run_id = (SELECT max(run_id) FROM usage_records)
