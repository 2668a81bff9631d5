-- The refreshed snapshot holds the newest run alone, typed.
SELECT {stored} FROM fact WHERE run_id = (SELECT max(run_id) FROM usage_records)
