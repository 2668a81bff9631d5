-- All runs appended by name: the typed fact with its run id in front.
SELECT run_id, {stored} FROM fact
