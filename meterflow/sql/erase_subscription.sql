-- Rows of subscription 2000000000 in each run, and what the run holds without them.
WITH kept AS (SELECT * FROM fact WHERE SubscriptionId IS DISTINCT FROM 2000000000)
SELECT run_id, (SELECT count(*) FROM fact f WHERE f.run_id = r.run_id AND f.SubscriptionId = 2000000000) AS removed_rows,
  (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id) AS fact_rows,
  (SELECT count(*) FROM (SELECT DISTINCT run_id, EnrollmentId, SubscriptionId FROM kept) k WHERE k.run_id = r.run_id) AS enrollment_pairs,
  (SELECT count(*) FROM (SELECT DISTINCT run_id, AccountId, SubscriptionId FROM kept) k WHERE k.run_id = r.run_id) AS account_pairs
FROM (SELECT DISTINCT run_id FROM fact) r
