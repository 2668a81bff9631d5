-- What each run's refresh builds: its rows and distinct resolver pairs.
SELECT r.run_id, r.fact_rows, e.enrollment_pairs, a.account_pairs
FROM (SELECT run_id, count(*) AS fact_rows FROM fact GROUP BY run_id) r
JOIN (SELECT run_id, count(*) AS enrollment_pairs FROM (SELECT DISTINCT run_id, EnrollmentId, SubscriptionId FROM fact) GROUP BY run_id) e USING (run_id)
JOIN (SELECT run_id, count(*) AS account_pairs FROM (SELECT DISTINCT run_id, AccountId, SubscriptionId FROM fact) GROUP BY run_id) a USING (run_id)
