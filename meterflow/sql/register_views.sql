-- Row counts of the three registered tables, as any session sees them.
SELECT 'fact' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'enrollment_resolver', count(*) FROM (SELECT DISTINCT EnrollmentId, SubscriptionId FROM fact)
UNION ALL SELECT 'account_resolver', count(*) FROM (SELECT DISTINCT AccountId, SubscriptionId FROM fact)
