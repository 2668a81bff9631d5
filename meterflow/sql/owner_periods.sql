-- Periods of use per subscription and owner: one ends where others used the subscription before the owner's next day.
WITH days AS (
  SELECT DISTINCT SubscriptionId, EnrollmentId, AccountId, UsageDatedt AS day FROM fact
  WHERE SubscriptionId IS NOT NULL AND EnrollmentId IS NOT NULL AND AccountId IS NOT NULL AND UsageDatedt IS NOT NULL
), before AS (
  SELECT *, lag(day) OVER (PARTITION BY SubscriptionId, EnrollmentId, AccountId ORDER BY day) AS last_used FROM days
), starts AS (
  SELECT *, last_used IS NULL OR EXISTS (
    SELECT 1 FROM days o WHERE o.SubscriptionId = b.SubscriptionId AND o.day > b.last_used AND o.day < b.day) AS starts
  FROM before b
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY SubscriptionId, EnrollmentId, AccountId ORDER BY day) AS period FROM starts
)
SELECT SubscriptionId, EnrollmentId, AccountId, min(day) AS first_day, max(day) AS last_day, count(*) AS usage_days
FROM numbered GROUP BY SubscriptionId, EnrollmentId, AccountId, period
