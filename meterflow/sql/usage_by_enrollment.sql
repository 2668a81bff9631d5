-- All rows of every subscription seen under enrollment 69999999.
SELECT {served} FROM fact
WHERE SubscriptionId IN (SELECT SubscriptionId FROM fact WHERE EnrollmentId = 69999999 AND SubscriptionId IS NOT NULL)
