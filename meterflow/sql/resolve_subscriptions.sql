-- Subscriptions seen under enrollment 69999999.
SELECT DISTINCT SubscriptionId FROM fact WHERE EnrollmentId = 69999999 AND SubscriptionId IS NOT NULL
