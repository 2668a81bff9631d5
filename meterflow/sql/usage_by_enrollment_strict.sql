-- Rows recorded under enrollment 69999999 with a subscription.
SELECT {served} FROM fact WHERE EnrollmentId = 69999999 AND SubscriptionId IS NOT NULL
