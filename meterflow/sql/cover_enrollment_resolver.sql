-- The enrollment-keyed copy holds exactly the enrollment resolver.
SELECT DISTINCT EnrollmentId, SubscriptionId FROM fact
