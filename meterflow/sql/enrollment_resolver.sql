-- Distinct enrollment-to-subscription pairs, nulls included.
SELECT DISTINCT EnrollmentId, SubscriptionId FROM fact
