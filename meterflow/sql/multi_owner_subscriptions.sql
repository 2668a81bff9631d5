-- Subscriptions with more than one distinct non-null enrollment or account.
SELECT SubscriptionId, count(DISTINCT EnrollmentId) AS enrollment_count, count(DISTINCT AccountId) AS account_count
FROM fact WHERE SubscriptionId IS NOT NULL
GROUP BY SubscriptionId
HAVING count(DISTINCT EnrollmentId) > 1 OR count(DISTINCT AccountId) > 1
