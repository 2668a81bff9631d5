-- Rows recorded under account 49999999 with a subscription.
SELECT {served} FROM fact WHERE AccountId = 49999999 AND SubscriptionId IS NOT NULL
