-- The account-keyed copy holds exactly the account resolver.
SELECT DISTINCT AccountId, SubscriptionId FROM fact
