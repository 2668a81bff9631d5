-- Distinct account-to-subscription pairs, nulls included.
SELECT DISTINCT AccountId, SubscriptionId FROM fact
