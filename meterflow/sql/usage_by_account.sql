-- All rows of every subscription seen under account 49999999.
SELECT {served} FROM fact
WHERE SubscriptionId IN (SELECT SubscriptionId FROM fact WHERE AccountId = 49999999 AND SubscriptionId IS NOT NULL)
