-- Subscriptions holding at least 1 % of all fact rows, exact counts.
SELECT SubscriptionId, count(*) AS approx_rows FROM fact
WHERE SubscriptionId IS NOT NULL
GROUP BY SubscriptionId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)
