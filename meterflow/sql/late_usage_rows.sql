-- Rows used 10 to 60 days before their run, per run and subscription.
SELECT run_id, SubscriptionId, count(*) AS late_rows, min(UsageDatedt) AS oldest_usage_date
FROM fact
WHERE datediff('day', UsageDatedt, TRY_CAST(substr(run_id, 1, 4) || '-' || substr(run_id, 5, 2) || '-' || substr(run_id, 7, 2) AS DATE))
  BETWEEN 10 AND 60
GROUP BY run_id, SubscriptionId
