-- Each subscription (null is one group) lies in exactly one partition.
SELECT SubscriptionId, count(*) AS row_count, CAST(1 AS BIGINT) AS partitions FROM fact GROUP BY SubscriptionId
