-- The typed fact with maxUsageTime parsed from its own text.
SELECT * FROM fact
