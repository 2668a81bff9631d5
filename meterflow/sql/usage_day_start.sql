-- maxUsageTime is midnight of the typed usage date.
SELECT UsageDatedt, maxUsageTime FROM fact
