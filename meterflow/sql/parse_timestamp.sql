-- Usage and ingest times as UTC instants.
SELECT minUsageTime, minVortexIngestTime, maxVortexIngestTime FROM fact
