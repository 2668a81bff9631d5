"""Spark-native ingest and extract engine for metered billing usage.

Raw usage deliveries (runs of JSON lines) become a typed fact table that is
published as versioned Parquet snapshots clustered by subscription.  Requests
for all usage of an enrollment, account or subscription are answered in
batches or streams, delivered as bounded JSON chunks with a status per request
and an audit trail.  Every step is a DataFrame or Structured Streaming job.
"""

__version__ = "0.1.0"
