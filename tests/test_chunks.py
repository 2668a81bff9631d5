"""Chunking: exact sizes, every row once, independent of sharding."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from meterflow.operators.resolvers import account_resolver, enrollment_resolver
from meterflow.operators.routing import route_requests
from meterflow.schema import SERVED_COLUMNS, TYPED_USAGE_SCHEMA
from meterflow.session import checkpoint_dir

SIZES = {0: [], 1: [1], 5000: [5000], 5001: [5000, 1], 12001: [5000, 5000, 2001]}


def _routed(spark, n_rows, n_messages):
    types = {f.name: f.dataType for f in TYPED_USAGE_SCHEMA.fields}
    base = spark.range(n_rows).select(
        (F.col("id") % n_messages).cast("int").alias("msg_no"),
        # Repeated rows on purpose: chunks must still hold each copy once.
        (F.col("id") % 7).alias("SubscriptionId"), F.col("id").alias("BillableItemId"))
    cols = [F.lit(1).cast("bigint").alias("poll_id"), "msg_no", F.concat(F.lit("q"), F.col("msg_no")).alias("RequestId")]
    cols += [F.col(c) if c in ("SubscriptionId",) else
             (F.col("BillableItemId") % 3).alias(c) if c == "BillableItemId" else
             F.lit(None).cast(types[c]).alias(c) for c in SERVED_COLUMNS]
    return base.select(*cols)


def _stored_bytes(spark) -> int:
    folder = checkpoint_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def test_rows_of_a_large_subscription_are_joined_in_several_tasks(spark):
    fact = _routed(spark, 7000, 1).drop("poll_id", "msg_no", "RequestId").withColumn(
        "SubscriptionId", F.when(F.col("SubscriptionId") > 0, F.lit(1)).cast("bigint"))
    # Made-up requests: two for the subscription that has most rows.
    messages = spark.createDataFrame([(1, 1, "a", "1"), (1, 2, "b", "1")], "poll_id long, msg_no int, RequestId string, Id string").withColumn(
        "RequestIdentityType", F.lit("SubscriptionId"))
    routed = route_requests(messages, fact, enrollment_resolver(fact), account_resolver(fact), few_pairs=0, rows_per_task=200)
    by_task = routed.groupBy(F.spark_partition_id(), "msg_no").count().collect()
    assert sum(r["count"] for r in by_task) == 12_000 and max(r["count"] for r in by_task) < 2_000
