"""Serving batches: replays, versions published between batches, failing sends."""

import json
import os

import pytest
from pyspark.sql import functions as F
from meterflow.operators.normalize import normalize_usage
from meterflow.operators.receipts import request_status
from meterflow.plans.snapshot import SnapshotStore, build_and_publish
from meterflow.sources.requests import decode_requests
from meterflow.sources.tables import read_table
from tests.compare import data_dir

# Made-up request polls for the test.
BODIES = [
    (11, '[{"RequestId":"s1","RequestIdentityType":"SubscriptionId","Id":"2000000000"},'
         '{"RequestId":"e1","RequestIdentityType":"EnrollmentId","Id":"69999999"},'
         '{"RequestId":"bad","RequestIdentityType":"Tenant","Id":"1"}]'),
    (12, "not json"),
]


@pytest.fixture()
def polls(spark):
    return spark.createDataFrame(BODIES, "poll_id long, body string").selectExpr(
        "poll_id", "timestamp'2020-01-20 00:00:00' AS received_at", "body")


@pytest.fixture()
def store(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "usage_records")
    s = SnapshotStore(spark, os.path.join(scratch_dir, "store"), parts=8, resolver_buckets=4)
    first = raw.agg(F.min("run_id")).first()[0]
    build_and_publish(s, normalize_usage(raw.where(F.col("run_id") == first)), first)
    return s


def test_largest_extract_is_known(store):
    snap = store.pin()
    rows = [r for r in snap.fact.select("SubscriptionId", "EnrollmentId", "AccountId").collect() if r.SubscriptionId is not None]
    of_owner = [sum(r.SubscriptionId in {o.SubscriptionId for o in rows if o[key] == owner} for r in rows)
                for key in range(3) for owner in {r[key] for r in rows} - {None}]
    assert snap.most_rows == max(of_owner) > 0
