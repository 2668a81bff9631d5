"""Owner lookups on hand-written rows: repeated keys, moved and null owners."""

import pytest
from pyspark.sql import functions as F

from meterflow.operators.lookup import usage_by_owner, usage_by_subscription
from meterflow.operators.resolvers import account_resolver, enrollment_resolver
from meterflow.operators.routing import request_row_counts, route_requests
from meterflow.schema import TYPED_USAGE_SCHEMA
from meterflow.sources.tables import spread

# (row, EnrollmentId, AccountId, SubscriptionId)
ROWS = [("a", 1, 10, 100), ("b", 1, 10, 100), ("c", 2, 20, 100), ("d", 1, 11, 101),
        ("e", 2, 20, 102), ("f", 1, 10, None), ("g", None, None, 101)]


@pytest.fixture()
def fact(spark):
    base = spark.createDataFrame(ROWS, "InstanceName string, EnrollmentId long, AccountId long, SubscriptionId long")
    cols = [F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in TYPED_USAGE_SCHEMA.fields]
    return base.select(*cols)


def _names(df):
    return sorted(r.InstanceName for r in df.collect())


def test_owner_lookups(fact):
    enr, acc = enrollment_resolver(fact), account_resolver(fact)
    assert enr.count() == 6 and acc.count() == 6
    assert _names(usage_by_owner(fact, enr, "EnrollmentId", 1)) == list("abcdg")
    assert _names(usage_by_owner(fact, enr, "EnrollmentId", 2)) == list("abce")
    assert _names(usage_by_owner(fact, acc, "AccountId", 10)) == list("abc")
    assert _names(usage_by_owner(fact, acc, "AccountId", 11)) == list("dg")
    assert _names(usage_by_owner(fact, enr, "EnrollmentId", 9)) == []
    assert _names(usage_by_owner(fact, enr, "EnrollmentId", 1, strict_owner=True)) == list("abd")
    assert _names(usage_by_subscription(fact, 102)) == ["e"]


def test_rows_of_one_subscription_stay_spread(spark, fact):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = usage_by_owner(fact, account_resolver(fact), "AccountId", 10, strict_owner=True)._jdf.queryExecution()
        assert "BroadcastHashJoin" in plan.executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spreading_follows_the_number_of_splits(spark):
    assert spread(spark.range(0, 100, 1, 3), 4).rdd.getNumPartitions() == 24
    assert spread(spark.range(0, 100, 1, 4), 4).rdd.getNumPartitions() == 4


def test_batch_routing_equals_single_lookups(spark, fact):
    msgs = spark.createDataFrame(
        [(1, 1, "q1", "EnrollmentId", "1"), (1, 2, "q2", "AccountId", "10"), (1, 3, "q3", "SubscriptionId", "102"),
         (1, 4, "q4", "enrollmentid", "1"), (1, 5, "q5", "AccountId", "1 OR 1=1"), (1, 6, "q6", "EnrollmentId", "9"),
         (2, 1, "q1", "EnrollmentId", "1")],
        "poll_id long, msg_no int, RequestId string, RequestIdentityType string, Id string").selectExpr(
        "*", "CAST(NULL AS STRING) AS ReportingIntervalStart", "CAST(NULL AS STRING) AS ReportingTimeIntervalType",
        "CAST(NULL AS STRING) AS ReportingIntervalDuration")
    routed = route_requests(msgs, fact, enrollment_resolver(fact), account_resolver(fact)).collect()
    per = {}
    for r in routed:
        per.setdefault((r.poll_id, r.msg_no), []).append(r.InstanceName)
    assert {k: sorted(v) for k, v in per.items()} == {
        (1, 1): list("abcdg"), (1, 2): list("abc"), (1, 3): ["e"], (2, 1): list("abcdg")}
    counts = {(r.poll_id, r.msg_no): r.row_count for r in
              request_row_counts(msgs, fact, enrollment_resolver(fact), account_resolver(fact)).collect()}
    assert counts == {(1, 1): 5, (1, 2): 3, (1, 3): 1, (1, 6): 0, (2, 1): 5}
