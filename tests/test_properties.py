"""Properties over random small facts: routing equals a brute-force model, whatever the partitioning."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.operators.resolvers import account_resolver, enrollment_resolver
from meterflow.operators.routing import request_row_counts, route_requests
from meterflow.schema import TYPED_USAGE_SCHEMA

small = st.one_of(st.none(), st.integers(1, 4))
fact_rows = st.lists(st.tuples(small, small, small), min_size=0, max_size=30)
kinds = st.sampled_from(["SubscriptionId", "AccountId", "EnrollmentId", "accountid", None])
requests = st.lists(st.tuples(kinds, st.sampled_from(["1", "2", "3", " 4 ", "x", None])), min_size=1, max_size=8)


def _fact(spark, rows, parts):
    base = spark.createDataFrame([(i, e, a, s) for i, (e, a, s) in enumerate(rows)],
                                 "BillableItemId long, EnrollmentId long, AccountId long, SubscriptionId long")
    cols = [F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in TYPED_USAGE_SCHEMA.fields]
    return base.select(*cols).repartition(parts)


def _messages(spark, reqs):
    rows = [(1, i + 1, f"q{i}", k, v, None, None, None) for i, (k, v) in enumerate(reqs)]
    return spark.createDataFrame(rows, "poll_id long, msg_no int, RequestId string, RequestIdentityType string, "
                                       "Id string, ReportingIntervalStart string, ReportingTimeIntervalType string, "
                                       "ReportingIntervalDuration string")


def _model(rows, reqs):
    out = Counter()
    for m, (kind, raw_id) in enumerate(reqs, start=1):
        if kind not in ("SubscriptionId", "AccountId", "EnrollmentId") or raw_id is None:
            continue
        try:
            rid = int(raw_id.strip(" "))
        except ValueError:
            continue
        col = {"EnrollmentId": 0, "AccountId": 1}.get(kind)
        subs = {rid} if col is None else {r[2] for r in rows if r[col] == rid and r[2] is not None}
        for i, r in enumerate(rows):
            if r[2] is not None and r[2] in subs:
                out[(m, i)] += 1
    return out


@settings(max_examples=15, deadline=None)
@given(fact_rows, requests, st.integers(1, 5))
def test_routing_matches_model(spark, rows, reqs, parts):
    fact = _fact(spark, rows, parts)
    msgs = _messages(spark, reqs)
    enr, acc = enrollment_resolver(fact), account_resolver(fact)
    routed = route_requests(msgs, fact, enr, acc)
    got = Counter((r.msg_no, r.BillableItemId) for r in routed.collect())
    assert got == _model(rows, reqs)
    counts = {r.msg_no: r.row_count for r in
              request_row_counts(msgs, fact, enr, acc).collect()}
    model = Counter(m for (m, _), n in _model(rows, reqs).items() for _ in range(n))
    assert {m: c for m, c in counts.items() if c} == dict(model)


@settings(max_examples=15, deadline=None)
@given(fact_rows, st.integers(1, 5))
def test_resolvers_are_distinct_pairs(spark, rows, parts):
    fact = _fact(spark, rows, parts)
    assert sorted(map(tuple, enrollment_resolver(fact).collect()), key=repr) == sorted({(e, s) for e, _, s in rows}, key=repr)
    assert sorted(map(tuple, account_resolver(fact).collect()), key=repr) == sorted({(a, s) for _, a, s in rows}, key=repr)
