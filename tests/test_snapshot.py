"""Snapshot versions: publish last, pin one version, rewrite in place, survive leftovers."""

import os

import pytest
from pyspark.sql import functions as F

from meterflow.operators.lookup import usage_by_subscription
from meterflow.operators.normalize import normalize_usage
from meterflow.operators.routing import route_requests
from meterflow.plans import layout as L
from meterflow.plans.publication import live_snapshot, publication_replay
from meterflow.plans.refresh import refresh_runs
from meterflow.plans.snapshot import PublishedVersionError, SnapshotStore, build_and_publish
from meterflow.session import configure
from meterflow.sources.tables import read_table
from tests.compare import data_dir, rows_of_spark


@pytest.fixture()
def raw(spark):
    return read_table(spark, data_dir("sf0.001"), "usage_records")


def test_unpublished_version_is_invisible(spark, raw, scratch_dir):
    store = SnapshotStore(spark, scratch_dir, parts=8, resolver_buckets=4)
    runs = sorted(r[0] for r in raw.select("run_id").distinct().collect())
    first, last = runs[0], runs[-1]
    build_and_publish(store, normalize_usage(raw.where(F.col("run_id") == first)), first)
    store.write(normalize_usage(raw.where(F.col("run_id") == last)), last, 1)
    assert store.live() == (first, 1)
    store.publish(last, 1)
    assert store.live() == (last, 1)
    with pytest.raises(PublishedVersionError):
        store.write(normalize_usage(raw), last, 1)
    # An older run published late never displaces a newer one.
    build_and_publish(store, normalize_usage(raw.where(F.col("run_id") == first)), first)
    assert store.live() == (last, 1)
    pinned = store.pin()
    assert pinned.fact.count() == raw.where(F.col("run_id") == last).count()


def test_failed_run_leaves_the_one_before_live(spark, raw, scratch_dir):
    store, fact = SnapshotStore(spark, scratch_dir, resolver_buckets=2), normalize_usage(raw)
    facts = {"a": fact.limit(5), "b": fact.limit(6), "d": fact.limit(7)}  # run c fails
    with pytest.raises(KeyError):
        refresh_runs(store, facts.__getitem__, ["d", "c", "b", "a"])
    assert store.live() == ("b", 1) and store.pin().fact.count() == 6
    assert len(os.listdir(f"{store.version_path('b', 1)}/fact")) < 5  # few rows take few folders


def test_rewrite_replaces_and_leftovers_are_overwritten(spark, raw, scratch_dir):
    path = os.path.join(scratch_dir, "cover")
    os.makedirs(path)
    with open(os.path.join(path, "part-99999-leftover.parquet"), "w") as fh:
        fh.write("left by an interrupted build")  # made up for the test
    name = L.table_name(scratch_dir, "fact", "t")
    fact = normalize_usage(raw)
    L.cover_usage(fact, name, path, 8)
    L.cover_usage(fact, name, path, 8)
    assert spark.table(name).count() == raw.count()


def _scan_rows(df) -> int:
    """Rows the file scan produced while running ``df``."""
    df.collect()

    def walk(p):
        yield p
        it = p.children().iterator()
        while it.hasNext():
            yield from walk(it.next())

    plan = df._jdf.queryExecution().executedPlan()
    return sum(n.metrics().apply("numOutputRows").value() for n in walk(plan) if "Scan" in n.nodeName())


def test_lookup_reads_one_partition(spark, raw, scratch_dir):
    store = SnapshotStore(spark, scratch_dir, parts=8, resolver_buckets=4)
    snap = build_and_publish(store, normalize_usage(raw), "r")
    wanted = usage_by_subscription(snap.fact, 2000000000)
    part_rows = (snap.fact.select(F.pmod(F.hash("SubscriptionId"), F.lit(8)).alias("b"))
                   .where(F.col("b") == F.pmod(F.hash(F.lit(2000000000).cast("bigint")), F.lit(8))).count())
    spark.conf.set("spark.sql.parquet.filterPushdown", "false")
    try:
        read = _scan_rows(wanted)
    finally:
        spark.conf.set("spark.sql.parquet.filterPushdown", "true")
    assert 0 < read == part_rows < snap.fact.count()


def test_views_visible_from_other_sessions(spark, raw, scratch_dir):
    store = SnapshotStore(spark, scratch_dir, parts=4, resolver_buckets=2)
    build_and_publish(store, normalize_usage(raw), "r")
    views = store.register_views("r", 1)
    assert spark.newSession().table(f"global_temp.{views['fact']}").count() == raw.count()


def test_publication_replay(spark):
    log = spark.createDataFrame(
        [("2020010100", 1, "p1", "2020-01-01 01:00:00"), ("2020010104", 1, "p2", "2020-01-01 05:00:00"),
         ("2020010100", 2, "p3", "2020-01-01 06:00:00"), ("2020010104", 1, "p2", "2020-01-01 05:00:00")],
        "run_id string, version long, path string, published_at string").withColumn(
        "published_at", F.col("published_at").cast("timestamp"))
    rows = [(r.run_id, r.version, r.live_run_id, r.live_version, r.displaced)
            for r in publication_replay(log).orderBy("published_at").collect()]
    assert rows == [("2020010100", 1, "2020010100", 1, True), ("2020010104", 1, "2020010104", 1, True),
                    ("2020010100", 2, "2020010104", 1, False)]
    assert [tuple(r) for r in live_snapshot(log).collect()] == [("2020010104", 1, "p2")]


def test_layout_checks_detect_disorder(spark, raw, scratch_dir):
    fact = normalize_usage(raw)
    good, bad = os.path.join(scratch_dir, "good"), os.path.join(scratch_dir, "bad")
    L.write_clustered(fact, good, 4)
    fact.repartition(3).write.parquet(bad)
    ok = L.ingest_order_violations(L.read_with_position(spark, good))
    assert ok.agg(F.sum("out_of_order")).first()[0] == 0
    assert L.partitions_per_subscription(L.read_with_position(spark, good)).where("partitions > 1").count() == 0
    messy = L.ingest_order_violations(L.read_with_position(spark, bad))
    assert messy.agg(F.sum("out_of_order")).first()[0] > 0
    assert L.partitions_per_subscription(L.read_with_position(spark, bad)).where("partitions > 1").count() > 0


def _few_and_many(spark, raw):
    """Made-up requests: for 3 subscriptions, and for 5,000 of which most are unknown."""
    known = [r[0] for r in normalize_usage(raw).select("SubscriptionId").dropna().distinct().orderBy("SubscriptionId")
             .limit(3).collect()]
    return known, known + list(range(1, 4998))


def test_batches_read_the_partitions_they_need(spark, raw, scratch_dir):
    configure(spark)
    fact = normalize_usage(raw)
    snap = build_and_publish(SnapshotStore(spark, scratch_dir, parts=32, resolver_buckets=2), fact, "r")
    few, many = _few_and_many(spark, raw)
    answers = []
    for ids in (few, many):
        asked = spark.createDataFrame([(1, i, f"q{i}", "SubscriptionId", str(s)) for i, s in enumerate(ids)],
                                      "poll_id long, msg_no int, RequestId string, RequestIdentityType string, Id string")
        stored = route_requests(asked, snap.fact, snap.enrollments, snap.accounts)
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert "dynamicpruning" in plan.lower()
        assert sum("FileScan" in line and "subscription_part_of_32" in line for line in plan.splitlines()) == 1
        plain = route_requests(asked, fact, snap.enrollments, snap.accounts)
        assert rows_of_spark(stored) == rows_of_spark(plain)
        answers.append(stored.count())
    assert answers[0] == answers[1] > 0


def test_cache_keeps_the_live_version(spark, raw, scratch_dir):
    store = SnapshotStore(spark, scratch_dir, parts=4, resolver_buckets=2)
    for run in ("a", "b"):
        build_and_publish(store, normalize_usage(raw), run)
    store.cache(("a", 1))
    store.cache(("b", 1), retire=("a", 1))
    for table in ("fact", "enrollment_resolver", "account_resolver"):
        assert spark.catalog.isCached(store.name(table, "b", 1)) and not spark.catalog.isCached(store.name(table, "a", 1))
    spark.catalog.clearCache()


def test_expired_versions_are_removed_by_their_writer(spark, raw, scratch_dir):
    store = SnapshotStore(spark, scratch_dir, parts=2, resolver_buckets=2)
    fact = normalize_usage(raw).limit(20)
    for run in ("a", "b", "c", "d"):
        build_and_publish(store, fact, run)
    pinned = store.version_path("a", 1)
    other = SnapshotStore(spark, scratch_dir, parts=2, resolver_buckets=2)
    for s, left in ((other, "abcd"), (store, "acd"), (store, "acd")):
        states = {r.run_id: r.state for r in s.expire([pinned]).collect()}
        assert states == {"a": "pinned", "b": "expired", "c": "previous", "d": "live"}
        assert [r for r in "abcd" if os.path.exists(store.version_path(r, 1))] == list(left)
