"""Erasing a subscription, renewing changed extracts, and which version answers a poll."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterflow.operators.audits import owner_periods
from meterflow.operators.normalize import normalize_usage
from meterflow.plans.renewal import renew_extracts
from meterflow.plans.service import live_versions, version_in_use
from meterflow.plans.snapshot import SnapshotStore, build_and_publish
from meterflow.sources.tables import read_table
from tests.compare import data_dir


@pytest.fixture()
def fact(spark):
    return normalize_usage(read_table(spark, data_dir("sf0.001"), "usage_records")).limit(200).cache()


def test_erased_subscription_leaves_no_file(spark, fact, scratch_dir):
    gone = fact.groupBy("SubscriptionId").count().where("SubscriptionId is not null").orderBy(F.desc("count")).first()
    store = SnapshotStore(spark, scratch_dir, parts=3, resolver_buckets=2)
    build_and_publish(store, fact, "2020010100")
    build_and_publish(store, fact.where(F.col("SubscriptionId") != gone[0]), "2020010200")
    untouched = store.version_path("2020010200", 1)
    assert store.erase_subscription(gone[0]) == {"2020010100": gone[1], "2020010200": 0}
    assert store.live() == ("2020010200", 1) and store.pin().path == untouched
    left = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/runs")
    assert left.where(F.col("SubscriptionId") == gone[0]).count() == 0
    assert store.snapshot("2020010100", 2).fact.count() == fact.count() - gone[1]
    with pytest.raises(AnalysisException):
        spark.read.parquet(store.version_path("2020010100", 1)).count()
    assert store.erase_subscription(gone[0]) == {"2020010100": 0, "2020010200": 0}


def test_erasure_takes_no_more_jobs_for_more_runs(spark, fact, scratch_dir):
    gone = fact.where("SubscriptionId is not null").first()["SubscriptionId"]
    rows = fact.where(F.col("SubscriptionId") == gone).count()
    jobs = {}
    for count in (2, 6):
        store = SnapshotStore(spark, f"{scratch_dir}/{count}", parts=2, resolver_buckets=2)
        runs = [f"202001010{n}" for n in range(count)]
        many = fact.select("*", F.explode(F.array(*[F.lit(r) for r in runs])).alias("run_id"))
        store.write_runs(many, dict.fromkeys(runs, 1))
        store.publish_runs(dict.fromkeys(runs, 1))
        spark.sparkContext.setJobGroup(f"erase-{count}", "erasure")
        assert store.erase_subscription(gone) == dict.fromkeys(runs, rows)
        jobs[count] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"erase-{count}"))
        assert store.pin().fact.count() == fact.count() - rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[6] <= jobs[2] + 2


def test_erasure_is_refused_where_files_cannot_be_removed(spark, fact, scratch_dir):
    build_and_publish(SnapshotStore(spark, scratch_dir, parts=2, resolver_buckets=2), fact, "2020010100")
    held = fact.where("SubscriptionId is not null").first()["SubscriptionId"]
    later = SnapshotStore(spark, scratch_dir, parts=2, resolver_buckets=2)
    with pytest.raises(PermissionError):
        later.erase_subscription(held)
    assert later.live() == ("2020010100", 1)


def test_poll_meets_the_version_of_its_time(spark):
    log = spark.sql("""SELECT * FROM VALUES ('b', 1L, 'p', timestamp '2020-01-02 00:00:00'), ('a', 9L, 'p', timestamp '2020-01-03 00:00:00'),
        ('b', 2L, 'p', timestamp '2020-01-04 00:00:00'), ('a', 1L, 'p', timestamp '2020-01-02 00:00:00') AS t(run_id, version, path, published_at)""")
    versions = live_versions(log)
    assert [(v.run_id, v.version) for v in versions] == [("b", 1), ("b", 2)]  # an older run never displaces a newer one
    polls = spark.sql("SELECT timestamp(d) AS at FROM VALUES ('2020-01-01'), ('2020-01-02'), ('2020-01-03 12:00:00'), ('2020-01-04') AS t(d)")
    assert [r[0] for r in polls.orderBy("at").select(version_in_use("at", versions)).collect()] == [0, 0, 0, 1]


def test_owner_returns_after_a_move(spark):
    days = [(1, 7, 70, "2020-01-01"), (1, 7, 70, "2020-01-04"), (1, 8, 80, "2020-01-05"), (1, 7, 70, "2020-01-05"), (1, 7, 70, "2020-01-07"),
            (1, 8, 80, "2020-01-06"), (1, 7, 70, "2020-01-07"), (1, None, 70, "2020-01-02"), (2, 8, 80, "2020-01-02")]
    fact = spark.createDataFrame(days, "SubscriptionId long, EnrollmentId long, AccountId long, day string").selectExpr("*", "date(day) AS UsageDatedt")
    got = sorted((r.SubscriptionId, r.EnrollmentId, r.first_day.day, r.last_day.day, r.usage_days) for r in owner_periods(fact.drop("day")).collect())
    assert got == [(1, 7, 1, 5, 3), (1, 7, 7, 7, 1), (1, 8, 5, 6, 2), (2, 8, 2, 2, 1)]
