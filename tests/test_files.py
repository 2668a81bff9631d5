"""Reading delivery files: gzip parts, unreadable files skipped, landing listing."""

import gzip
import os

from meterflow.sources.landing import list_landing, run_manifest
from meterflow.sources.usage_text import classify_usage_lines, read_usage_text_files


def _land(root):
    good = os.path.join(root, "u1", "Slice=1", "RunId=2020010100")
    other = os.path.join(root, "u2", "Slice=2", "RunId=2020010100")
    os.makedirs(good)
    os.makedirs(other)
    # Made-up usage lines for the test; one is malformed on purpose.
    with gzip.open(os.path.join(good, "part-00000-c000.json.gz"), "wt", encoding="utf-8") as fh:
        fh.write('{"AccountId":"1","SubscriptionId":"7"}\n{"AccountId":"2"\n\n{"TotalCharges":"x"}\n')
    with open(os.path.join(other, "part-00001-c000.json.gz"), "w") as fh:
        fh.write("this file claims to be gzip but is not")
    with open(os.path.join(good, "_SUCCESS"), "w"):
        pass
    return [good, other]


def test_unreadable_file_is_skipped(spark, scratch_dir):
    dirs = _land(scratch_dir)
    lines = read_usage_text_files(spark, dirs)
    reasons = sorted(str(r["_reason"]) for r in classify_usage_lines(lines).collect())
    assert reasons == ["None", "bad_type", "blank", "not_object"]


def test_landing_listing_to_manifest(spark, scratch_dir):
    _land(scratch_dir)
    m = run_manifest(list_landing(spark, scratch_dir)).collect()
    assert [(r.run_id, r.slices, r.file_count) for r in m] == [("2020010100", [1, 2], 2)]


def test_refresh_from_landing_files(spark, scratch_dir):
    from pyspark.sql import functions as F

    from meterflow.operators.lookup import usage_by_owner
    from meterflow.plans.refresh import refresh_run_from_files, run_files
    from meterflow.plans.snapshot import SnapshotStore

    _land(scratch_dir)
    listing = list_landing(spark, scratch_dir)
    paths = run_files(listing, "2020010100")
    assert len(paths) == 2
    store = SnapshotStore(spark, f"{scratch_dir}/store", parts=4, resolver_buckets=2)
    snap = refresh_run_from_files(store, paths, "2020010100", f"{scratch_dir}/quarantine")
    assert store.live() == ("2020010100", 1)
    assert snap.fact.count() == 1 and snap.fact.first().SubscriptionId == 7
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine/run_id=2020010100/lines")
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_type", "not_object"]
    by_account = usage_by_owner(snap.fact, snap.accounts, "AccountId", 1)
    assert [r.SubscriptionId for r in by_account.select("SubscriptionId").collect()] == [7]
    assert snap.fact.where(F.col("AccountId") == 2).count() == 0


def test_refresh_stream_from_landing_files(spark, scratch_dir):
    from pyspark.sql import types as T

    from meterflow.plans.snapshot import SnapshotStore
    from meterflow.session import rows_frame
    from meterflow.streaming.refresh import files_loader, refreshed_runs_report, start_refresh_stream

    _land(scratch_dir)
    store = SnapshotStore(spark, f"{scratch_dir}/store", parts=4, resolver_buckets=2)
    ready = f"{scratch_dir}/ready"
    rows_frame(spark, [("2020010100",)], T.StructType([T.StructField("run_id", T.StringType())])) \
        .write.parquet(ready)
    load = files_loader(spark, list_landing(spark, scratch_dir))
    start_refresh_stream(spark, ready, store, load, f"{scratch_dir}/checkpoint").awaitTermination()
    start_refresh_stream(spark, ready, store, load, f"{scratch_dir}/checkpoint").awaitTermination()
    report = [tuple(r) for r in refreshed_runs_report(store).collect()]
    assert report == [("2020010100", 1, 1, 1)]
    assert store.publications().count() == 1
