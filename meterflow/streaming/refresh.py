"""Delivery runs as a stream: one refresh per run, in run order.

A run is refreshed only once it is complete, so the stream consumes explicit
run-ready rows (``run_id``), for instance written by the job that watches the
landing area, rather than raw files that could publish half a run.  Each
micro-batch refreshes its runs in ascending order.  A run already published is
skipped on replay, so restarting from the checkpoint neither skips nor repeats
runs, and a run interrupted before publishing is rebuilt from scratch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.normalize import normalize_usage
from meterflow.plans.refresh import refresh_report, refresh_runs
from meterflow.plans.snapshot import SnapshotStore
from meterflow.session import checkpoint_dir

READY_SCHEMA = "run_id string"


def published_runs(store: SnapshotStore) -> DataFrame:
    return store.publications().select("run_id").distinct()


def start_refresh_stream(spark: SparkSession, ready_landing: str, store: SnapshotStore,
                         load_run: Callable[[str], DataFrame], checkpoint: str, max_files_per_trigger: int = 1,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Refresh every run announced under ``ready_landing``.

    ``load_run(run_id)`` returns the raw usage records of one run.
    """
    checkpoint_dir(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds a few announcements, so its run ids are few.
        announced = [r[0] for r in batch.select("run_id").where(F.col("run_id").isNotNull())
                     .distinct().orderBy("run_id").collect()]
        done = {r[0] for r in published_runs(store).where(F.col("run_id").isin(announced)).collect()} if announced else set()
        refresh_runs(store, lambda run_id: normalize_usage(load_run(run_id)), [r for r in announced if r not in done])

    stream = (spark.readStream.schema(READY_SCHEMA).format("parquet")
              .option("maxFilesPerTrigger", max_files_per_trigger).load(ready_landing))
    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def files_loader(spark: SparkSession, listing: DataFrame) -> Callable[[str], DataFrame]:
    """``load_run`` for delivered files: a run's data files from the landing listing,
    read as text (unreadable files skipped) and parsed under the fixed raw schema."""
    from meterflow.plans.refresh import run_files
    from meterflow.sources.usage_text import accepted_records, classify_usage_lines, read_usage_text_files

    def load(run_id: str) -> DataFrame:
        return accepted_records(classify_usage_lines(read_usage_text_files(spark, run_files(listing, run_id))))

    return load


def refreshed_runs_report(store: SnapshotStore) -> DataFrame:
    """What each published run's latest version holds (rows and resolver pairs)."""
    latest = (store.publications().groupBy("run_id").agg(F.max("version").alias("version"))
              .orderBy("run_id").collect())
    return refresh_report([store.snapshot(r["run_id"], int(r["version"])) for r in latest])
