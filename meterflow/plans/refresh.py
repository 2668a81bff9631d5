"""Refresh: turn a delivery run into the served snapshot.

One refresh reads all slices of a run under the fixed raw schema, types it,
writes the fact bucketed and sorted by subscription, derives and writes both
resolvers as owner-keyed copies, and only then appends the publication row.
Until that row exists readers keep the previous version, so a failed refresh
leaves the old snapshot live.  Runs are refreshed in ascending run order, and
since the live version is the greatest ``(run_id, version)`` an older run
never displaces a newer one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.normalize import normalize_usage
from meterflow.plans.snapshot import TABLES, Snapshot, SnapshotStore, build_and_publish
from meterflow.schema import TYPED_USAGE_SCHEMA
from meterflow.session import by_run, side_by_side, written_once
from meterflow.sources.landing import data_files
from meterflow.sources.usage_text import accepted_records, classify_usage_lines, read_usage_text_files, rejected_lines

REPORT_COLUMNS = ["run_id", "fact_rows", "enrollment_pairs", "account_pairs"]


def refresh_run(store: SnapshotStore, raw_run: DataFrame, run_id: str, version: int | None = None) -> Snapshot:
    """Build and publish a version of ``run_id`` from its raw records, by default the next one."""
    return build_and_publish(store, normalize_usage(raw_run), run_id, version)


def refresh_report(snapshots: list[Snapshot]) -> DataFrame:
    """Rows and resolver pairs of each refreshed version, read from storage in one job."""
    store, versions = snapshots[0].store, [(s.run_id, s.version) for s in snapshots]
    tagged = reduce(DataFrame.unionAll, [store.stored_rows(t, versions).select("run_id", F.lit(t).alias("t")) for t in TABLES])
    return tagged.groupBy("run_id").agg(*[F.count(F.when(F.col("t") == t, 1)).alias(name) for t, name in zip(TABLES, REPORT_COLUMNS[1:])])


def refresh_runs(store: SnapshotStore, load_fact: Callable[[str], DataFrame], run_ids: list[str]) -> list[Snapshot]:
    """Refresh each run in ascending order; each publishes when complete.

    ``load_fact`` gives the typed fact of a run.  Several runs are written at
    once, but a run is published only after all runs before it, so a failed run
    leaves the one before it live.
    """
    def write(run_id: str) -> tuple[str, int]:
        version = store.next_version(run_id)
        store.write(load_fact(run_id), run_id, version)
        return run_id, version

    done = []
    for run_id, version in side_by_side(write, sorted(run_ids)):
        store.publish(run_id, version)
        done.append(store.snapshot(run_id, version))
    return done


def facts_by_run(raw: DataFrame) -> Callable[[str], DataFrame]:
    """The typed fact of each run in ``raw``, typed once and stored by run."""
    typed = by_run(normalize_usage(raw, keep=["run_id"]))
    return lambda run_id: typed.where(F.col("run_id") == run_id).select(*TYPED_USAGE_SCHEMA.names)


def refresh_runs_in_order(store: SnapshotStore, raw: DataFrame, run_ids: list[str]) -> list[Snapshot]:
    """Refresh runs from a table that holds the raw records of all of them.

    The runs are written together and then published one after another.
    """
    if not run_ids:
        return []
    latest = store.latest_versions()
    versions = {run_id: latest.get(run_id, 0) + 1 for run_id in sorted(run_ids)}
    typed = normalize_usage(raw.where(F.col("run_id").isin(run_ids)), keep=["run_id"])
    store.write_runs(written_once(typed, "typed-usage"), versions)
    for run_id, version in versions.items():
        store.publish(run_id, version)
    return [store.snapshot(run_id, version) for run_id, version in versions.items()]


def run_files(listing: DataFrame, run_id: str) -> list[str]:
    """Data files of one run from a landing listing (a run has a few hundred at most)."""
    return [r[0] for r in data_files(listing).where(F.col("run_id") == run_id).select("path").collect()]


def refresh_run_from_files(store: SnapshotStore, paths: list[str], run_id: str, quarantine: str) -> Snapshot:
    """Refresh a run straight from its delivered files.

    Every slice's files are read as text (unreadable files skipped), lines are
    parsed once under the fixed raw schema (the parsed lines are kept under
    ``quarantine/run_id=<id>/parsed`` so nothing is parsed twice), rejected
    lines are written to ``quarantine/run_id=<id>/lines``, and the accepted
    records are typed and published as a new version.
    """
    spark = store.spark
    classified = classify_usage_lines(read_usage_text_files(spark, paths))
    path = f"{quarantine.rstrip('/')}/run_id={run_id}"
    classified.write.mode("overwrite").parquet(f"{path}/parsed")
    parsed = spark.read.parquet(f"{path}/parsed")
    rejected_lines(parsed, keep=["file_path"]).write.mode("overwrite").parquet(f"{path}/lines")
    return refresh_run(store, accepted_records(parsed), run_id)
