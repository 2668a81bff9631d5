"""Refreshing and serving side by side, replayed from what arrived.

Runs are published while polls come in.  Each poll is answered from the version
that was live when it was received, whatever has been published since.  Polls that
came before the first version wait for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.plans.publication import publication_replay
from meterflow.plans.refresh import facts_by_run
from meterflow.plans.serve import STATUS_COLUMNS, read_served, serve_batch
from meterflow.plans.snapshot import SnapshotStore
from meterflow.session import side_by_side

ANSWER_COLUMNS = ["poll_id", "msg_no", "RequestId", "run_id", "version", "status", "reason", "row_count"]


@dataclass(frozen=True)
class LiveVersion:
    """A version and the Unix time in microseconds from which readers used it."""

    since: int
    run_id: str
    version: int


def live_versions(log: DataFrame) -> list[LiveVersion]:
    """The versions that readers used, in order.  The log has one row per refresh."""
    replay = publication_replay(log).groupBy(F.unix_micros("published_at").alias("since")).agg(
        F.max(F.struct("live_run_id", "live_version")).alias("live")).orderBy("since").collect()
    found: list[LiveVersion] = []
    for since, (run_id, version) in replay:
        if not found or (found[-1].run_id, found[-1].version) != (run_id, version):
            found.append(LiveVersion(since, run_id, version))
    return found


def version_in_use(received_at: Column | str, versions: list[LiveVersion]) -> Column:
    """The position in ``versions`` of the one that was live at a time, the first one for earlier times."""
    starts = F.array(*[F.lit(v.since) for v in versions])
    return F.greatest(F.size(F.filter(starts, lambda s: s <= F.unix_micros(received_at))) - 1, F.lit(0))


def serve_while_refreshing(store: SnapshotStore, raw: DataFrame, log: DataFrame, polls: DataFrame, out: str) -> DataFrame | None:
    """Answer every poll from the version that was live when it arrived; None if nothing was ever published.

    ``log`` tells which run was published when, and ``raw`` holds the runs' usage
    records; publications of runs without records are ignored.  In order of time,
    each version that a poll meets is built, published once it is complete, and
    then serves its polls as one batch, with chunks, statuses and an audit trail
    under ``out``, while later versions are built.  A version that no poll meets is
    not built.
    """
    versions = live_versions(log.join(raw.select("run_id").distinct(), "run_id", "left_semi"))
    if not versions:
        return None
    placed = polls.withColumn("_version", version_in_use("received_at", versions))
    met = sorted(r[0] for r in placed.select("_version").distinct().collect())
    load_fact = facts_by_run(raw.where(F.col("run_id").isin([versions[at].run_id for at in met])))

    def build(at: int) -> tuple[int, str, int, bool]:
        run_id, version = versions[at].run_id, versions[at].version
        is_new = not store.is_published(run_id, version)
        if is_new:
            store.write(load_fact(run_id), run_id, version)
        return at, run_id, version, is_new

    def published() -> Iterator[tuple[int, str, int]]:
        for at, run_id, version, is_new in side_by_side(build, met):
            if is_new:
                store.publish(run_id, version)
            yield at, run_id, version

    def answer(live: tuple[int, str, int]) -> None:
        at, *version = live
        serve_batch(store.spark, placed.where(F.col("_version") == at).drop("_version"), at, store, out, version=tuple(version))

    for _ in side_by_side(answer, published()):
        pass
    pins = read_served(store.spark, out, "pins")
    return read_served(store.spark, out).select("batch_id", *STATUS_COLUMNS).join(F.broadcast(pins), "batch_id").select(*ANSWER_COLUMNS)
