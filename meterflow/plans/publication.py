"""Snapshot publication: which version readers use.

The publication log is append-only; each row ``(run_id, version, path,
published_at)`` is appended only after all of that version's data is written,
so readers never see a half-built version.  The live version is the greatest
``(run_id, version)``: run ids are ``yyyyMMddHH`` texts, so text order is time
order, and an older run published late never displaces a newer one.
``published_at`` plays no part in that choice.  Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_publications(log: DataFrame) -> DataFrame:
    return log.select("run_id", "version", "path", "published_at").distinct()


def live_snapshot(log: DataFrame) -> DataFrame:
    """One row: the live publication's ``run_id``, ``version`` and ``path``."""
    pubs = unique_publications(log)
    best = F.max_by(F.struct("run_id", "version", "path"), F.struct("run_id", "version"))
    return pubs.agg(best.alias("b")).where(F.col("b").isNotNull()).select("b.run_id", "b.version", "b.path")


def publication_replay(log: DataFrame) -> DataFrame:
    """Each publication in publish order, with the live version right after it.

    The log holds one row per refresh, so it stays small; the running maximum
    is a single ordered window over it.
    """
    pubs = unique_publications(log)
    order = Window.orderBy("published_at", "run_id", "version")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    live = F.max(F.struct("run_id", "version")).over(upto)
    prev = F.max(F.struct("run_id", "version")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (pubs.select("run_id", "version", "published_at", live.alias("_live"), prev.alias("_prev"))
            .select("run_id", "version", "published_at",
                    F.col("_live.run_id").alias("live_run_id"), F.col("_live.version").alias("live_version"),
                    (F.col("_prev").isNull() | (F.col("_live") != F.col("_prev"))).alias("displaced")))


def version_states(log: DataFrame, pinned: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Which stored versions are still needed: ``run_id``, ``version``, ``path`` and ``state`` of each publication.

    ``live`` is the version readers use, ``previous`` the one they saw just
    before it was published, ``pinned`` one whose path an unfinished batch
    still reads; all others are ``expired``.
    """
    pubs = unique_publications(log)
    version, order = F.struct("run_id", "version"), F.struct("published_at", "run_id", "version")
    live = pubs.select(F.max_by(order, version)).scalar()
    previous = pubs.where(order < live).select(F.max(version)).scalar()
    return pubs.select("run_id", "version", "path",
                       F.when(order == live, "live").when(version == previous, "previous")
                       .when(F.col("path").isin(*pinned), "pinned").otherwise("expired").alias("state"))
