"""Delivering extracts anew after a refresh, to those whose extract changed.

An extract is made of whole subscriptions, so it changed if a subscription came
or left, or if the rows of one differ.  Each subscription is compared once, however
many requests ask for it, and only changed extracts are put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.audits import compared_subscriptions
from meterflow.operators.chunks import DEFAULT_CHUNK_ROWS, export_requests
from meterflow.operators.routing import MESSAGE_KEY, request_subscriptions, validate_requests
from meterflow.plans.outbox import deliver_outbox, write_outbox
from meterflow.plans.snapshot import Snapshot
from meterflow.schema import STORED_COLUMNS, SUBSCRIPTION
from meterflow.session import written_once

_KEY = [*MESSAGE_KEY, "RequestId"]


def changed_extracts(messages: DataFrame, old: Snapshot | None, new: Snapshot) -> DataFrame:
    """``old_rows`` and ``new_rows`` of every valid message whose extract differs between two snapshots.

    Rows are compared over all columns, repeats counted, in any order.  Without
    an ``old`` snapshot, all earlier extracts were empty.
    """
    valid = validate_requests(messages).where(F.col("_reason").isNull())
    sides = [(new, False)] if old is None else [(old, True), (new, False)]
    rows = asked = None
    for snapshot, is_old in sides:
        mark = F.lit(is_old).alias("is_old")
        fact = snapshot.fact.select(*STORED_COLUMNS, mark)
        pairs = request_subscriptions(valid, snapshot.enrollments, snapshot.accounts).select(*_KEY, SUBSCRIPTION, mark)
        rows, asked = (fact, pairs) if rows is None else (rows.unionAll(fact), asked.unionAll(pairs))
    asked = asked.groupBy(*_KEY, SUBSCRIPTION).agg(F.bool_or("is_old").alias("_was"), F.bool_or(~F.col("is_old")).alias("_is"))
    met = asked.join(compared_subscriptions(rows), SUBSCRIPTION).select(
        *_KEY, F.when(F.col("_was"), F.col("old_rows")).otherwise(0).alias("old_rows"),
        F.when(F.col("_is"), F.col("new_rows")).otherwise(0).alias("new_rows"), (F.col("_was") & F.col("_is")).alias("_both"), "differ")
    changed = F.when(F.col("_both"), F.col("differ")).otherwise(F.col("old_rows") + F.col("new_rows") > 0)
    return met.withColumn("_changed", changed).groupBy(*_KEY).agg(
        F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"), F.bool_or("_changed").alias("_changed")).where(
        "_changed").drop("_changed")


def renew_extracts(messages: DataFrame, old: Snapshot | None, new: Snapshot, work_dir: str, destination: str,
                   size: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Deliver the new extract of each message whose extract changed; returns those messages.

    Chunks of at most ``size`` rows go to ``destination``; an extract that is
    empty now has none.  If a delivery stops, the outbox under ``work_dir`` can
    be delivered again.
    """
    changed = written_once(changed_extracts(messages, old, new), "changed-extracts")
    due = messages.join(changed.select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_semi")
    chunks = export_requests(due, new.fact, new.enrollments, new.accounts, size)
    write_outbox(chunks, f"{work_dir}/outbox", batches=1)
    deliver_outbox(messages.sparkSession, f"{work_dir}/outbox", destination, [0])
    return changed
