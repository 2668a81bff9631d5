"""Delivery receipts, request outcomes and the audit trail.

Receipts are acknowledgements logged by the consumer, one per delivery
attempt of a chunk; exact repeated receipts count once.  Everything here is a
two-level aggregation (per chunk, then per request), partially aggregated map
side, so a request with very many chunks does not gather its receipts in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.routing import MESSAGE_KEY, validate_requests

STATUS_SUCCESS = "SUCCESS"
STATUS_FAILURE = "FAILURE"
REASON_UNDELIVERED = "undelivered"


def unique_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.distinct()


def chunk_outcomes(receipts: DataFrame) -> DataFrame:
    """Per ``(RequestId, chunk_no)``: attempts, whether any succeeded, first ok row count, last error."""
    order = F.struct("sent_at", "attempt")
    return (unique_receipts(receipts).groupBy("RequestId", "chunk_no")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.bool_or("ok").alias("delivered"),
                 F.min_by(F.col("row_count"), F.when(F.col("ok"), order)).alias("first_ok_rows"),
                 F.max_by(F.col("error"), order).alias("last_error"),
                 F.sum(F.when(~F.col("ok"), 1).otherwise(0)).alias("failed"),
                 F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at")))


def delivery_progress(receipts: DataFrame) -> DataFrame:
    """Per request: chunks acknowledged, rows delivered, failed attempts, time span."""
    c = chunk_outcomes(receipts)
    return (c.groupBy("RequestId")
            .agg(F.count(F.when(F.col("delivered"), 1)).alias("chunks_ok"),
                 F.sum(F.when(F.col("delivered"), F.coalesce("first_ok_rows", F.lit(0))).otherwise(0))
                 .cast("bigint").alias("rows_delivered"),
                 F.sum("failed").cast("bigint").alias("failed_attempts"),
                 F.min("first_sent_at").alias("first_sent_at"),
                 F.max("last_sent_at").alias("last_sent_at"))
            .select("RequestId", F.col("chunks_ok").cast("bigint").alias("chunks_ok"), "rows_delivered",
                    "failed_attempts", "first_sent_at", "last_sent_at"))


def undelivered_chunks(receipts: DataFrame) -> DataFrame:
    """Chunks with receipts but no successful one, for redelivery."""
    c = chunk_outcomes(receipts)
    return (c.where(~F.col("delivered"))
            .select("RequestId", "chunk_no", F.col("attempts").cast("bigint").alias("attempts"), "last_error"))


def first_messages(messages: DataFrame) -> DataFrame:
    """Per non-null ``RequestId``: its first message's poll and validity reason."""
    v = validate_requests(messages).where(F.col("RequestId").isNotNull())
    first = F.min_by(F.struct(F.col("poll_id"), F.col("_reason")), F.struct(*MESSAGE_KEY))
    return (v.groupBy("RequestId").agg(first.alias("_first"))
            .select("RequestId", F.col("_first.poll_id").alias("first_poll_id"),
                    F.col("_first._reason").alias("invalid_reason")))


def request_status(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """One outcome per request: invalid first message, undelivered chunk, or success.

    A request without receipts succeeds (it had no rows).  Receipts naming no
    received request are ignored.
    """
    ok_chunks = (chunk_outcomes(receipts).groupBy("RequestId")
                 .agg(F.max("chunk_no").alias("_last"),
                      F.count(F.when(F.col("delivered") & (F.col("chunk_no") >= 0), 1)).alias("_ok")))
    firsts = first_messages(messages)
    j = firsts.join(ok_chunks, "RequestId", "left")
    undelivered = F.col("_last").isNotNull() & (F.col("_ok") < F.col("_last") + 1)
    status = F.when(F.col("invalid_reason").isNotNull() | undelivered, F.lit(STATUS_FAILURE)).otherwise(F.lit(STATUS_SUCCESS))
    reason = F.coalesce(F.col("invalid_reason"), F.when(undelivered, F.lit(REASON_UNDELIVERED)))
    return j.select("RequestId", status.alias("status"), reason.alias("reason"), "first_poll_id")


def audit_events(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """A ``received`` event per message and a ``completed`` event per request status.

    ``statuses`` carries ``RequestId``, ``status`` and ``first_poll_id``.
    """
    received = messages.select(F.col("RequestId").alias("source"), F.lit("received").alias("event"),
                               F.lit(None).cast("string").alias("status"),
                               F.col("poll_id").cast("bigint").alias("batch_id"))
    completed = statuses.select(F.col("RequestId").alias("source"), F.lit("completed").alias("event"),
                                F.col("status"), F.col("first_poll_id").cast("bigint").alias("batch_id"))
    return received.unionByName(completed)
