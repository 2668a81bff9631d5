"""Request validation and routing: a batch of requests answered at once.

A message is valid when ``RequestIdentityType`` is exactly ``SubscriptionId``,
``AccountId`` or ``EnrollmentId`` and ``Id``, trimmed, is a signed 64-bit
integer text.  Ids are compared as typed values and never spliced into query
text.

Routing turns every valid message into ``(message, SubscriptionId)`` pairs (a
direct id, or the owner's subscriptions from the resolver) and then joins the
fact **once** per batch, however many requests the batch holds.  Overlapping
requests each get their own copy of a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.conversions import integer_text
from meterflow.operators.interval import in_interval, request_interval
from meterflow.operators.lookup import join_subscriptions, part_column, project_extract
from meterflow.schema import IDENTITY_TYPES, SUBSCRIPTION
from meterflow.session import counted_once, written_once

MESSAGE_KEY = ("poll_id", "msg_no")
FEW_PAIRS = 50_000
ROWS_PER_TASK = 50_000
REASON_UNKNOWN_TYPE = "unknown_identity_type"
REASON_INVALID_ID = "invalid_id"
REASON_INVALID_INTERVAL = "invalid_interval"


def validate_requests(messages: DataFrame, use_interval: bool = False) -> DataFrame:
    """Add ``_id`` (typed id) and ``_reason`` (null when the message is valid).

    With ``use_interval`` the reporting interval has to be valid too, and its
    dates are added as ``_start`` and ``_end``.
    """
    kind = F.col("RequestIdentityType")
    rid = integer_text("Id", "bigint")
    reason = (F.when(~F.coalesce(kind.isin(*IDENTITY_TYPES), F.lit(False)), F.lit(REASON_UNKNOWN_TYPE))
              .when(rid.isNull(), F.lit(REASON_INVALID_ID)))
    if use_interval:
        messages = request_interval(messages)
        reason = reason.when(~F.coalesce("_interval_ok", F.lit(False)), F.lit(REASON_INVALID_INTERVAL))
    return messages.withColumn("_id", rid).withColumn("_reason", reason)


def invalid_requests(messages: DataFrame) -> DataFrame:
    v = validate_requests(messages)
    return v.where(F.col("_reason").isNotNull()).select(*MESSAGE_KEY, "RequestId", F.col("_reason").alias("reason"))


def request_subscriptions(valid: DataFrame, enrollments: DataFrame, accounts: DataFrame,
                          carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(message key, RequestId, carry..., SubscriptionId)`` for valid messages."""
    cols = [*MESSAGE_KEY, "RequestId", *carry]
    kind = F.col("RequestIdentityType")
    direct = valid.where(kind == "SubscriptionId").select(*cols, F.col("_id").alias(SUBSCRIPTION))

    def via(resolver: DataFrame, owner: str) -> DataFrame:
        # One batch's requests of one type: adaptive execution sees their
        # size at run time and broadcasts them; the resolver is never shuffled
        # to meet them unless they turn out large.
        asks = valid.where(kind == owner).select(*cols, F.col("_id").alias(owner))
        owned = resolver.where(F.col(SUBSCRIPTION).isNotNull() & F.col(owner).isNotNull())
        return owned.join(asks, owner).select(*cols, SUBSCRIPTION)

    return direct.unionByName(via(enrollments, "EnrollmentId")).unionByName(via(accounts, "AccountId"))


def _join_evenly(fact: DataFrame, pairs: DataFrame, rows_per_task: int) -> DataFrame:
    """``fact`` joined with many ``pairs``, in tasks of about ``rows_per_task`` fact rows.

    The rows of a larger subscription are dealt out over several tasks, each of
    which gets all of its pairs.
    """
    counts = written_once(fact.where(F.col(SUBSCRIPTION).isNotNull()).groupBy(SUBSCRIPTION).agg(F.count(F.lit(1)).alias("_n")),
                          "subscription-rows")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    tasks = max(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // rows_per_task + 1)
    # At most one in rows_per_task rows has an entry here.
    large = F.broadcast(counts.where(F.col("_n") > rows_per_task)
                        .select(SUBSCRIPTION, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    rows = fact.join(large, SUBSCRIPTION, "left").withColumn("_share", F.floor(F.rand(0) * shares).cast("int")).drop("_shares")
    wanted = (pairs.join(large, SUBSCRIPTION, "left")
              .withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("_shares"))
    return join_subscriptions(rows, wanted, also=("_share",), tasks=tasks)


def route_requests(messages: DataFrame, fact: DataFrame, enrollments: DataFrame, accounts: DataFrame,
                   use_interval: bool = False, few_pairs: int = FEW_PAIRS, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per (valid message, selected fact row), in served order.

    With ``use_interval`` each message is also limited to its own reporting
    interval; a message with an invalid interval selects nothing.

    The pairs of message and subscription are written once, so the fact is
    joined once, and up to ``few_pairs`` Spark broadcasts them or not by their
    size in bytes.  More pairs meet the fact in tasks of about ``rows_per_task``
    of its rows, however many a subscription has.  Of a stored fact only the
    partitions with wanted subscriptions are read.
    """
    valid = validate_requests(messages, use_interval).where(F.col("_reason").isNull())
    carry = ("_start", "_end") if use_interval else ()
    pairs, found = counted_once(request_subscriptions(valid, enrollments, accounts, carry), "request-pairs")
    rows = join_subscriptions(fact, pairs) if found <= few_pairs else _join_evenly(fact, pairs, rows_per_task)
    if use_interval:
        rows = rows.where(F.col("_start").isNull() | in_interval(F.col("UsageDatedt"), F.col("_start"), F.col("_end")))
    return project_extract(rows, prefix=[*MESSAGE_KEY, "RequestId"])


def request_row_counts(messages: DataFrame, fact: DataFrame, enrollments: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """Rows each valid message would receive (0 allowed), without moving rows.

    Per-subscription counts are aggregated map side first, so the cost is one
    fact scan and a join of small tables.
    """
    valid = validate_requests(messages).where(F.col("_reason").isNull())
    pairs = written_once(request_subscriptions(valid, enrollments, accounts), "request-pairs")
    part = part_column(fact)
    counts = fact.groupBy(*[part] * bool(part), SUBSCRIPTION).agg(F.count(F.lit(1)).alias("row_count"))
    per_msg = (join_subscriptions(counts, pairs).groupBy(*MESSAGE_KEY)
               .agg(F.sum("row_count").alias("row_count")))
    return (valid.select(*MESSAGE_KEY, "RequestId").join(per_msg, list(MESSAGE_KEY), "left")
            .select(*MESSAGE_KEY, "RequestId", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
