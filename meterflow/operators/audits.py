"""Checks of deliveries and service: charges, late rows, lost values, unread files, changes, owners and delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.normalize import typed_column
from meterflow.schema import CONVERTED_COLUMNS, STORED_COLUMNS, SUBSCRIPTION
from meterflow.sources.landing import data_files

_RUN = r"RunId=([0-9]{10})(?![0-9])"


def charges_by_run(fact: DataFrame) -> DataFrame:
    """Rows and charges per run, enrollment and billing month; null keys are groups of their own."""
    return fact.groupBy("run_id", "EnrollmentId", "BillingMonth").agg(
        F.count("*").alias("usage_rows"), F.sum("TotalCharges").alias("total_charges"),
        F.sum("USDTotalCharges").alias("usd_total_charges"))


def late_usage_rows(fact: DataFrame, min_days: int = 10, max_days: int | None = 60) -> DataFrame:
    """Rows used ``min_days`` to ``max_days`` (null: no limit) before their run, per run and subscription."""
    day = F.concat_ws("-", F.substring("run_id", 1, 4), F.substring("run_id", 5, 2), F.substring("run_id", 7, 2)).try_cast("date")
    days = F.datediff(day, "UsageDatedt")
    late = (days >= min_days) if max_days is None else days.between(min_days, max_days)
    return fact.where(late).groupBy("run_id", SUBSCRIPTION).agg(
        F.count("*").alias("late_rows"), F.min("UsageDatedt").alias("oldest_usage_date"))


def compared_subscriptions(rows: DataFrame) -> DataFrame:
    """Per subscription, its ``old_rows`` and ``new_rows`` and whether they ``differ``, repeats counted.

    ``rows`` holds the rows of two facts; ``is_old`` tells them apart.  Equal
    rows are counted on both sides first, so a large subscription is compared in
    many tasks.
    """
    counted = rows.where(F.col(SUBSCRIPTION).isNotNull()).groupBy(*STORED_COLUMNS).agg(
        F.count_if("is_old").alias("_old"), F.count_if(~F.col("is_old")).alias("_new"))
    return counted.groupBy(SUBSCRIPTION).agg(
        F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"), F.bool_or(F.col("_old") != F.col("_new")).alias("differ"))


def changed_subscriptions(fact: DataFrame) -> DataFrame:
    """Subscriptions whose rows differ between the greatest run and the second greatest, repeats counted."""
    runs = [r.run_id for r in fact.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
    sides = compared_subscriptions(fact.where(F.col("run_id").isin(runs)).withColumn("is_old", F.col("run_id") != F.lit(max(runs, default=None))))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return sides.where("differ").select(SUBSCRIPTION, change.alias("change"), "old_rows", "new_rows")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines per file and how many of them equal the line before.  Rows with the same file and number are one line."""
    once = lines.groupBy("file_path", "line_no").agg(F.first("line").alias("line"))
    before = once.select("file_path", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("before"))
    run = F.regexp_extract("file_path", _RUN, 1)
    return once.join(before, ["file_path", "line_no"], "left").groupBy("file_path").agg(
        F.count("*").alias("line_count"), F.count_if(F.col("line") == F.col("before")).alias("repeated_lines")).select(
        F.when(run != "", run).alias("run_id"), "file_path", "line_count", "repeated_lines")


def request_latency(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per poll and request, the last accepted chunk and the time until then.

    A receipt belongs to the last poll that carried its request and was received
    before it.  ``requests`` has ``poll_id``, ``received_at`` and ``RequestId``.
    """
    asked = requests.where("RequestId is not null").select("poll_id", "RequestId", "received_at").distinct()
    accepted = receipts.where("ok and RequestId is not null").select("RequestId", "acked_at").distinct()
    owner = accepted.join(asked, "RequestId").where("received_at <= acked_at").groupBy("RequestId", "acked_at").agg(
        F.max(F.struct("received_at", "poll_id")).alias("poll"))
    last = owner.groupBy(F.col("poll.poll_id").alias("poll_id"), "RequestId").agg(F.max("acked_at").alias("last_ok_at"))
    return asked.join(last, ["poll_id", "RequestId"], "left").select(
        "poll_id", "RequestId", "received_at", "last_ok_at",
        (F.unix_micros("last_ok_at") - F.unix_micros("received_at")).alias("latency_us"))


def account_for_files(listing: DataFrame, records: DataFrame, classified: DataFrame) -> DataFrame:
    """Per landed or loaded file, the rows loaded from it and the lines rejected.

    ``records`` are loaded rows and ``classified`` text lines with their
    ``_reason``, both with the ``file_path`` they came from.  A listed file that
    nothing was read from has 0 in both counts; blank lines count nowhere.
    """
    none, one = F.lit(0), F.lit(1)
    reason = F.coalesce("_reason", F.lit("accepted"))
    columns = ["file_path", "_counts", "_listed", "_loaded", "_rejected"]
    parts = [
        listing.select("path", none, one, none, none),
        data_files(listing).select("path", one, one, none, none),
        records.select("file_path", one, none, one, none),
        classified.select("file_path", one, none, (reason == "accepted").cast("int"), (~reason.isin("accepted", "blank")).cast("int"))]
    found = reduce(DataFrame.unionAll, [p.toDF(*columns) for p in parts]).groupBy("file_path").agg(
        F.max("_counts").alias("_counts"), (F.max("_listed") == 1).alias("listed"),
        F.sum("_loaded").alias("loaded_rows"), F.sum("_rejected").alias("rejected_lines"))
    run = F.regexp_extract("file_path", _RUN, 1)
    return found.where("_counts = 1").select(
        F.when(run != "", run).alias("run_id"), "file_path", "listed", "loaded_rows", "rejected_lines")


def conversion_losses(raw: DataFrame) -> DataFrame:
    """Per run and converted field, the raw values that are present and those that typing turns into null.

    All fields are counted in one pass; a row per run and field comes of the few totals.
    """
    present = [F.count(c).alias(f"{c}_present") for c in CONVERTED_COLUMNS]
    kept = [F.count(F.when(F.col(c).isNotNull(), typed_column(c))).alias(f"{c}_kept") for c in CONVERTED_COLUMNS]
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"{c}_present").alias("present_values"),
                                (F.col(f"{c}_present") - F.col(f"{c}_kept")).alias("lost_values")) for c in CONVERTED_COLUMNS])
    return raw.groupBy("run_id").agg(*present, *kept).select("run_id", F.inline(fields))


def owner_periods(fact: DataFrame) -> DataFrame:
    """From when to when each subscription was used under which enrollment and account.

    A period of an owner ends where the subscription has usage under another
    owner before the owner's next day of usage.  Rows are brought down to days
    first, so what a subscription is ordered by is its number of days.
    """
    owner = [SUBSCRIPTION, "EnrollmentId", "AccountId"]
    days = fact.select(*owner, F.col("UsageDatedt").alias("day")).dropna().distinct()
    # The subscription's days are numbered; an owner's successive days differ by more than 1 if others lie between.
    numbered = days.withColumn("_no", F.dense_rank().over(Window.partitionBy(SUBSCRIPTION).orderBy("day")))
    by_day = Window.partitionBy(*owner).orderBy("day")
    starts = numbered.withColumn("_starts", F.coalesce(F.col("_no") - F.lag("_no").over(by_day) > 1, F.lit(True)).cast("int"))
    return starts.withColumn("_period", F.sum("_starts").over(by_day)).groupBy(*owner, "_period").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("usage_days")).drop("_period")
