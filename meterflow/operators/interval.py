"""Reporting intervals: ``[start, start + duration units)`` on ``UsageDatedt``.

Units are ``Day``, ``Week`` (7 days), ``Month`` and ``Year`` (calendar steps,
clamped to the month's end), matched exactly.  A null start means no limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.conversions import date_text, integer_text
from meterflow.operators.lookup import project_extract


UNITS = ("Day", "Week", "Month", "Year")


def interval_end(start: Column, unit: Column, duration: Column) -> Column:
    """End date (exclusive); null for an unknown unit.

    An interval that would end after the year 9999 ends with it.
    """
    days = F.datediff(F.lit("9999-12-31").cast("date"), start) + 1
    months = (F.lit(9999) - F.year(start)) * 12 + 13 - F.month(start)

    def steps(most: Column, size: int) -> Column:
        count = duration.cast("bigint")
        return F.when(count > most / size, most).otherwise(F.least(count, most) * size).cast("int")

    return (F.when(unit == "Day", F.date_add(start, steps(days, 1)))
            .when(unit == "Week", F.date_add(start, steps(days, 7)))
            .when(unit == "Month", F.add_months(start, steps(months, 1)))
            .when(unit == "Year", F.add_months(start, steps(months, 12))))


def in_interval(usage_date: Column, start: Column, end: Column) -> Column:
    return (usage_date >= start) & (usage_date < end)


def request_interval(messages: DataFrame) -> DataFrame:
    """Add ``_start``, ``_end`` and ``_interval_ok`` from the request's interval fields.

    With a null start there is no limit.  Otherwise the start must be a date
    or time text, the unit one of the four, and the duration a positive
    integer text; anything else makes the interval invalid.
    """
    raw_start = F.col("ReportingIntervalStart")
    start = date_text(raw_start)
    duration = integer_text("ReportingIntervalDuration", "bigint")
    unit = F.col("ReportingTimeIntervalType")
    end = interval_end(start, unit, duration)
    ok = raw_start.isNull() | (start.isNotNull() & (duration > 0) & end.isNotNull())
    return (messages.withColumn("_start", F.when(raw_start.isNotNull(), start))
            .withColumn("_end", F.when(raw_start.isNotNull(), end))
            .withColumn("_interval_ok", ok))


def filter_reporting_interval(fact: DataFrame, start, unit: str = "Month", duration: int = 1) -> DataFrame:
    """Fact rows whose usage date lies in the interval, in served order."""
    if unit not in UNITS:
        raise ValueError(f"unit {unit!r} is not one of {', '.join(UNITS)}")
    if start is None:
        return project_extract(fact)
    s = F.lit(start).cast("date")
    e = interval_end(s, F.lit(unit), F.lit(int(duration)))
    return project_extract(fact.where(in_interval(F.col("UsageDatedt"), s, e)))
