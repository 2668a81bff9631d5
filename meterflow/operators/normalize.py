"""Raw usage rows to the typed usage fact.

One ``select`` converts 21 fields and passes the other 24 through; no row is
dropped and nothing is deduplicated, so the fact keeps every delivered line,
repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.conversions import (
    date_text, decimal_text, integer_text, narrow_int, time_text, utc_midnight,
)
from meterflow.schema import (
    DATE_TEXT_COLUMNS, DOUBLE_TEXT_COLUMNS, INT_TEXT_COLUMNS, LONG_ID_COLUMNS,
    NARROW_INT_COLUMNS, STORED_COLUMNS, TIMESTAMP_TEXT_COLUMNS,
)


def typed_column(name: str, true_max_time: bool = False) -> Column:
    """The typed expression of one fact column, read from its raw column."""
    if name in LONG_ID_COLUMNS:
        return integer_text(name, "bigint")
    if name in INT_TEXT_COLUMNS:
        return integer_text(name, "int")
    if name in NARROW_INT_COLUMNS:
        return narrow_int(name)
    if name in DOUBLE_TEXT_COLUMNS:
        return decimal_text(name)
    if name in TIMESTAMP_TEXT_COLUMNS:
        return time_text(name)
    if name in DATE_TEXT_COLUMNS:
        return date_text(name)
    if name == "maxUsageTime":
        # By default the latest usage time is midnight of the usage date,
        # whatever its own text says; the option parses the text instead.
        return time_text(name) if true_max_time else utc_midnight(date_text("UsageDatedt"))
    return F.col(name)


def normalize_usage(raw: DataFrame, keep: list[str] | tuple[str, ...] = (),
                    true_max_time: bool = False) -> DataFrame:
    """Type raw usage rows into the 45-column fact.

    ``keep`` names extra raw columns (such as ``run_id`` or ``file_path``) to
    carry in front of the fact columns unchanged.
    """
    cols = [F.col(k) for k in keep]
    cols += [typed_column(c, true_max_time).alias(c) for c in STORED_COLUMNS]
    return raw.select(*cols)


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*[F.col(n) for n in names])
