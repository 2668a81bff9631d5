"""Row numbers over data of any size, without one task seeing a whole group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import written


def numbered(df: DataFrame, groups: list[str], order: list[Column | str], name: str = "row") -> DataFrame:
    """``df`` with the 0-based position of each row among the rows that are equal in ``groups``.

    Rows are sorted into ranges by group and order, numbered inside their
    range, and shifted by what earlier ranges hold of their group.  ``df``
    should be narrow, as it is written once.  Null groups count as a group.
    """
    ranged = written(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), "numbered")
    sizes = ranged.groupBy("_range", *groups).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    inside = Window.partitionBy("_range", *groups).orderBy(*order)
    rows = ranged.withColumn(name, F.row_number().over(inside) - 1)
    same = reduce(Column.__and__, [rows[c].eqNullSafe(offsets[c]) for c in ["_range", *groups]])
    return rows.join(offsets, same).select(
        *[rows[c] for c in df.columns], (rows[name] + offsets["_before"]).alias(name))


def occurrences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``occurrence``: which of the rows with its ``doc_id`` a row is, in order of size and checksum."""
    alike = Window.partitionBy("doc_id").orderBy("size", "text_crc32")
    return docs.withColumn("occurrence", F.row_number().over(alike))


def with_decisions(docs: DataFrame, decisions: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with the ``columns`` that were decided on narrow rows with their ``doc_id``, ``size`` and ``text_crc32``.

    Repeated documents get one decision each.
    """
    known = occurrences(docs.withColumn("size", text_bytes()).withColumn("text_crc32", checksum()))
    found = occurrences(decisions.select("doc_id", "size", "text_crc32", *columns))
    same = known["doc_id"].eqNullSafe(found["doc_id"]) & (known["occurrence"] == found["occurrence"])
    return known.join(found, same).select(*[known[c] for c in docs.columns], *[found[c] for c in columns])


def text_bytes() -> Column:
    """Bytes of the text, by which rows with the same ``doc_id`` are told apart."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def checksum() -> Column:
    """CRC32 of the UTF-8 text; 0 for a null or empty text."""
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
