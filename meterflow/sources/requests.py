"""Request poll bodies to request messages.

A poll body is a JSON array of messages.  Bodies that are not one JSON array
(truncated, empty, a bare object) are rejected whole and kept, so nothing is
lost; ``[]`` is a valid empty poll.  Each object element is one message, keyed
by ``(poll_id, msg_no)`` with ``msg_no`` its 1-based position.  The six fields
are strings; other scalars keep their JSON text, null or missing fields are
null and unknown fields are ignored.  A message delivered twice stays two
messages.

Bodies are parsed once into variants (JVM side) and exploded; nothing is
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.handles import map_id
from meterflow.schema import REQUEST_FIELDS
from meterflow.sources.usage_text import json_values

_WS = " \t\n\r"


def _elements(body: Column) -> Column:
    text = F.btrim(body, F.lit(_WS))
    shaped = text.startswith("[") & text.endswith("]")
    return F.when(shaped, F.when(F.size(json_values(text)) == 1, F.try_variant_get(
        F.get(json_values(text), F.lit(0)), "$", "array<variant>")))


def element_count(body: Column) -> Column:
    """How many elements the array of a poll body has: at least as many as messages, and 0 if it cannot be decoded."""
    return F.coalesce(F.size(_elements(body)), F.lit(0))


def split_polls(polls: DataFrame, body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """``(decodable, rejected)`` polls; decodable ones carry ``_elements``."""
    with_elems = polls.withColumn("_elements", _elements(F.col(body_col)))
    decodable = with_elems.where(F.col("_elements").isNotNull())
    rejected = with_elems.where(F.col("_elements").isNull()).drop("_elements")
    return decodable, rejected


def decode_requests(polls: DataFrame, keep: list[str] | tuple[str, ...] = ("poll_id",),
                    body_col: str = "body") -> DataFrame:
    """One row per message: ``keep`` columns, ``msg_no`` and the six fields."""
    decodable, _ = split_polls(polls, body_col)
    exploded = decodable.select(*[F.col(k) for k in keep],
                                F.posexplode("_elements").alias("_pos", "_msg"))
    is_object = F.coalesce(F.schema_of_variant(F.col("_msg")).startswith("OBJECT"), F.lit(False))
    fields = [F.try_variant_get(F.col("_msg"), f"$.{n}", "string").alias(n) for n in REQUEST_FIELDS]
    return (exploded.where(is_object)
            .select(*[F.col(k) for k in keep], (F.col("_pos") + 1).cast("int").alias("msg_no"), *fields))


def rejected_polls(polls: DataFrame, body_col: str = "body") -> DataFrame:
    """Polls whose body is not one JSON array, unchanged."""
    return split_polls(polls, body_col)[1]


def request_json(messages: DataFrame) -> Column:
    """The six request fields as one JSON object (null fields left out)."""
    return F.to_json(F.struct(*[F.col(n) for n in REQUEST_FIELDS]))


def encode_requests(messages: DataFrame) -> DataFrame:
    return messages.select("poll_id", "msg_no", "RequestId", request_json(messages).alias("request_json"))


def attach_map_id(messages: DataFrame) -> DataFrame:
    """One row per distinct non-null ``RequestId`` with its map id."""
    return (messages.where(F.col("RequestId").isNotNull()).select("RequestId").distinct()
            .select("RequestId", map_id("RequestId").alias("map_id")))


def request_ledger(messages: DataFrame, batch_col: str = "poll_id") -> DataFrame:
    """Every received message with its JSON text and map id, before serving."""
    return messages.select(F.col(batch_col).cast("bigint").alias("batch_id"), "msg_no", "RequestId",
                           request_json(messages).alias("request_json"),
                           map_id("RequestId").alias("map_id"))
