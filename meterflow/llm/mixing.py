"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear equally often.  The expected
copies are summed up over the source's documents, a random offset is added, and
a document is taken once for each whole number that the sum passes at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ordering import checksum, numbered
from meterflow.llm.storage import written

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def mix_rows(docs: DataFrame) -> DataFrame:
    """The narrow rows that are mixed: ``words`` counts what white space separates in the text (null: 0)."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), "source", words.alias("words"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"),
                       checksum().alias("text_crc32"))


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words in proportion.  No target is above ``most`` times
    its source; what is cut off goes to the others, again by weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("words").alias("source_size"))
    sizes = numbered(sizes, [], [F.col("source").asc_nulls_last()])
    turn = F.pmod("row", F.lit(len(weights))).cast("int")
    sizes = written(sizes.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), turn)), "sources")
    wanted = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, most * F.col("source_size")
    while True:  # a higher level fills up more sources, so this ends
        capped = full <= level * F.col("weight")
        taken, open_weight = sizes.agg(F.sum(F.when(capped, full)), F.sum(F.when(~capped, F.col("weight")))).first()
        risen = (wanted - (taken or 0)) / open_weight if open_weight else level
        if risen <= level:
            break
        level = risen
    return sizes.select("source", "source_size", F.least(full.cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(rows: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each one.

    Rows are visited from the longest to the shortest, which keeps the words
    taken from a source within one long document of its target.  Reruns with
    the same ``seed`` agree.  Rows without words can be taken too; a null source
    is a source.  An empty table gives an empty result.
    """
    goals = source_targets(rows, **targets)
    line = numbered(rows, ["source"], [F.col("words").desc(), "doc_id", "text_crc32"])
    line = line.join(goals, line["source"].eqNullSafe(goals["source"])).drop(goals["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(rate * (F.col("row") + 1) + offset) - F.floor(rate * F.col("row") + offset)
    return line.withColumn("copies", F.least(copies, F.ceil(rate))).drop("row")
