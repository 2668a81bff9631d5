"""Corpus pipeline: raw documents to deduplicated, clean, mixed and sharded training data.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept
and the folder of the other tables.  Its result is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, mixing, sharding, simhash, toxicity
from meterflow.llm.ordering import with_decisions
from meterflow.llm.storage import written
from meterflow.sources.tables import read_table


def by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text as ``doc_id``, for decisions that hold for every row with that text."""
    return docs.withColumn("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))


def without_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without all rows whose text was ``found``, whatever their ``doc_id``."""
    texts = found.select(F.col("doc_id").alias("_text")).distinct()
    return docs.join(texts, F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_text"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return without_texts(docs, toxicity.score(by_text(docs), model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, if any has one."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    groups = written(groups, "row_groups")
    kept = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row")
    return rows.join(groups.select("_row").join(kept, "_row", "left_anti"), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without_texts(docs, decontamination.contaminated(by_text(docs), read_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    copies = mixing.mix_sources(mixing.mix_rows(docs)).select("doc_id", "size", "text_crc32", "copies")
    taken = with_decisions(docs, copies, "copies").where("copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its ``shard`` and its ``slot`` there."""
    rows = sharding.assign_shards(sharding.shard_rows(docs)).withColumn("size", F.col("size") - sharding.ID_BYTES)
    return with_decisions(docs, rows, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
