"""Runnable corpus jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and reads whole tables: ``documents``
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and
``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    decontamination, edit_fingerprints, language, line_dedup, mixing, quality, sharding, simhash, toxicity, whitening,
)
from meterflow.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between them."""
    return decontamination.contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, and which."""
    return line_dedup.repeated_lines(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document and whether to keep it."""
    return quality.score_quality(documents(spark, data_dir))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts and of their edited versions, how alike they are, and the near copies of each text."""
    return edit_fingerprints.near_copies(edit_fingerprints.compare_with_edits(documents(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that are not held out."""
    docs = documents(spark, data_dir)
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    mixed = mixing.mix_sources(mixing.mix_rows(documents(spark, data_dir)))
    return mixed.select("doc_id", F.col("words").alias("size"), "source_size", "target",
                        (F.col("words") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, equal texts kept together, row counts even."""
    return sharding.assign_shards(sharding.shard_rows(documents(spark, data_dir)))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = documents(spark, data_dir)
    return language.identify(docs, language.fit(docs))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """The strongest whitened components of every embedding, a row each."""
    vectors = whitening.usable(read_table(spark, data_dir, "embeddings"))
    model = whitening.fit(vectors, components)
    whitened = whitening.whiten(vectors, model)
    error = whitening.identity_error(whitened, len(model.variance))
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variance]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", F.get(shares, "at").alias("explained"),
        F.lit(error).alias("identity_error"))
