"""Stages of the corpus pipeline decide about every row, with or without an id."""

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_one_row_of_each_group_stays(spark, docs):
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    only_unnamed = unnamed.limit(1).withColumn("text", F.lit("seven words that no other text has"))
    everything = docs.union(docs).union(unnamed).union(only_unnamed).union(only_unnamed)
    once = pipeline.drop_near_duplicates(spark, docs.dropDuplicates(["doc_id"]), "").collect()
    left = pipeline.drop_near_duplicates(spark, everything, "").collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted(r.doc_id for r in once)
    assert [r.text for r in left if r.doc_id is None] == ["seven words that no other text has"]


def test_rows_without_id_are_judged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    named = spark.read.parquet(f"{folder}/documents.parquet")
    docs = named.union(named.withColumn("doc_id", F.lit(None).cast("long")))
    for stage in (pipeline.drop_toxic, pipeline.drop_benchmark_leaks):
        left = stage(spark, docs, folder).select("doc_id", "text").collect()
        texts = [sorted(r.text or "" for r in left if (r.doc_id is None) == unnamed) for unnamed in (False, True)]
        assert texts[0] == texts[1] and 0 < len(texts[0]) < named.count()
