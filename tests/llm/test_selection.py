"""Decontamination, classifiers, mixing and sharding: exact properties and held-out accuracy."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import jobs, quality, sharding, toxicity
from meterflow.llm.decontamination import contaminated, edits_inside
from meterflow.llm.mixing import mix_rows, mix_sources
from meterflow.llm.ordering import with_decisions
from meterflow.llm.sharding import assign_shards, shard_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_edits_inside_any_part():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, window = (bytes(rng.integers(97, 100, n).tolist()) for n in (rng.integers(1, 9), rng.integers(0, 14)))
        row = [0] * (len(window) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(window, 1):
                row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        assert edits_inside(item, window) == min(row)


def test_benchmark_leaks(spark, docs, texts, no_docs):
    item = " ".join(texts[20].split()[:20])
    changed = item.upper().replace(" ", ",  ", 4)[:-1] + "q"  # an edited copy, made up for the test
    leaky = docs.union(spark.createDataFrame([(900, f"before {changed} after", None, None, None, None, 0)], docs.schema))
    items = spark.createDataFrame([(7, item), (8, None), (9, " .")], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.edits for r in contaminated(leaky, items).collect()} == {(61, 7): 0, (900, 7): 1}
    assert contaminated(no_docs, items).count() == 0 and contaminated(docs, items.limit(0)).count() == 0


def test_every_leak_within_the_allowed_edits_is_found(spark):
    rng = np.random.default_rng(3)
    items = ["".join(" " if i % 7 == 6 else rng.choice(list("abcdefghij")) for i in range(n)).strip() for n in rng.integers(5, 300, 150)]
    leaks = []
    for item in items:  # copies with a tenth of their letters changed, made up for the test
        letters = list(item)
        for at in rng.choice(len(item), len(item) // 10, replace=False):
            letters[at] = rng.choice(["", letters[at] + "x", "y"])
        leaks.append("before " + "".join(letters) + " after")
    docs = spark.createDataFrame(list(enumerate(leaks)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contaminated(docs, benchmark).collect()}
    for n, item in enumerate(items):
        assert found[n, n] <= len(item) // 10


def test_toxicity_of_held_out_documents(spark, folder, docs):
    rows = jobs.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) >= 0.95
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())


def test_toxic_expressions_of_ordinary_words(spark):
    """Made-up words: toxic texts hold two of twenty word pairs, ordinary texts the same words apart."""
    rng = np.random.default_rng(4)
    words = np.array(["".join(rng.choice(list("abcdefghijklmno"), 6)) for _ in range(1000)])
    rows = []
    for doc_id in range(900):
        text, toxic = rng.choice(words, 100), doc_id % 3 == 0
        for at, pair in zip((10, 60), rng.choice(20, 2, replace=False)):
            text[[at, at + (1 if toxic else 20)]] = words[2 * pair], words[2 * pair + 1]
        rows.append((doc_id, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs, docs.select("doc_id", F.col("label").alias("toxic")))
    found = toxicity.score(docs, model).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in found]) >= 0.95


def test_quality_without_labels(spark, folder, docs, no_docs):
    rows = jobs.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.keep for r in rows if r.quality == 1]) >= 0.98
    assert np.mean([not r.keep for r in rows if r.quality == 0]) >= 0.75
    assert quality.score_quality(no_docs).count() == 0 and quality.score_quality(docs).count() == docs.count()


def test_mix(docs, no_docs):
    rows = mix_sources(mix_rows(docs)).collect()
    assert len(rows) == docs.count() and mix_sources(mix_rows(no_docs)).count() == 0
    goals = {r.source: (r.source_size, r.target) for r in rows}
    total = sum(r.words for r in rows)
    assert sum(t for _, t in goals.values()) == pytest.approx(1.5 * total)
    longest = {s: max(r.words for r in rows if r.source == s) for s in goals}
    for source, (size, target) in goals.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.words * r.copies for r in rows if r.source == source) - target) <= longest[source]
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(mix_rows(docs)).collect()), key=str)


def test_shards(docs, no_docs):
    rows = assign_shards(shard_rows(docs), 5).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = {}
    for r in rows:
        groups.setdefault(r.link, set()).add(r.shard)
    assert np.mean([len(g) == 1 for g in groups.values()]) > 0.95
    assert assign_shards(shard_rows(no_docs)).count() == 0


def test_groups_that_fit_stay_whole(spark, monkeypatch):
    """Tables where nearly every text has a copy, with and without a group larger than a shard."""
    monkeypatch.setattr(sharding, "PACKED_ONCE", 50)  # so that groups queue for their shards
    for sizes in ([2] * 1200, [1500] + [2, 3] * 300, [200, 190, 60] + [2] * 900 + [1] * 300):
        texts = [(str(g),) for g, n in enumerate(sizes) for _ in range(n)]
        rows = spark.createDataFrame(texts, "text string").selectExpr("monotonically_increasing_id() AS doc_id", "text")
        got = assign_shards(shard_rows(rows), 8).collect()
        counts, homes = Counter(r.shard for r in got), {}
        assert len(got) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
        for r in got:
            homes.setdefault(r.link, []).append(r.shard)
        split = [g for g in homes.values() if len(set(g)) > 1]
        assert len([g for g in split if len(g) <= len(texts) // 8]) <= 8, (sizes[0], len(split))  # the last places, one a shard
        assert all(len(set(g)) <= 8 * len(g) // len(texts) + 2 for g in split)


def test_decisions_find_their_rows(docs):
    rows = mix_rows(docs)
    joined = with_decisions(docs, rows, "words")
    assert joined.count() == docs.count() and all(r.words == len((r.text or "").split()) for r in joined.collect())
