"""Language identification, whitened embeddings and spelling variants: held-out accuracy and plain versions."""

import os
import random
from collections import Counter

import numpy as np

from meterflow.llm import jobs, language, whitening
from meterflow.llm.spelling import plain_words, spelling_variants


def test_language_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    given = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.text_languages(spark, folder).join(given, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) >= 0.98


def test_language_of_odd_rows(spark, no_docs):
    rows = [(i, "der die und das ist nicht" if i % 2 else "the and of that is not", "de" if i % 2 else "en", 0) for i in range(40)]
    odd = [(None, "und das", None, 1), (98, None, "en", 1), (99, "", None, 1), (99, "12 + 3", "de", 1), (100, "und das " * 30_000, None, 1), (100, "世界", None, 1)]
    docs = spark.createDataFrame([*rows, *rows[:2], *odd], "doc_id long, text string, lang string, score int")
    got = language.identify(docs, language.fit(docs)).collect()
    assert len(got) == 48 and all(0 <= r.score <= 1 for r in got)
    plain = [r for r in got if r.doc_id is not None and r.doc_id < 40]
    assert all(r.lang_pred == ("de" if r.doc_id % 2 else "en") and not r.rejected for r in plain)
    assert [r.lang_pred for r in got if r.doc_id in (98, 99)] == ["und"] * 3
    nearest, foreign = sorted((r for r in got if r.doc_id == 100), key=lambda r: -r.score)
    assert nearest.lang_pred == "de" and foreign.rejected
    nothing = language.fit(no_docs)
    assert language.identify(no_docs, nothing).count() == 0
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_exact_products():
    rng = np.random.default_rng(1)
    for scale in (1, 3, 10 ** 9, 10 ** 18):
        rows = (rng.random((130, 5)) * scale).astype(np.int64) - 7
        sums, products = whitening.cross_products(rows)
        rows = rows.astype(object)
        assert sums == rows.sum(axis=0).tolist() and (products == rows.T @ rows).all()


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 4)) @ rng.normal(size=(4, 6))).tolist()  # 4 directions in 6 dimensions
    rows = [(i, v, i) for i, v in enumerate([*vectors, vectors[0]])]
    odd = [(900, None, 0), (901, [None] * 6, 0), (902, [float("nan")] * 6, 0), (903, [1.0] * 5 + [float("inf")], 0), (904, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(3)
    kept = whitening.usable(table)
    model = whitening.fit(kept)
    got = {r.vec_id: r for r in whitening.whiten(kept, model).collect()}
    x = np.floor(1024 * np.array([v for _, v, _ in rows])) + 100_000
    assert sorted(got) == list(range(301)) and model.n == 301
    found = np.array([got[i].whitened for i in range(301)])
    assert np.allclose(found.T @ found / 301, np.eye(found.shape[1]), atol=1e-6)
    assert np.allclose(model.variance, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:len(model.variance)])
    exact = ((301 * x.astype(int).astype(object) - x.astype(int).astype(object).sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[i].deviation) for i in range(301)] == exact.tolist()
    assert whitening.identity_error(whitening.whiten(kept, model), 4) < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    for vectors, n in ((table, 2), (table.limit(0), 0)):
        kept = whitening.usable(vectors)
        model = whitening.fit(kept)
        assert model.n == n and [r.whitened for r in whitening.whiten(kept, model).collect()] == [[]] * n


def plain_variants(words):
    """Forms and neighbour counts by comparing every two words."""
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    n = {w: c for w, c in Counter(words).items() if c > 1 and len(w) >= 7}
    found = {}
    for w in n:
        others = sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v))
        found[w] = (others[0] if others and n[others[0]] >= 10 * n[w] else None, len(others))
    rows = set()
    for w, (form, count) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, n[w], count, n[form] if form else None))
    return rows


def test_spelling_variants(spark, no_docs):
    rng = random.Random(4)
    words = []
    for stem in ("aabbaabb", "éléphantes", "international", "abcdefg", "aaaaaaaaaaaaaaa"):
        for times in (400, 30, 2, 2, 2, 3, 20):  # each one a letter away from an earlier word
            words += [stem] * times
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "b", "é", stem[at] * 2]) + stem[at + 1:]
    rng.shuffle(words)
    texts = [(i % 3, " ".join(words[i::9]).replace("a", "A", 3) + " short, Ünïcödé1") for i in range(9)]
    docs = spark.createDataFrame([*texts, (None, None), (7, ""), (8, "z" * 50_000), (9, "z" * 50_000)], "doc_id long, text string")
    got = [tuple(r) for r in spelling_variants(plain_words(docs.withColumn("n", docs.doc_id))).collect()]
    runs = [w for _, t in texts for w in t.replace("A", "a").replace(",", "").replace("1", "").split()]
    assert len(got) == len(set(got)) and set(got) == plain_variants([*runs, "z" * 50_000, "z" * 50_000])
    assert spelling_variants(plain_words(no_docs)).count() == 0
