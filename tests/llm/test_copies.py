"""SimHash groups, edit fingerprints and repeated lines against plain Python versions."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.edit_fingerprints import compare_with_edits, fingerprint_texts, likeness, near_copies
from meterflow.llm.line_dedup import _one_word_apart, repeated_lines, without_lines
from meterflow.llm.simhash import crowded_links, fingerprint_text, near_duplicates, plan_search


def test_near_duplicates(docs, texts, no_docs):
    prints = {3 * i + 1: fingerprint_text((t or "").encode()) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:  # labels travel along links until nothing changes
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts) + 1 and near_duplicates(no_docs).count() == 0
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_crowded_fingerprints_meet(spark):
    base = 0x0F0F00FF12345678
    values = [base, base ^ 3, base ^ 15, base ^ (7 << 20), base ^ (1 << 62)]
    rows = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "bits long, node long")
    for most in (1, 2, 3):
        got = {r.node: r.component for r in connected_components(crowded_links(rows, most)).collect()}
        want = {n: n for n in range(5)}
        for _ in values:
            want = {a: min(want[b] for b in want if (values[a] ^ values[b]).bit_count() <= most) for a in want}
        assert {**{n: n for n in range(5)}, **got} == want


def test_search_covers_every_distance():
    for most in range(4):
        for rows in (1_000, 10 ** 10):
            assert sum(t + 1 for _, _, t in plan_search(rows, np.full(64, 0.5), most)) == most + 1


def test_edit_fingerprints(docs, texts, no_docs):
    own = [texts[i] or "" for i in range(len(texts))]
    got = compare_with_edits(docs).collect()
    assert len(got) == len(texts) + 1 and compare_with_edits(no_docs).count() == 0
    by_id = {r.doc_id: r for r in got}
    for i in range(3, len(own)):  # the repeated row is followed by itself
        after = own[i - 1]
        edited = own[i][:len(own[i]) - len(own[i]) // 2] + after[:len(own[i]) // 2]
        assert by_id[3 * i + 1].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_id[3 * i + 1].n_chars == len(own[i])
    first = by_id[1]
    assert first.edited_sha256 == hashlib.sha256((own[0][:len(own[0]) - len(own[0]) // 2] + own[-1][:len(own[0]) // 2]).encode()).hexdigest()
    assert by_id[1].fingerprint == by_id[181].fingerprint


def test_likeness_falls_with_edits(texts):
    text = texts[-1]
    edited = [text.replace("e", "", n) for n in (5, 400, 1000, 2000)]  # from the start on, 400 reach an eighth of the text
    prints = fingerprint_texts([text, text, *edited, text[::-1]])
    alike = likeness(prints[:1].repeat(6, 0), prints[1:]).tolist()
    assert alike[0] == 1 and alike[1] > 0.75 > alike[3]
    assert all(a > b for a, b in zip(alike[1:], alike[2:]))


def test_added_sentence_in_a_long_text():
    """Wherever it is added, the rest of the text falls into step again."""
    rng = np.random.default_rng(8)
    for at in (0, 10, 5_000, 90_000):
        text = " ".join("".join(rng.choice(list("abcdefghiklmnoprstu"), n)) for n in rng.integers(2, 9, 28_000))
        longer = text[:at] + "This sentence was not there before. " + text[at:]
        prints = fingerprint_texts([text, longer])
        assert likeness(prints[:1], prints[1:])[0] >= 0.8


def test_near_copies(spark, texts):
    """Groups match a comparison of everyone with everyone."""
    long_text = texts[-1]
    edited = [long_text.replace("e", "", n) for n in range(0, 60, 6)]  # each one further from the first
    prints = fingerprint_texts([t or "" for t in texts] + edited)
    near = (prints[:, None] == prints[None]).mean(axis=2) >= 0.8
    group = np.arange(len(prints))
    for _ in prints:
        group = np.where(near, group[None], len(prints)).min(axis=1)
    rows = [(n, p.tobytes().hex()) for n, p in enumerate(prints)]
    given = spark.createDataFrame([*rows, rows[3], (None, rows[0][1])], "doc_id long, fingerprint string")
    for block in (2048, 3):
        got = near_copies(given, block=block).collect()
        assert len(got) == len(rows) + 2
        assert {r.doc_id: r.component_id for r in got} == {**dict(enumerate(group.tolist())), None: None}
    assert near_copies(given.limit(0)).count() == 0


def test_repeated_lines(spark, no_docs):
    long_line = "one two three four five six"
    rows = [(1, f"{long_line}\n\nshort", 0), (2, f"{long_line}\none two three four five nine", 0), (3, "one two three four five", 0),
            (4, "short\nshorter", 0), (5, "six five four three two one", 0), (6, None, 0), (7, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    got = {(r.doc_id, r.line): (r.first_doc_id, r.first_line, r.edits) for r in repeated_lines(docs).collect()}
    assert got == {(2, 0): (1, 0, 0), (2, 1): (1, 0, 1), (3, 0): (1, 0, 1), (4, 0): (1, 2, 0)}
    left = {r.doc_id: r.text for r in without_lines(docs, repeated_lines(docs)).collect()}
    assert left[2] == "" and left[4] == "shorter" and left[1] == rows[0][1] and left[6] is None
    assert repeated_lines(no_docs).count() == 0


def test_white_space_does_not_hide_repeated_lines(spark):
    rows = [(1, "one two three four five six"), (2, "    one two  three four five six\r"), (3, "one\ttwo\tthree\tfour\tfive\tnine"), (4, "a b"), (5, "  a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.first_doc_id, r.edits) for r in repeated_lines(docs).collect()} == {2: (1, 0), 3: (1, 1)}


def test_words_of_paired_lines_are_compared(spark):
    line = ["a", "b", "c", "d", "e"]
    others = [(["a", "b", "x", "d", "e"], True), (["x", "b", "c", "d", "e"], True), (["a", "b", "c", "d", "x"], True),
              (["a", "b", "c", "d"], True), (["b", "c", "d", "e"], True), (["a", "b", "x", "c", "d", "e"], True),
              (["a", "b", "c", "d", "e", "e"], True), (["x", "b", "c", "d", "x"], False), (["b", "a", "c", "d", "e"], False),
              (["a", "b", "c"], False), (["b", "c", "d", "x"], False), (["x", "a", "b", "c", "d", "x"], False)]
    rows = spark.createDataFrame([(line, o, near) for o, near in others], "a array<string>, b array<string>, near boolean")
    got = rows.select("b", "near", _one_word_apart(F.col("a"), F.col("b")).alias("there"), _one_word_apart(F.col("b"), F.col("a")).alias("back"))
    assert [r for r in got.collect() if (r.there, r.back) != (r.near, r.near)] == []
