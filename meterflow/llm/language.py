"""Language identification by the nearest centroid.

A text is a vector of hashed letter trigrams, weighted by how much each tells
(TF-IDF) and brought to length 1.  Every language has several centroids, found by
clustering its texts, as one average would blur how differently it is written.
A text gets the language of the centroid with the largest cosine.  It is marked as
rejected where it lies further away than nearly all texts the language was learnt from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import written
from meterflow.llm.words import LETTERS, ended, pieces

FEATURES = 4096      # hashed trigrams
CENTROIDS = 4        # per language
SEED_TEXTS = 2000    # texts on which clusters start, about, all languages together; every text moves them afterwards
ROUNDS = 10          # of clustering on those texts
STEPS = 1000         # cosines are counted in so many steps
FAR = 0.001          # share of a language's own texts that count as too far away
UNKNOWN = "und"
SPOKEN = np.where((np.arange(256) >= 48) & (np.arange(256) <= 57), 0, LETTERS).astype(np.uint8)  # letters without digits


@dataclass
class LanguageModel:
    """Weights of trigrams, languages, a ``centroids`` row per cluster, its language, and the least cosine per language."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    least: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: its id's checksum leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % 4 == 2


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text has each hashed trigram around a letter; anything but letters is a word's edge."""
    letters = SPOKEN[data].astype(np.uint32)
    around = np.concatenate(([0], letters, [0])).astype(np.uint32)
    at = np.flatnonzero(letters)
    code = around[at] << np.uint32(16) | letters[at] << np.uint32(8) | around[at + 2]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    rows = len(offsets) - 1
    owner = np.repeat(np.arange(rows), np.diff(np.searchsorted(at, offsets)))
    return np.bincount(owner * FEATURES + bucket, minlength=rows * FEATURES).reshape(rows, FEATURES)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted rows of length 1.  Texts without a telling trigram stay 0."""
    found = np.sqrt(counts.astype(np.float32)) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def clusters(texts: np.ndarray, most: int = CENTROIDS) -> np.ndarray:
    """Up to ``most`` centroids of ``texts``, started at texts from ordinary to unusual ones."""
    order = np.argsort(texts @ texts.mean(axis=0))
    found = texts[order[((np.arange(most) + 0.5) * len(texts) / most).astype(int)]]
    for _ in range(ROUNDS):
        nearest = (texts @ found.T).argmax(axis=1)
        sums = np.stack([texts[nearest == k].sum(axis=0) for k in range(len(found))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        if not len(sums):
            return found[:1]
        found = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return found


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the texts with a ``lang`` that are not held out.

    Trigram weights, centroids and distances come from all those texts; only the
    clusters' starting points come from a sample of ``SEED_TEXTS``.  Tasks send sums
    whose size depends on the number of languages alone.  Without any such text
    the model knows no language.
    """
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()  # a row per language
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageModel(np.ones(FEATURES, np.float32), [], np.zeros((0, FEATURES), np.float32), np.zeros(0, int), np.zeros(0))
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1

    def present(batches):
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                seen += (trigrams(data, offsets) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(seen)], ["trigram", "n"])

    texts = known.select(ended().alias("text"), number.alias("language"))
    spread = texts.select("text").mapInArrow(present, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    total = sum(r["count"] for r in sizes)
    weights = np.zeros(FEATURES, np.float32)
    for trigram, n in spread.collect():
        weights[trigram] = np.log((total + 1) / (n + 0.5))

    def sampled(batches):
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(0)):
                found = vectors(trigrams(data, offsets), weights).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, end - row), pa.array([v.tobytes() for v in found], pa.binary())],
                                                 ["language", "vector"])

    each = SEED_TEXTS / len(languages)
    share = F.element_at(F.array(*[F.lit(min(1.0, each / r["count"])) for r in sizes]), number + 1)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(chance < share).limit(2 * SEED_TEXTS).select(ended(), number.alias("language"))
    sample = sample.mapInArrow(sampled, "language int, vector binary").toArrow()
    language = sample.column("language").to_numpy()
    seeds = np.frombuffer(b"".join(sample.column("vector").to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    starts = [clusters(seeds[language == k]) if (language == k).any() else np.zeros((1, FEATURES), np.float32) for k in range(len(languages))]
    centroids, owner = np.concatenate(starts), np.repeat(np.arange(len(languages)), list(map(len, starts)))

    def gathered(batches):
        """Sums of the texts nearest to each centroid of their own language, and how near they are."""
        sums, near = np.zeros(centroids.shape), np.zeros((len(languages), STEPS + 1), np.int64)
        for batch in batches:
            own = batch.column(1).to_numpy()
            for row, end, data, offsets in pieces(batch.column(0)):
                found = vectors(trigrams(data, offsets), weights)
                cosines = np.where(owner == own[row:end, None], found @ centroids.T, -1)
                best = cosines.argmax(axis=1)
                for k in np.unique(best):
                    sums[k] += found[best == k].sum(axis=0)
                np.add.at(near, (own[row:end], (np.clip(cosines.max(axis=1), 0, 1) * STEPS).astype(int)), 1)
        for kind, table in enumerate((sums, near.astype(float))):
            row, place = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), kind)), pa.array(row), pa.array(place), pa.array(table[row, place])],
                                             ["kind", "row", "place", "value"])

    sums = texts.mapInArrow(gathered, "kind long, row long, place long, value double").groupBy("kind", "row", "place")
    moved, near = np.zeros(centroids.shape), np.zeros((len(languages), STEPS + 1))
    for kind, row, place, value in written(sums.agg(F.sum("value").alias("value")), "language_sums").collect():
        (near if kind else moved)[row, place] = value
    moved = moved.astype(np.float32)
    kept = np.linalg.norm(moved, axis=1) > 0
    moved, owner = moved[kept], owner[kept]
    share = np.cumsum(near, axis=1) / np.maximum(near.sum(axis=1, keepdims=True), 1)
    return LanguageModel(weights, languages, moved / np.linalg.norm(moved, axis=1, keepdims=True), owner,
                         (share > FAR).argmax(axis=1) / STEPS)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` of every document.

    Texts that are null or without a letter are ``und`` with a score of 0, as is
    every text if the model knows no language.  A rejected text keeps the
    nearest language.  Repeated rows are judged alike.
    """
    names = pa.array([*model.languages, UNKNOWN])

    def identified(batches):
        for batch in batches:
            spoken = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            for row, end, data, offsets in pieces(batch.column(3)):
                if len(model.centroids):
                    cosines = vectors(trigrams(data, offsets), model.weights) @ model.centroids.T
                    best[row:end], score[row:end] = model.owner[cosines.argmax(axis=1)], cosines.max(axis=1)
            best, score = np.where(spoken, best, len(model.languages)), np.where(spoken, np.clip(score, 0, 1), 0)
            far = score < np.append(model.least, 2)[best]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), names.take(pa.array(best)), pa.array(score), pa.array(far)],
                                             ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), held_out(), letter, ended()).mapInArrow(
        identified, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")
