"""Quality classifier trained without labels.

Heuristic labellers each call a text good or bad, or abstain.  How often each is
right is estimated from how they agree with one another (expectation
maximisation over the counts of vote patterns).  The resulting probabilities
train a linear scorer over hashed word shapes, which then judges every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import ended, pieces

#: Labellers: measure, good up to, bad from.  In between, and for texts without words, a labeller abstains.
LABELLERS = [
    ("repeated", 0.1, 0.3),   # share of words that equal the word before
    ("symbols", 0.06, 0.12),  # share of symbols among visible bytes
    ("capitals", 0.2, 0.5),   # share of upper-case letters among ASCII letters
    ("bare", 0.05, 0.2),      # share of words without a letter
    ("doubled", 0.02, 0.08),  # share of symbols that follow the same symbol
]
BUCKETS = 1024       # features of the scorer
FIT_ROWS = 20_000    # texts the scorer is trained on, about
GOOD, BAD, ABSTAIN = 1, 0, 2

# kinds of bytes: white space, lower case, upper case, digit; each symbol is a kind of its own
KIND = np.array([0 if b == 32 or 9 <= b <= 13 else 1 if 97 <= b <= 122 or b >= 128 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57
                 else b + 4 for b in range(256)], np.uint8)


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labellers' measures and the hashed word shapes of texts that lie one after the other in ``data``.

    A word's shape is its kinds of letters with runs shortened, and whether the
    word equals the one before.
    """
    kind, rows = KIND[data], len(offsets) - 1
    space = kind == 0

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int32), offsets[:-1])

    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    words = np.bincount(owner, minlength=rows)
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    # hashes that depend on order inside a word: sums of bytes weighted by position, over the word
    word = _last_start(starts, len(data))
    place = np.arange(len(data)) - word
    weight = (place.astype(np.uint32) * np.uint32(2246822519) + np.uint32(374761393)) | np.uint32(1)
    bounds = np.stack([starts, ends], axis=1).ravel()
    changed = np.concatenate(([True], kind[1:] != kind[:-1]))
    if len(starts):
        spelled = np.add.reduceat(data * weight, bounds)[::2]
        runs = np.cumsum(changed).astype(np.uint32)
        order = runs - runs[word]
        shape = np.add.reduceat(np.where(changed, (kind + np.uint32(7)) * (order * np.uint32(2654435761) + np.uint32(40503)), np.uint32(0)), bounds)[::2]
        lettered = np.add.reduceat(((kind == 1) | (kind == 2)).astype(np.int32), bounds)[::2] > 0
        again = np.concatenate(([False], (spelled[1:] == spelled[:-1]) & (owner[1:] == owner[:-1])))
    else:
        shape, lettered, again = np.zeros(0, np.uint32), np.zeros(0, bool), np.zeros(0, bool)
    symbol = kind > 3
    same = symbol & np.concatenate(([False], data[1:] == data[:-1]))
    upper, lower = per_text(kind == 2), per_text((kind == 1) & (data < 128))
    visible, n = np.maximum(per_text(~space), 1), np.maximum(words, 1)
    measures = np.stack([np.bincount(owner, again, rows) / n, per_text(symbol) / visible, upper / np.maximum(upper + lower, 1),
                         np.bincount(owner, ~lettered, rows) / n, per_text(same) / visible], axis=1)
    measures[words == 0] = np.nan
    bucket = ((shape * np.uint32(2654435761) >> np.uint32(8)) % (BUCKETS // 2)).astype(np.int64) * 2 + again
    shapes = np.bincount(owner * BUCKETS + bucket, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    return measures, np.sqrt(shapes / n[:, None])


def _last_start(starts: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size, np.int64)
    marks[starts] = starts
    return np.maximum.accumulate(marks)


def votes(measures: np.ndarray) -> np.ndarray:
    """One vote per text and labeller."""
    good, bad = np.array([x[1] for x in LABELLERS]), np.array([x[2] for x in LABELLERS])
    return np.where(measures <= good, GOOD, np.where(measures >= bad, BAD, ABSTAIN))


def pattern(cast: np.ndarray) -> np.ndarray:
    """All votes on a text as one number."""
    return cast @ 3 ** np.arange(len(LABELLERS))


def weigh_labellers(counts: dict[int, int], rounds: int = 100) -> np.ndarray:
    """Probability that a text is good, for each vote pattern, from how often each pattern occurs.

    A labeller has its own chance of each vote on good and on bad texts.  The
    estimate starts from the majority, which settles which class is the good one.
    """
    kinds = 3 ** len(LABELLERS)
    cast = np.arange(kinds)[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    seen = np.array([counts.get(p, 0) for p in range(kinds)], float)
    good = np.where((cast == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        share = np.clip((seen @ good + 1) / (seen.sum() + 2), 1e-6, 1 - 1e-6)
        odds = np.full(kinds, np.log(share / (1 - share)))
        for k in range(len(LABELLERS)):
            for vote in (GOOD, BAD, ABSTAIN):
                said = cast[:, k] == vote
                odds[said] += np.log((seen[said] @ good[said] + 1) / (seen @ good + 3)) - np.log(
                    (seen[said] @ (1 - good[said]) + 1) / (seen @ (1 - good) + 3))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def linear_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on probabilities, the last one without a feature."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(slope, x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def score_quality(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``keep`` (from a score of 0.5) of every document.

    Labellers are weighed over all texts; the scorer is trained on about
    ``fit_rows`` texts, chosen by hash.  Null texts and texts without words get
    score 0 and are not kept.  Repeated rows are scored alike.
    """
    def voted(batches):
        for batch in batches:
            found = [pattern(votes(measure(data, offsets)[0])) for _, _, data, offsets in pieces(batch.column(0))]
            ids, n = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(n.astype(np.int64))], ["pattern", "n"])

    filled = docs.where(F.col("text").rlike(r"\S"))
    counts = {r.pattern: r.n for r in filled.select(ended()).mapInArrow(voted, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()}
    good, total = weigh_labellers(counts), sum(counts.values())

    def sampled(batches):
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                measures, shapes = measure(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(good[pattern(votes(measures))]), pa.array([r.tobytes() for r in shapes.astype(np.float16)], pa.binary())], ["good", "shapes"])

    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, fit_rows / max(total, 1)))
    fit = filled.where(chosen).select(ended()).mapInArrow(sampled, "good double, shapes binary").toArrow()
    shapes = np.frombuffer(b"".join(fit.column("shapes").to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    weights = linear_weights(shapes, fit.column("good").to_numpy()) if len(shapes) else np.zeros(BUCKETS + 1)

    def scored(batches):
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, end, data, offsets in pieces(batch.column(1)):
                measures, shapes = measure(data, offsets)
                s = 1 / (1 + np.exp(-np.clip(shapes @ weights[:-1] + weights[-1], -30, 30)))
                scores[row:end] = np.where(np.isnan(measures[:, 0]), 0, s)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= 0.5)], ["doc_id", "score", "keep"])

    return docs.select(F.col("doc_id").cast("long"), ended()).mapInArrow(scored, "doc_id long, score double, keep boolean")
