"""Toxicity of documents by two class-conditional Kneser-Ney models.

One model is trained on toxic documents and one on ordinary ones.  Each reads a
word letter by letter and predicts the next letter from the word so far.  What
a class has rarely or never seen falls back, by absolute discounting, on
continuation counts that both models share, so that rare words speak for neither
side while inflections of a telling word still do.  Those counts come from the
different words of all documents, labelled or not.

Toxic expressions can consist of ordinary words.  So both models also read a word
after the one before it, where toxic texts repeat that pair of words, and
fall back on the word alone, and so on its letters.  A document is judged by the
difference of the two log-likelihoods per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import written
from meterflow.llm.words import LETTERS, ended, pieces, word_spans

SLOT_BITS = 22       # memory of a model: two tables of 2^22 numbers
PIECE = 1 << 20      # bytes of text looked at together; what a task needs beside the model is about a hundred times that
LONGEST = 24         # a longer word is read as several
FIT_ROWS = 200_000   # labelled documents used at most
CLASSES = ("ordinary", "toxic")
TELLING = 5.0        # log-ratio from which a word counts as evidence
PAIR_TEXTS = 5       # different toxic texts that a pair of words has to be in; fewer can be chance
ROOT = np.uint64(0x9E3779B97F4A7C15)
PRIME = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class ToxicityModel:
    """Log-ratio of the classes for each letter after each word beginning, by hashed slot.

    ``known`` is NaN for letters that no document has after that beginning;
    ``unknown`` holds what such a letter says.  ``gains`` are added to the ratio
    of a word where it completes one of the ``pairs`` (sorted keys),
    ``other_gains`` where it follows the first word of such a pair (by its slot,
    ``firsts``) without completing one.
    ``weights`` turn the ratio per word into a probability.
    """

    known: np.ndarray
    unknown: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray
    firsts: np.ndarray
    other_gains: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: its id's checksum is a multiple of 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % 5 == 0


def _letters(data: np.ndarray):
    """Each letter of all words and each word's end: word numbers, slot, slot of the word so far, last letters.

    Words come longest first, in this ``order`` of their ``starts``; their hashes are returned in the order of the text.
    """
    letters = LETTERS[data]
    starts, sizes = word_spans(letters)
    if sizes.size and sizes.max() > LONGEST:
        parts = -(-sizes // LONGEST)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * LONGEST
        sizes = np.minimum(np.repeat(sizes, parts) - nth * LONGEST, LONGEST)
    order = np.argsort(-sizes, kind="stable")
    at, sizes = starts[order], sizes[order]
    so_far = np.full(len(at), ROOT)
    tail = np.zeros(len(at), np.uint32)
    shift = np.uint64(64 - SLOT_BITS)
    steps = []
    for k in range(int(sizes[0]) + 1 if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -k, side="right"))
        read = letters[at[:n] + k]
        before = (so_far[:n] >> shift).astype(np.int32)
        so_far[:n] = (so_far[:n] ^ (read + np.uint64(1))) * PRIME
        so_far[:n] ^= so_far[:n] >> np.uint64(29)
        tail[:n] = (tail[:n] << np.uint32(8) | read) & np.uint32(0xFFFFFF)
        steps.append((n, (so_far[:n] >> shift).astype(np.int32), before, tail[:n].copy()))
    words = np.empty_like(so_far)
    words[order] = so_far
    return starts, order, steps, words


def _pairs(starts: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the one before it in the same text (0: none) and a key of both."""
    before = np.concatenate((np.zeros(1, np.uint64), words))[:-1]
    first = np.searchsorted(starts, offsets[:-1])
    before[first[first < len(starts)]] = 0
    keys = (before * PRIME ^ words) * ROOT
    return before, keys ^ keys >> np.uint64(31)


def _places(keys: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are among the sorted ``pairs``, and where."""
    if not len(pairs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shift = np.uint64(64 - SLOT_BITS)
    hint = np.zeros(1 << SLOT_BITS, bool)
    hint[pairs >> shift] = True
    likely = np.flatnonzero(hint[keys >> shift])
    at = np.minimum(np.searchsorted(pairs, keys[likely]), len(pairs) - 1)
    same = pairs[at] == keys[likely]
    return likely[same], at[same]


def count_letters(docs: DataFrame) -> DataFrame:
    """Per slot: the slot before it, its last letters, and counts in ordinary and toxic documents."""
    def counted(batches):
        size = 1 << SLOT_BITS
        counts = np.zeros((2, size), np.int32)
        before, tail = np.full(size, -1, np.int32), np.zeros(size, np.uint32)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in pieces(batch.column(0), PIECE):
                starts, order, steps, _ = _letters(data)
                label = labels[row:end][np.searchsorted(offsets, starts, side="right") - 1][order]
                for n, slots, parents, last in steps:
                    before[slots], tail[slots] = parents, last
                    for c in (0, 1):
                        np.add.at(counts[c], slots[label[:n] == c], 1)
        seen = np.flatnonzero(before >= 0).astype(np.int32)
        for at in range(0, len(seen), 100_000):
            s = seen[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(s), pa.array(before[s]), pa.array(tail[s].astype(np.int32)), pa.array(counts[0][s]), pa.array(counts[1][s])],
                ["slot", "before", "tail", "ordinary", "toxic"])

    parts = docs.select(ended(), F.col("toxic").cast("int")).mapInArrow(
        counted, "slot int, before int, tail int, ordinary int, toxic int")
    return parts.groupBy("slot").agg(F.min("before").alias("before"), F.min("tail").alias("tail"),
                                     F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def count_pairs(docs: DataFrame, pairs: np.ndarray | None = None) -> DataFrame:
    """In how many texts (``n``) each ``word`` follows the word ``before`` it, by hashes; only for ``pairs``, if given."""
    def counted(batches):
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0), PIECE):
                starts, _, _, words = _letters(data)
                before, keys = _pairs(starts, words, offsets)
                used = np.flatnonzero(before) if pairs is None else _places(keys, pairs)[0]
                text = np.searchsorted(offsets, starts[used], side="right").astype(np.uint64)
                used = used[np.unique((keys[used] ^ text) * PRIME, return_index=True)[1]]  # once a text
                found, first, n = np.unique(keys[used], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (found, before[used][first], words[used][first], n)], ["pair", "before", "word", "n"])

    return docs.select(ended()).mapInArrow(counted, "pair long, before long, word long, n long").groupBy("pair").agg(
        F.first("before").alias("before"), F.first("word").alias("word"), F.sum("n").alias("n"))


def pair_gains(toxic: DataFrame, ordinary: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the ``toxic`` pairs add to a word's log-ratio (``pair``, ``gain``), and any other word after ``before`` (``gain``).

    Each class gives a pair its discounted share of all that follows the first
    word.  What these shares leave goes to the second word alone.  ``slots`` hold
    the counts of single words at their last letter.
    """
    def words(name: str) -> DataFrame:
        return slots.select(F.col("slot").alias(f"{name}_slot"), *[F.col(c).alias(f"{name}_{c}") for c in CLASSES])

    def slot(word: str) -> Column:
        return F.shiftrightunsigned(word, 64 - SLOT_BITS).cast("int")

    begin = int(ROOT >> np.uint64(64 - SLOT_BITS))
    total = slots.where(F.col("before") == begin).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in CLASSES]).first()
    counted = toxic.withColumnRenamed("n", "toxic").join(ordinary.select("pair", F.col("n").alias("ordinary")), "pair", "left")
    counted = counted.join(words("own"), slot("word") == F.col("own_slot")).join(words("before"), slot("before") == F.col("before_slot"))
    shares = written(counted.select("pair", "before", *[F.col(f"own_{c}") for c in CLASSES], *[
        F.coalesce(F.greatest(F.col(c) - 1, F.lit(0)) / F.nullif(F.col(f"before_{c}"), F.lit(0)), F.lit(0.0)).alias(c) for c in CLASSES]), "toxicity_pairs")
    left = shares.groupBy("before").agg(*[F.greatest(1 - F.sum(c), F.lit(1e-6)).alias(f"left_{c}") for c in CLASSES])

    def raised(c: str) -> Column:
        alone = F.nullif(F.col(f"own_{c}"), F.lit(0)) / F.nullif(F.lit(total[c]), F.lit(0.0))
        return F.log(F.col(f"left_{c}") + F.coalesce(F.col(c) / alone, F.lit(0.0)))

    gains = shares.join(left, "before").select("pair", (raised("toxic") - raised("ordinary")).cast("float").alias("gain"))
    return gains, left.select(slot("before").alias("slot"), (F.log("left_toxic") - F.log("left_ordinary")).cast("float").alias("gain"))


def different_words(docs: DataFrame) -> DataFrame:
    """Each different ``word`` of all texts once, as bytes in lower case."""
    def found(batches):
        for batch in batches:
            for _, _, data, _ in pieces(batch.column(0), PIECE):
                letters = LETTERS[data]
                starts, sizes = word_spans(letters)
                if not len(starts):
                    continue
                # words are told apart by a sum of their letters, weighted by place; the texts decide in Spark
                place = np.arange(len(data), dtype=np.uint64) - np.repeat(
                    np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)])))).astype(np.uint64)
                mixed = (place + np.uint64(1)) * ROOT
                mixed = (letters + np.uint64(1)) * ((mixed ^ mixed >> np.uint64(31)) * PRIME | np.uint64(1))
                sums = np.add.reduceat(mixed, np.stack([starts, starts + sizes], axis=1).ravel())[::2]
                first = np.unique(sums, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array([letters[a:a + n].tobytes() for a, n in zip(
                    starts[first].tolist(), sizes[first].tolist())], pa.binary())], ["word"])

    return docs.select(ended()).mapInArrow(found, "word binary").distinct()


def shared_endings(words: DataFrame) -> DataFrame:
    """``n``: in how many different words a letter follows the two before it, by these three letters (``tail``)."""
    def counted(batches):
        for batch in batches:
            data = np.frombuffer(b"\n".join(batch.column(0).to_pylist()) + b"\n", np.uint8)
            tails, n = np.unique(np.concatenate([s[3] for s in _letters(data)[2]] or [np.zeros(0, np.uint32)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tails.astype(np.int32)), pa.array(n)], ["tail", "n"])

    return words.mapInArrow(counted, "tail int, n long").groupBy("tail").agg(F.sum("n").alias("n"))


def kneser_ney_ratios(slots: DataFrame, endings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``known`` and ``unknown`` log-ratios from the counts by slot and the ``shared_endings``.

    With a discount of one, what a class has seen once is worth as much as what
    it has never seen.  Such slots stay in Spark; only those that change a ratio
    are collected.
    """
    def arrays(df: DataFrame) -> dict[str, np.ndarray]:
        table = df.toArrow()
        return {name: table.column(name).to_numpy() for name in table.column_names}

    size = 1 << SLOT_BITS
    before = arrays(slots.groupBy("before").agg(
        *[F.sum(c).cast("int").alias(c) for c in CLASSES], *[F.sum((F.col(c) > 0).cast("int")).cast("int").alias(f"{c}_kinds") for c in CLASSES]))
    spread = arrays(endings.orderBy("tail"))
    _, context = np.unique(spread["tail"] >> 8, return_inverse=True)
    shared = spread["n"] / np.bincount(context, spread["n"])[context]
    seen = arrays(slots.where("ordinary > 1 or toxic > 1").select(
        "slot", "before", "tail", *[F.col(c).cast("int") for c in CLASSES]))
    known, unknown = np.full(size, np.nan, np.float32), np.zeros(size, np.float32)
    known[seen["slot"]] = 0
    total, left = np.zeros(size, np.float32), np.ones(size, np.float32)
    for name, sign in zip(CLASSES, (-1, 1)):
        total[before["before"]] = before[name]
        left[before["before"]] = np.where(before[name] > 0, before[f"{name}_kinds"] / np.maximum(before[name], 1), 1)
        own = np.maximum(seen[name] - 1, 0) / np.maximum(total[seen["before"]], 1)
        backoff = left[seen["before"]] * shared[np.searchsorted(spread["tail"], seen["tail"])]
        known[seen["slot"]] += sign * np.log(own + backoff)
        unknown += sign * np.log(left)
    return known, unknown


def text_ratios(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """For each text: difference of the log-likelihoods, the same of telling words only, and number of words.

    A word tells something by what its ratio has above ``TELLING``; the small
    ratios of rare words would otherwise add up in long texts.
    """
    result = np.zeros((len(column), 3))
    others = np.zeros(1 << SLOT_BITS, np.float32)
    others[model.firsts] = model.other_gains
    for row, end, data, offsets in pieces(column, PIECE):
        starts, order, steps, words = _letters(data)
        before, keys = _pairs(starts, words, offsets)
        gain = np.where(before > 0, others[before >> np.uint64(64 - SLOT_BITS)], 0)
        paired, at = _places(keys, model.pairs)
        gain[paired] = model.gains[at]
        ratio = gain[order].astype(float)
        for n, slots, parents, _ in steps:
            value = model.known[slots]
            ratio[:n] += np.where(np.isnan(value), model.unknown[parents], value)
        owner = (np.searchsorted(offsets, starts, side="right") - 1)[order]
        result[row:end, 0] = np.bincount(owner, ratio, end - row)
        result[row:end, 1] = np.bincount(owner, np.maximum(ratio - TELLING, 0), end - row)
        result[row:end, 2] = np.bincount(owner, minlength=end - row)
    return result


def features(ratios: np.ndarray) -> np.ndarray:
    """The ratio per word, and what the telling words add, per word and in total on a logarithmic scale."""
    words = np.maximum(ratios[:, 2], 1)
    telling = ratios[:, 1]
    return np.stack([np.ones(len(words)), ratios[:, 0] / words, np.log1p(100 * telling / words), np.log1p(telling)], axis=1)


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Train on the labels that are not held out, at most ``fit_rows`` of them.

    Three quarters of those labels train the two models, the rest tell how much
    a ratio means.  The counts that both models share cover all ``docs``.  Labels that are null or contradict each other are not used.
    Without both labels, every document gets the same low score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").select(
        F.col("doc_id").alias("_labelled"), "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("_judge"))
    known = F.broadcast(known.orderBy(F.xxhash64("_labelled")).limit(fit_rows))  # at most fit_rows short rows
    docs = docs.select("doc_id", "text")
    here = F.col("doc_id") == F.col("_labelled")
    training = docs.join(known.where("not _judge"), here)
    slots = written(count_letters(training), "toxicity_counts")
    repeated = written(count_pairs(training.where("toxic = 1").dropDuplicates(["text"])).where(F.col("n") >= PAIR_TEXTS), "toxic_pairs")
    pairs = np.sort(repeated.select("pair").toArrow().column("pair").to_numpy().view(np.uint64))
    gains, others = (df.toArrow() for df in pair_gains(repeated, count_pairs(training.where("toxic = 0"), pairs), slots))
    keys = gains.column("pair").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model = ToxicityModel(*kneser_ney_ratios(slots, shared_endings(different_words(docs))), np.array([-5.0, 0, 0, 0]),
                          keys[order], gains.column("gain").to_numpy()[order],
                          others.column("slot").to_numpy(), others.column("gain").to_numpy())

    def judged(batches):
        for batch in batches:
            r = text_ratios(model, batch.column(0))
            yield pa.RecordBatch.from_arrays([*map(pa.array, r.T.copy()), batch.column(1)], ["ratio", "telling", "words", "toxic"])

    rows = docs.join(known.where("_judge"), here).select(ended(), F.col("toxic").cast("int")).mapInArrow(
        judged, "ratio double, telling double, words double, toxic int").toArrow()
    ratios = np.stack([rows.column(name).to_numpy() for name in ("ratio", "telling", "words")], axis=1)
    toxic = rows.column("toxic").to_numpy()
    if len(set(toxic.tolist())) == 2:
        model.weights = logistic_weights(features(ratios), toxic)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every document.

    Null and empty texts are scored like texts without words.  Repeated rows
    and rows without ``doc_id`` are scored as any other.
    """
    def scored(batches):
        for batch in batches:
            s = 1 / (1 + np.exp(-np.clip(features(text_ratios(model, batch.column(2))) @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(s), pa.array((s >= 0.5).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), held_out(), ended()).mapInArrow(
        scored, "doc_id long, held_out boolean, score double, predicted int")
