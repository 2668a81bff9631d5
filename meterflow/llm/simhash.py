"""SimHash near-duplicates, found by a generalised pigeonhole search.

Two fingerprints of 64 bits within ``max_bits`` of each other agree closely on
at least one of several bit groups.  Bits that tend to be set together share a
group, and each group gets its own threshold: the dynamic programme in
:func:`plan_search` picks group sizes and thresholds with the fewest expected
candidates and probes for the number of fingerprints at hand.

Copies collapse to one fingerprint before the search.  Where many different
fingerprints share a group's value, they are not paired with each other:
each one is linked to the fingerprints one bit away from it, and two
fingerprints that differ in two bits meet at the one between them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.storage import written

BITS = 64


def fingerprint_text(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased words of a UTF-8 text; 0 if it has none.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the
    word shingles, repeats counted.  A text shorter than a shingle is hashed whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, 1 << 16):
        upto = min(at + (1 << 16), total)
        spans = zip(starts[at:upto].tolist(), ends[at + size - 1:upto + size - 1].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""
    def hashed(batches):
        for batch in batches:
            bits = [fingerprint_text(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                    for t in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def bit_statistics(classes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each two bits, how many have both set."""
    def summed(batches):
        both = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(bits), 1 << 14):
                ones = np.unpackbits(bits[at:at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1]
                both += ones.T.astype(np.float32) @ ones.astype(np.float32)
            rows += len(bits)
        yield pa.RecordBatch.from_pydict({"n": [rows], "both": [both.ravel().tolist()]})

    parts = classes.select("bits").mapInArrow(summed, "n long, both array<double>")
    cells = parts.select("n", F.posexplode("both")).groupBy("pos").agg(F.sum("n"), F.sum("col")).collect()
    both = np.zeros(BITS * BITS)
    for pos, _, count in cells:
        both[pos] = count
    return (cells[0][1] if cells else 0), both.reshape(BITS, BITS)


def correlated_order(rows: int, both: np.ndarray) -> list[int]:
    """Bits in an order that puts each one next to the bit it is most correlated with."""
    mean = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    alike = np.abs((both / max(rows, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
    order = [0]
    while len(order) < BITS:
        left = [b for b in range(BITS) if b not in order]
        order.append(max(left, key=lambda b: alike[order[-1], b]))
    return order


def plan_search(rows: int, means: np.ndarray, max_bits: int, most_groups: int = 6) -> list[tuple[int, int, int]]:
    """Bit groups ``(start, stop, threshold)`` over ordered bits, at the least expected cost.

    Two fingerprints within ``max_bits`` are within the threshold of at least
    one group whenever the thresholds plus one add up to ``max_bits + 1``; a
    threshold of -1 leaves a group out.  A group costs one key per fingerprint
    and choice of ignored bits, and one comparison per expected candidate pair.
    """
    agree = means ** 2 + (1 - means) ** 2

    def cost(start: int, stop: int, threshold: int) -> float:
        if threshold < 0:
            return 0.0
        keys = float(len(list(itertools.combinations(range(stop - start), threshold))))
        return rows * keys + rows * rows / 2 * keys * float(np.prod(np.sort(agree[start:stop])[threshold:]))

    # best[stop][spent]: cheapest groups over the first bits that have used up so much of max_bits + 1
    best: dict[tuple[int, int], tuple[float, list]] = {(0, 0): (0.0, [])}
    cuts = sorted({round(BITS * i / m) for m in range(1, most_groups + 1) for i in range(m + 1)})
    for stop in cuts[1:]:
        for spent in range(max_bits + 2):
            options = [(c + cost(start, stop, t), groups + [(start, stop, t)])
                       for (start, used), (c, groups) in best.items() if start < stop
                       for t in [spent - used - 1] if -1 <= t < min(stop - start, 3)]
            if options:
                best[stop, spent] = min(options, key=lambda o: o[0])
    return [g for g in best[BITS, max_bits + 1][1] if g[2] >= 0]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(classes: DataFrame, max_bits: int, crowd: int = 32) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``classes`` holds each fingerprint ``bits`` once, with its smallest ``node``.
    Fingerprints are compared where they share a search key.  Keys shared by
    more than ``crowd`` of them go to :func:`crowded_links` instead, which finds
    the same neighbours without pairing everyone with everyone.
    """
    rows, both = bit_statistics(classes)
    order = correlated_order(rows, both)
    groups = plan_search(rows, (np.diag(both) / max(rows, 1))[order], max_bits)
    masks = [(at, _mask(set(order[start:stop]) - set(free)))
             for at, (start, stop, threshold) in enumerate(groups)
             for free in itertools.combinations(order[start:stop], threshold)]
    choices = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(m).cast("long").alias("mask")) for n, (_, m) in enumerate(masks)])
    keyed = classes.select("bits", "node", F.explode(choices).alias("key")).select(
        "bits", "node", F.struct("key.n", F.col("bits").bitwiseAND(F.col("key.mask")).alias("value")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(keyed.join(sizes, "key"), "simhash_keys")
    few, many = shared.where(F.col("size") <= crowd), shared.where(F.col("size") > crowd)
    pairs = few.alias("x").join(few.alias("y"), "key").where(
        (F.col("x.bits") < F.col("y.bits")) & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(
        crowded_links(many.select("bits", "node").distinct(), max_bits))


def crowded_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """The same links by meeting points: one row per fingerprint and nearby value, however many are alike.

    Two fingerprints ``2 r`` bits apart both lie within ``r`` bits of some value;
    for an odd distance the two values next to each other differ in one bit,
    which is left out.  Everyone who meets at a value is close enough to be linked.
    """
    flips = [_mask(c) for r in range(max_bits // 2 + 1) for c in itertools.combinations(range(BITS), r)]
    gaps = [_mask([b]) for b in range(BITS)] if max_bits % 2 else [0]
    near = classes.select("bits", "node", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
    near = near.withColumn("gap", F.explode(F.array(*[F.lit(g).cast("long") for g in gaps])))
    value = F.col("bits").bitwiseXOR(F.col("flip"))
    met = near.select("node", "gap", value.bitwiseAND(F.bitwise_not(F.col("gap"))).alias("value"))
    first = met.groupBy("gap", "value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return met.join(first, ["gap", "value"]).where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``max_bits`` apart, the document's own included.  Null
    and empty texts have fingerprint zero and link like any other.  Repeated
    rows stay repeated.  A row without ``doc_id`` gets the component of its
    fingerprint but never names one.  Other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words), "simhash")
    classes = written(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash_classes")
    parts = connected_components(close_links(classes, max_bits))
    named = classes.join(parts, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
