"""Whitening of embeddings: uncorrelated components of equal variance, from exact sums.

Entries become integers.  Each task cuts its vectors into bit planes, one bit per
row and dimension, and packs 64 rows into a word.  The ones that two planes have
in common, weighted by the values of their bits, add up to the exact
cross-products of the dimensions.  They are centred as integers too, so that only
the eigenvectors are computed in floating point, however many rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024          # steps per unit of an entry
SHIFT = 100_000       # added to each entry
LARGEST = 2.0 ** 60   # entries beyond this many steps count as this many
BLOCK = 8192          # rows cut into planes at a time
LIMB = 40             # bits of an exact sum that travel as one number
WIDTH = 38            # digits of an exact deviation


@dataclass
class Whitening:
    """Number of vectors, sums of their integers by dimension, and components by falling ``variance``.

    ``directions`` has a column per component; ``total`` is the variance of all dimensions.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variance: np.ndarray
    total: float


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors without null or non-finite entries.

    Where lengths differ, those of the commonest length are kept, the longest among equals.
    """
    entry = F.col("embedding").cast("array<double>")
    wrong = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    found = vectors.select("vec_id", entry.alias("embedding")).where(F.col("embedding").isNotNull() & ~wrong)
    size = F.size("embedding")
    common = found.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.where(size == (common["size"] if common else 0))


def integers(column: pa.Array) -> np.ndarray:
    """A row of integers for each vector of a column of vectors of equal length."""
    steps = np.floor(np.asarray(column.flatten()).reshape(len(column), -1) * SCALE)
    return np.clip(steps, -LARGEST, LARGEST).astype(np.int64) + SHIFT


def cross_products(rows: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Exact sums of the columns, and of the products of each two columns, as Python integers."""
    n, size = rows.shape
    least = rows.min(axis=0)
    shifted = rows - least
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = np.zeros((size, bits, -(-n // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> bit & 1).astype(np.uint8), axis=0)
        planes[:, bit, :len(packed)] = packed.T
    planes = planes.reshape(size * bits, -1).view(np.uint64)
    kind = np.int64 if 2 * bits + n.bit_length() < 63 else object
    value = np.array([1 << b for b in range(bits)], kind)
    ones = np.bitwise_count(planes).sum(axis=1, dtype=np.int64).astype(kind).reshape(size, bits) @ value
    products = np.stack([
        np.bitwise_count(plane & planes).sum(axis=1, dtype=np.int64).astype(kind).reshape(size, bits) @ value for plane in planes])
    products = (products.reshape(size, bits, size) * value[:, None]).sum(axis=1).astype(object)
    ones, least = ones.astype(object), least.astype(object)
    # what the shift took away: (y + a)(z + b) = yz + bz + az + ab
    products += np.outer(ones, least) + np.outer(least, ones) + n * np.outer(least, least)
    return (ones + n * least).tolist(), products


def fit(vectors: DataFrame, components: int | None = None) -> Whitening:
    """The ``components`` strongest components (all by default) of ``usable`` vectors.

    Directions without variance are no components.  Tasks send exact sums for each
    two dimensions, which Spark adds up; the result's size depends on the
    number of dimensions alone.
    """
    def summed(batches):
        total, n = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = integers(batch.column(0).slice(at, BLOCK))
                if rows.size:
                    sums, products = cross_products(rows)
                    found = np.concatenate([sums, products[np.triu_indices(len(sums))]])
                    total, n = found if total is None else total + found, n + len(rows)
        cells = [] if total is None else [n, *total]
        limbs = [(cell, limb, (abs(v) >> LIMB * limb & (1 << LIMB) - 1) * (1 if v > 0 else -1))
                 for cell, v in enumerate(cells) for limb in range(-(-int(v).bit_length() // LIMB))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*limbs) if limbs else ([], [], []))], ["cell", "limb", "value"])

    parts = vectors.select("embedding").mapInArrow(summed, "cell long, limb long, value long")
    cells: dict[int, int] = {}
    for cell, limb, value in parts.groupBy("cell", "limb").agg(F.sum("value")).collect():
        cells[cell] = cells.get(cell, 0) + (value << LIMB * limb)
    n = cells.get(0, 0)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(vectors.select("embedding").first()[0])
    sums = np.array([cells.get(1 + k, 0) for k in range(size)], object)
    products = np.zeros((size, size), object)
    upper = np.triu_indices(size)
    products[upper] = [cells.get(1 + size + k, 0) for k in range(len(upper[0]))]
    products.T[upper] = products[upper]
    covariance = ((n * products - np.outer(sums, sums)) / n ** 2).astype(float)
    variance, directions = np.linalg.eigh(covariance)
    variance, directions = variance[::-1], directions[:, ::-1]
    kept = int((variance > variance[0] * size * np.finfo(float).eps).sum()) if variance[0] > 0 else 0
    kept = kept if components is None else min(kept, components)
    return Whitening(n, sums.tolist(), directions[:, :kept], variance[:kept], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and the ``whitened`` components of ``usable`` vectors.

    ``deviation`` is the squared distance from the mean in whole steps, times
    the squared number of vectors the model was fitted on, without rounding; it
    is null beyond 38 digits.  Repeated rows are rows of their own.
    """
    to_components = model.directions / np.sqrt(model.variance)

    def projected(batches):
        sums = np.array(model.sums, object)
        mean = (sums / max(model.n, 1)).astype(float)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = integers(part.column(1))
                far = model.n * (np.abs(rows - mean).max(initial=0) + 1)
                largest = model.n * float(np.abs(rows).max(initial=0))
                kind = np.int64 if max(far ** 2 * len(sums), largest) < 2 ** 62 else object
                centred = rows.astype(kind) * model.n - sums.astype(kind)
                deviation = [int(d) if d < 10 ** WIDTH else None for d in (centred * centred).sum(axis=1)]
                whitened = (centred / max(model.n, 1)).astype(float) @ to_components
                ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(deviation, pa.decimal128(WIDTH)), pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
                    ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        projected, f"vec_id long, deviation decimal({WIDTH},0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` components and the identity."""
    if not components:
        return 0.0
    entry = [F.col("whitened")[k] for k in range(components)]
    pairs = [(a, b) for a in range(components) for b in range(a + 1)]
    found = whitened.agg(F.count("*"), *map(F.sum, entry), *[F.sum(entry[a] * entry[b]) for a, b in pairs]).first()
    n, sums, products = found[0], found[1:components + 1], found[components + 1:]
    return max(abs(p / n - sums[a] / n * sums[b] / n - (a == b)) for (a, b), p in zip(pairs, products))
