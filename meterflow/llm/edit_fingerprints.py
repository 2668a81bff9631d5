"""Document fingerprints that preserve edit distance.

A shared random walk reads the characters of a text: at each step it writes the
current character and then, as the step's random bit for that character says,
moves on or stays.  Two texts a few edits apart fall back into step after each
edit, so their embeddings differ in few places (Hamming distance stands for
edit distance).  Long texts are walked in blocks that begin where the characters
say so, so that what is added or left out changes the blocks around it and no
others.  A fingerprint samples the embedding: each sample has its own order of
preference among blocks, and shared places inside them.

Near copies are found by banding: texts whose fingerprints agree on all samples
of at least one band are candidates, and the whole fingerprints decide.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.storage import written

LEAST = 256     # characters of a block that is not the last, at least
BLOCK = 1024     # and at most
CUTS = 256      # beyond the least, a block ends at one of so many places
ANCHOR = 8       # characters that decide about a place, and by which the next block is known
STEPS = 2 * BLOCK  # a walk moves on every other step
SAMPLES = 128    # bytes of a fingerprint
GROUP = 8192     # blocks in memory at a time
BAND = 7         # samples of a band: 18 bands find 98 % of the pairs with a likeness of 0.8, all but 1 in 30,000 at 0.9


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The shared randomness: moves by step and character, and sampled places by sample.

    A sample moves to a new place as a text gets longer, each time with the
    chance that makes its place uniform over the text.  Texts of similar length
    thus share most places.
    """
    rng = np.random.default_rng(20240607)
    moves = rng.integers(0, 2, (STEPS, 256), np.int8)
    moves[:, 0] = 0  # 0 stands for the end of the block
    places = np.zeros((SAMPLES, 96), np.int64)
    for k in range(1, places.shape[1]):
        places[:, k] = np.minimum((places[:, k - 1] + 1) / rng.random(SAMPLES), 2.0 ** 60).astype(np.int64)
    return moves, places


def embed(blocks: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """What the walk writes at each step, by step and block.  Blocks are rows that end in a 0."""
    order = np.argsort(-lengths, kind="stable")
    written_out = np.zeros((STEPS, len(blocks)), np.uint8)
    flat = blocks.ravel()
    at = order * blocks.shape[1]
    live = np.searchsorted(-2 * lengths[order], -np.arange(STEPS), side="left")  # blocks with more than so many steps
    for step in range(STEPS):
        n = live[step]
        if not n:
            break
        read = flat[at[:n]]
        written_out[step, :n] = read
        at[:n] += moves[step][read]
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return written_out[:, back]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled, so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def blocks_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of a text start, and a number for each by the characters before it."""
    if len(codes) <= LEAST:
        return np.zeros(1, np.int64), np.zeros(1, np.uint64)
    before = np.lib.stride_tricks.sliding_window_view(codes, ANCHOR)
    known = mixed(np.ascontiguousarray(before).view(np.uint64).ravel())  # known[i] stands for a start at i + ANCHOR
    places = np.flatnonzero(known % np.uint64(CUTS) == 0) + ANCHOR
    starts = [0]
    while len(codes) - starts[-1] > LEAST:
        next_at = int(np.searchsorted(places, starts[-1] + LEAST))
        start = min(int(places[next_at]) if next_at < len(places) else len(codes), starts[-1] + BLOCK)
        if start >= len(codes):
            break
        starts.append(start)
    found = np.array(starts, np.int64)
    return found, np.concatenate(([np.uint64(0)], known[found[1:] - ANCHOR]))


def fingerprint_texts(texts: list[str]) -> np.ndarray:
    """One row of ``SAMPLES`` bytes for each text.  Equal texts have equal rows; empty texts have zeros."""
    moves, places = _tables()
    prints = np.zeros((len(texts), SAMPLES), np.uint8)
    order = sorted((n for n, t in enumerate(texts) if t), key=lambda n: len(texts[n]))  # alike lengths are walked together
    samples = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))
    at = 0
    while at < len(order):
        rows, cut, names, owner, count = [], [], [], [], 0
        while at < len(order) and (not rows or count < GROUP):
            codes = np.frombuffer(texts[order[at]].encode("utf-32-le", "surrogatepass"), "<u4")
            codes = ((codes ^ (codes >> 8)) % 255 + 1).astype(np.uint8)
            starts, known = blocks_of(codes)
            rows.append(codes)
            cut.append(starts)
            names.append(known)
            owner.append(order[at])
            count += len(starts)
            at += 1
        lengths = np.concatenate([np.diff(np.append(s, len(c))) for s, c in zip(cut, rows)])
        blocks = np.zeros((count, int(lengths.max()) + 1), np.uint8)
        blocks[np.arange(blocks.shape[1]) < lengths[:, None]] = np.concatenate(rows)
        walked = embed(blocks, lengths, moves)
        first = np.cumsum([0, *map(len, cut)])[:-1]
        known = np.concatenate(names)
        text_of, number = np.repeat(np.arange(len(first)), list(map(len, cut))), np.arange(count)
        for k in range(SAMPLES):
            # the longer a block, the likelier a sample prefers it
            order_of = -np.log(mixed(known ^ samples[k]) / 2.0 ** 64 + 1e-20) / lengths
            best = np.minimum.reduceat(order_of, first)[text_of] == order_of
            block = np.minimum.reduceat(np.where(best, number, count), first)
            place = places[k][np.searchsorted(places[k], 2 * lengths[block]) - 1]
            prints[owner, k] = walked[place, block] + (place * 2654435761 >> 16).astype(np.uint8)
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=1)


SCHEMA = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double, part int, text string, following string")


def _compared(ids: list, texts: list[str]) -> dict[str, list]:
    """Results for all rows but the last, whose successor is not known yet."""
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
    prints, changed = fingerprint_texts(texts), fingerprint_texts(edited)
    return {
        "doc_id": ids[:-1], "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in edited],
        "fingerprint": [p.tobytes() for p in prints[:-1]],
        "edited_fingerprint": [p.tobytes() for p in changed],
        "near_edited": likeness(prints[:-1], changed).tolist(), "near_next": likeness(prints[:-1], prints[1:]).tolist()}


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and tell how alike they are.

    The edited text has the last half of the characters replaced by the first
    ones of the next document, in descending order of ``doc_id``; the first
    document follows the last.  A null text counts as empty.  Repeated rows are
    rows of their own.  An empty table gives an empty result.

    Texts cross the network once, sorted into ranges; only the two documents at
    the ends of a range are looked at again.
    """
    fields = SCHEMA.split(", ")
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in fields])

    def batch_of(rows: dict[str, list]) -> pa.RecordBatch:
        n = max(map(len, rows.values()))
        return pa.RecordBatch.from_arrays([pa.array(rows.get(f.name, [None] * n), f.type) for f in schema], schema=schema)

    def compared(batches):
        from pyspark import TaskContext
        part, ids, texts = TaskContext.get().partitionId(), [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                piece = batch.slice(at, 2000)
                if not ids and piece.num_rows:
                    yield batch_of({"part": [part], "text": [piece.column(1)[0].as_py()]})
                ids += piece.column(0).to_pylist()
                texts += piece.column(1).to_pylist()
                if len(ids) > 1:
                    yield batch_of(_compared(ids, texts))
                ids, texts = ids[-1:], texts[-1:]
        if ids:
            yield batch_of({"doc_id": ids, "part": [part], "following": texts})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    done = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compared, SCHEMA), "edits")
    result = [F.lower(F.hex(c)).alias(c) if kind == "binary" else c
              for c, kind in done.dtypes if c not in ("part", "text", "following")]
    firsts = done.where("text is not null").select("part", "text")
    parts = sorted(r.part for r in firsts.select("part").collect())
    if not parts:
        return done.select(*result)
    after = F.create_map(*[F.lit(p) for pair in zip(parts, parts[1:] + parts[:1]) for p in pair])
    ends = done.where("following is not null").select("doc_id", F.col("following").alias("own"), after[F.col("part")].alias("part"))

    def joined(batches):
        for batch in batches:
            for doc_id, own, text in zip(*[c.to_pylist() for c in batch.columns]):
                yield batch_of(_compared([doc_id, None], [own, text]))

    last = written(ends.join(firsts, "part").select("doc_id", "own", "text").mapInArrow(joined, SCHEMA), "edit_ends")
    return done.where("part is null").select(*result).union(last.select(*result))


def alike(pairs: DataFrame, least: float) -> DataFrame:
    """``a`` and ``b`` of the pairs whose fingerprints ``print_a`` and ``print_b`` are at least so alike."""
    def checked(batches):
        for batch in batches:
            a, b = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SAMPLES) for c in (2, 3)]
            yield batch.select([0, 1]).filter(pa.array(likeness(a, b) >= least))

    return pairs.select("a", "b", "print_a", "print_b").mapInArrow(checked, "a long, b long")


def reachable(prints: np.ndarray, least: float) -> np.ndarray:
    """For each row the first row it is connected to by rows at least ``least`` alike."""
    first, left = np.arange(len(prints)), np.arange(len(prints))
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            near = likeness(prints[left], prints[waiting.pop()]) >= least
            first[left[near]] = start
            waiting += left[near].tolist()
            left = left[~near]
    return first


def near_copies(prints: DataFrame, least: float = 0.8, block: int = 2048) -> DataFrame:
    """``prints`` with ``component_id``, the smallest ``doc_id`` reachable over fingerprints at least ``least`` alike.

    ``prints`` has a ``doc_id`` and a hexadecimal ``fingerprint`` per document;
    rows with the same ``doc_id`` count as one document, and rows without one
    get no component.  Empty texts are copies of each other.

    Each document is first compared with the smallest of every band it shares,
    which joins copies however many there are.  Where documents that share a
    band are still apart, its different fingerprints are compared with each
    other, two blocks of a bounded size at a time.
    """
    own = prints.where("doc_id is not null").select("doc_id", F.unhex("fingerprint").alias("print"))
    bands = [F.xxhash64(F.lit(at), F.substring("print", at + 1, BAND)) for at in range(0, SAMPLES - BAND + 1, BAND)]
    keyed = own.select("doc_id", F.explode(F.array(F.xxhash64("print"), *bands)).alias("key"))
    shared = written(keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("key", "first"), "edit_bands")
    # fingerprints are long, so they join the few rows that share a band
    members = written(keyed.join(shared, "key").join(own, "doc_id"), "edit_members")
    near = members.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"), F.col("print").alias("print_a"))
    firsts = own.join(shared.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    firsts = firsts.select(F.col("doc_id").alias("b"), F.col("print").alias("print_b"))
    links = written(alike(near.distinct().join(firsts, "b"), least).distinct(), "edit_links")

    parts = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = members.join(parts, "doc_id", "left").groupBy("key", "print").agg(
        F.min(F.coalesce("component", "doc_id")).alias("node"))
    blocks = placed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
    blocks = blocks.where("low < high").select("key", F.ceil(F.col("n") / block).alias("blocks"))
    apart = placed.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("print"), "blocks"))
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    apart = apart.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "print")

    def linked(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_numpy()
        found = np.frombuffer(b"".join(rows.column("print").to_pylist()), np.uint8).reshape(-1, SAMPLES)
        return pa.table({"a": nodes, "b": nodes[reachable(found, least)]}).filter(pc.field("a") != pc.field("b"))

    more = apart.groupBy("key", "low", "high").applyInArrow(linked, "a long, b long")
    parts = connected_components(links.union(more)).withColumnRenamed("node", "doc_id")
    return prints.join(parts, "doc_id", "left").select(
        *[prints[c] for c in prints.columns], F.coalesce(parts["component"], prints["doc_id"]).alias("component_id"))
