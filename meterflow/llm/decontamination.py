"""Benchmark decontamination: documents that hold a benchmark item, edits included.

Every item is cut into short pieces.  An edit spoils one piece at most, so a
copy still holds all others as they were, shifted by no more than its edits.
Where a document has enough pieces of an item in line, that part is compared
with the item in full.  No copy within the allowed edits is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import LETTERS, ended, pieces

EDIT_SHARE = 0.1      # edits per letter of an item that still count as the item
BLOCK_ITEMS = 20_000  # items searched in one pass over the documents
GROUP_ITEMS = 1000    # items whose pieces are looked up at a time, which bounds memory
PIECE = 8             # letters of a piece at most: they are compared as one number
TABLE_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits with one space between words, and where each text starts in them."""
    letters = LETTERS[data]
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    before = np.concatenate(([0], np.cumsum(keep)))
    text = letters[keep]
    text[text == 0] = 32
    return text, before[offsets]


def plain_text(text: str) -> bytes:
    data = np.frombuffer(f"{text.lower()}\n".encode("utf-8", "surrogatepass"), np.uint8)
    return plain(data, np.array([0]))[0].tobytes().strip()


def edits_inside(item: bytes, window: bytes) -> int:
    """Fewest edits between ``item`` and any part of ``window``.

    The column of the dynamic programme is kept as the bits where it rises and
    where it falls, so that each letter of the window takes a few integer operations.
    """
    where: dict[int, int] = {}
    for i, letter in enumerate(item):
        where[letter] = where.get(letter, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for letter in window:
        same = where.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


@dataclass
class Pieces:
    """Pieces of one size, in ascending order as numbers, with their items and places there.

    By item number, ``least`` is how many pieces every copy has left, and
    ``most`` how many edits it may have.
    """

    size: int
    values: np.ndarray
    items: np.ndarray
    places: np.ndarray
    least: np.ndarray
    most: np.ndarray
    table: np.ndarray  # which hashed numbers are a piece

    def numbers(self, text: np.ndarray) -> np.ndarray:
        """The letters from each position of ``text`` on, as one number."""
        padded = np.concatenate((text, np.zeros(PIECE, np.uint8)))
        return np.ndarray(len(text), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * self.size) - 1)

    def search(self, text: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Text number, item number, and the first and last place where the item may begin."""
        values = self.numbers(text)
        near = np.flatnonzero(self.table[values * MIX >> np.uint64(64 - TABLE_BITS)])
        begin = np.searchsorted(self.values, values[near])
        count = np.searchsorted(self.values, values[near], side="right") - begin
        found = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, item = np.repeat(near, count), self.items[found]
        start, doc = at - self.places[found], np.searchsorted(firsts, at, side="right") - 1
        order = np.lexsort((start, doc, item))
        start, doc, item = start[order], doc[order], item[order]
        # enough pieces in line: the last of them is shifted against the first by no more than the edits
        last = np.arange(len(item)) + self.least[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        inside = inside[(item[last] == item[inside]) & (doc[last] == doc[inside]) & (start[last] - start[inside] <= self.most[item[inside]])]
        start, doc, item = start[inside], doc[inside], item[inside]
        if not len(item):
            return []
        # places close to each other are compared as one
        new = np.concatenate(([True], (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (np.diff(start) > self.most[item[1:]])))
        begins = np.flatnonzero(new)
        ends = np.concatenate((begins[1:], [len(item)])) - 1
        return list(zip(doc[begins].tolist(), item[begins].tolist(), start[begins].tolist(), start[ends].tolist()))


def cut(items: list[bytes], edit_share: float) -> list[Pieces]:
    """The pieces of all items.  An item has more pieces than it may have edits."""
    sizes = np.array([len(item) for item in items])
    most = (edit_share * sizes).astype(int)
    size = np.minimum(PIECE, sizes // (most + 1))
    least = sizes // size - most
    groups: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for number, (item, n) in enumerate(zip(items, size.tolist())):
        groups.setdefault((number // GROUP_ITEMS, n), []).extend(
            (int.from_bytes(item[at:at + n], "little"), number, at) for at in range(0, len(item) - n + 1, n))
    result = []
    for (_, n), found in groups.items():
        values, numbers, places = zip(*sorted(found))
        values = np.array(values, np.uint64)
        table = np.zeros(1 << TABLE_BITS, bool)
        table[values * MIX >> np.uint64(64 - TABLE_BITS)] = True
        result.append(Pieces(n, values, np.array(numbers), np.array(places), least, most, table))
    return result


def find_items(texts: pa.Array, cuts: list[Pieces], items: list[bytes]) -> dict[tuple[int, int], int]:
    """Edits by row and item number, for each text that holds an item."""
    found: dict[tuple[int, int], int] = {}
    for row, _, data, offsets in pieces(texts):
        text, firsts = plain(data, offsets)
        for same_size in cuts:
            for doc, number, low, high in same_size.search(text, firsts):
                item, most = items[number], int(same_size.most[number])
                window = text[max(low - most, firsts[doc]):min(high + len(item) + 2 * most, firsts[doc + 1])].tobytes()
                edits = 0 if item in window else edits_inside(item, window)
                if edits <= most:
                    found[row + doc, number] = min(edits, found.get((row + doc, number), edits))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every document that holds a benchmark item.

    Case, punctuation and white space do not count.  ``edits`` is the fewest
    inserted, left out and replaced letters (bytes of UTF-8) between the item
    and a part of the text, at most ``edit_share`` (below 1) of the item's length.  Texts
    and items that are null or have no letters match nothing.  Repeated
    documents are reported as often as they occur, an item once for each
    different text it comes with.  Items are searched in blocks of fixed size.
    """
    schema = "doc_id long, item_id long, edits int"
    rows = docs.select(F.col("doc_id").cast("long"), ended(F.lower("text")))
    listed = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    count = listed.count()
    blocks = -(-count // BLOCK_ITEMS)
    result = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        known = [(r.item_id, p) for r in part if (p := plain_text(r.text))]
        if not known:
            continue
        ids, items = [i for i, _ in known], [p for _, p in known]
        cuts = cut(items, edit_share)

        def searched(batches, ids=ids, items=items, cuts=cuts):
            for batch in batches:
                found = find_items(batch.column(1), cuts, items)
                docs_found = batch.column(0).take(pa.array([r for r, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [docs_found, pa.array([ids[n] for _, n in found], pa.int64()), pa.array(list(found.values()), pa.int32())],
                    ["doc_id", "item_id", "edits"])

        result = result.union(rows.mapInArrow(searched, schema))
    return result
