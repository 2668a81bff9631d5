"""Words of many texts at once, as positions in one array of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cased ASCII letters, digits and all bytes of non-ASCII characters; anything else is 0 and ends a word.
LETTERS = np.array([b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def ended(text: Column | str = "text") -> Column:
    """A text with a line end, so that words of neighbouring texts stay apart.  Null counts as empty."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit("\n"))


def pieces(column: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most`` bytes: first row, end row, their bytes, and where each text starts.

    A longer text comes on its own, whole.
    """
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if len(column) else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of non-zero bytes.  The last byte has to be 0."""
    inside = np.concatenate(([False], letters != 0))
    change = np.flatnonzero(inside[1:] != inside[:-1])
    return change[::2], change[1::2] - change[::2]
