"""Vectorised work on the UTF-8 bytes of an Arrow text column.

A column of texts is one long byte array plus row offsets, so splitting into words and
hashing them are a few numpy passes over all rows at once, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once; the working arrays take about 60 times as much.
SLICE_BYTES = 1 << 20
#: The same where nothing is gained from texts side by side.
SMALL_SLICE_BYTES = 1 << 18

_SPAN = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def map_rows(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``mapInArrow`` for tables whose column names may hold dots."""
    names = df.columns

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(b.rename_columns(names) for b in batches)
        release_memory()

    return df.toDF(*(f"column{i}" for i in range(len(names)))).mapInArrow(mapped, schema)


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker may do other work next."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs (splitmix64)."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BY_PLACE = mix(np.arange(_SPAN * 256))


def texts_in_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Gives (first row, end row, bytes, row offsets into them).  A null is an empty text.  A
    longer text is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, text[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def segment_hashes(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty stretch of bytes; equal bytes give equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    edges = np.cumsum(lengths) - lengths
    # place in the text of every byte of every stretch: steps of one, with a jump at each start
    where = np.ones(int(lengths.sum()), np.int64)
    where[edges] = starts - np.concatenate(([0], (starts + lengths - 1)[:-1]))
    where = np.cumsum(where)
    place = np.arange(len(where)) - np.repeat(edges, lengths)
    value = _BY_PLACE[((place & (_SPAN - 1)) << 8) | text[where]]
    if lengths.max() > _SPAN:
        value = value * (2 * (place // _SPAN) + 1).astype(np.uint64)
    return mix(np.add.reduceat(value, edges) ^ lengths.astype(np.uint64))


def word_spans(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The blank-separated words of each row of a non-empty text.

    Gives the text with A-Z in lower case, starts and lengths of all words, and the number of
    words of each row.  A row's end always ends a word.
    """
    solid = ~_BLANK[text]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[inner] = solid[inner]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[inner[1:] - 1] = solid[inner[1:] - 1]
    first = np.flatnonzero(starts)
    return _LOWER[text], first, np.flatnonzero(ends) + 1 - first, np.diff(np.searchsorted(first, offsets))


def word_hashes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of :func:`word_spans` in order, and the number of each row."""
    text, starts, lengths, counts = word_spans(text, offsets)
    return segment_hashes(text, starts, lengths), counts
