"""Pack tokenised documents into fixed-length training sequences.

Documents are cut only where they exceed a whole sequence.  The remaining pieces are placed
best-fit: each goes into the open sequence that it fills most tightly.  A task keeps a fixed
number of sequences open, in a bitset keyed by free space, and when it needs one more, the
fullest closes.  Memory therefore does not grow with the corpus.  Pieces come in batches, and the
longest of a batch are placed first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm.text_bytes import map_rows
from kontor.llm.token_ids import token_ids, tokenizer_file

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
#: Sequence numbers of one task; tasks count from multiples of it.
_TASK_SHIFT = 36

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class OpenSequences:
    """The open sequences of one task."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self._levels = 0  # bit f is set while some open sequence has f free places
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = 0
        self._next = 0

    def _take(self, free: int) -> int:
        found = self._by_free[free].pop()
        if not self._by_free[free]:
            self._levels ^= 1 << free
        self._open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece of ``length`` tokens, at most the capacity."""
        fitting = self._levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self._next
            self._next += 1
            if length < free and self._open == self.most_open:
                self._take((self._levels & -self._levels).bit_length() - 1)
        left = free - length
        if left:
            self._by_free[left].append(sequence)
            self._levels |= 1 << left
            self._open += 1
        return sequence, self.capacity - free


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """Token ids of every document (``doc_id``, ``text``) and its end id, cut at ``capacity``.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian 32-bit
    numbers) and, unless switched off, ids.  A null text is an empty one: its only id is the
    end id.  Repeated rows give repeated pieces.  Other columns are left out.
    """
    schema = _piece_schema(docs, with_ids)
    return docs.select("doc_id", "text").mapInArrow(_cutter(schema.names, tokenizer, capacity, end_id), schema)


def _piece_schema(docs: DataFrame, with_ids: bool) -> T.StructType:
    return T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])


def _cutter(names: list[str], tokenizer: str, capacity: int, end_id: int) -> Step:
    """Turns batches of documents into batches of pieces with the columns ``names``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for row, last, ids, offsets in encoder.encode(batch.column("text")):
                rows, pieces, starts, crcs, parts = [], [], [], [], []
                for i in range(last - row):
                    own = np.concatenate((ids[offsets[i]:offsets[i + 1]], end))
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        rows.append(row + i)
                        pieces.append(piece)
                        starts.append(start)
                        crcs.append(zlib.crc32(part.tobytes()))
                        parts.append(part)
                sizes = np.fromiter(map(len, parts), np.int64, len(parts))
                columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                           pa.array(starts, pa.int64()), pa.array(sizes), pa.array(crcs, pa.int64())]
                if "ids" in names:
                    edges = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(edges, np.concatenate(parts).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names)
        encoder.rest()

    return cut


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES, in_order: int = 0) -> DataFrame:
    """Give each piece (a row with a ``length`` from 1 to ``capacity``) its place in a sequence.

    Adds sequence_id and offset, replacing columns of these names.  A sequence is filled from
    offset 0 without gaps.  Pieces are dealt to tasks and ordered by their hash, so a repeated
    task gives the same places; equal rows are interchangeable.

    With ``in_order`` the pieces stay where they are, and only so many at a time are sorted by length.
    If they come sorted into ranges, so do their sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keys = [c for c in ("doc_id", "piece", "length", "ids_crc32") if c in pieces.columns]
    schema = _placed_schema(pieces.schema)
    if not in_order:
        pieces = pieces.repartition(*[F.col(c) for c in keys]).sortWithinPartitions(F.xxhash64(*keys), *keys)
    return map_rows(pieces, _placer(schema.names, capacity, most_open, in_order), schema)


def pack_in_order(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                  most_open: int = OPEN_SEQUENCES, in_order: int = OPEN_SEQUENCES) -> DataFrame:
    """Cut documents as :func:`token_pieces` does and :func:`pack` the pieces with ids where they are.

    One Python worker does both, so token ids are handed over once.
    """
    pieces = _piece_schema(docs, with_ids=True)
    schema = _placed_schema(pieces)
    cut, place = _cutter(pieces.names, tokenizer, capacity, end_id), _placer(schema.names, capacity, most_open, in_order)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: place(cut(batches)), schema)


def _placed_schema(pieces: T.StructType) -> T.StructType:
    return T.StructType([*pieces, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def _placer(names: list[str], capacity: int, most_open: int, in_order: int) -> Step:
    """Adds sequences and offsets to batches of pieces."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << _TASK_SHIFT
        bins = OpenSequences(capacity, most_open)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            # the small ones of a batch fill the gaps
            order = np.lexsort((-lengths, np.arange(len(lengths)) // (in_order or len(lengths) or 1)))
            places = np.empty((len(lengths), 2), np.int64)
            places[order] = [bins.place(n) for n in lengths[order].tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])], names)

    return place


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048, digests instead of ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False))
