"""Token ids on disk in a word-aligned Simple-8b coding.

A 64-bit word holds a selector in its top four bits and as many ids as fit in the other 60 at
the width that the selector names.  Ids too wide for that are kept whole in a list of escapes
at the end of their block.  Blocks hold a fixed number of ids and the file's footer has each
block's place, so a reader decodes any block with a few array operations.

File: magic, blocks (word count, escape count, words, escapes), footer (JSON sizes, block and
document tables), footer length, magic.  All numbers are little-endian.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.shared_files import opened, written_whole
from kontor.llm.token_ids import token_ids, tokenizer_file
from kontor.session import shared_dir

MAGIC = b"KTOKENS1"
BLOCK_IDS = 1 << 16
#: Ids per word and bits per id, by selector from 1 on; selector 0 marks an escape.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


def encode_block(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escapes of a block of non-negative ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    wide = ids >> np.uint64(60) > 0
    escapes = ids[wide]
    take, selector = np.ones(n, np.int64), np.full(n, len(COUNTS), np.int64)
    for k in range(len(COUNTS) - 2, -1, -1):  # ever more ids per word, as long as they fit
        over = np.concatenate(([0], np.cumsum(ids >> np.uint64(WIDTHS[k]) > 0)))
        if over[-1] == n:
            break
        fits = over[np.minimum(np.arange(n) + COUNTS[k], n)] == over[:-1]
        take[fits], selector[fits] = COUNTS[k], k + 1
    selector[wide] = 0
    starts, at, steps = [], 0, take.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selector = selector[starts]
    padded = np.concatenate((ids, np.zeros(COUNTS[0], np.uint64)))
    words = selector.astype(np.uint64) << np.uint64(60)
    words[selector == 0] = np.arange(len(escapes), dtype=np.uint64)
    for k in np.unique(selector[selector > 0]):
        count, width = COUNTS[k - 1], WIDTHS[k - 1]
        rows = np.flatnonzero(selector == k)
        shifts = (np.arange(count) * width).astype(np.uint64)
        words[rows] |= np.bitwise_or.reduce(padded[starts[rows, None] + np.arange(count)] << shifts, axis=1)
    return words, escapes


def decode_block(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    sizes = np.array((1, *COUNTS))[selector]
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for k in np.unique(selector):
        rows = np.flatnonzero(selector == k)
        first = ends[rows] - sizes[rows]
        if k == 0:
            out[first] = escapes[words[rows].astype(np.int64)]
            continue
        count, width = COUNTS[k - 1], WIDTHS[k - 1]
        shifts = (np.arange(count) * width).astype(np.uint64)
        out[first[:, None] + np.arange(count)] = (words[rows, None] >> shifts) & np.uint64((1 << width) - 1)
    return out[:n]


class TokenFileWriter:
    """Streams documents' ids into one file."""

    def __init__(self, out):
        self._out, self._at = out, len(MAGIC)
        self._waiting: list[np.ndarray] = []
        self._held = 0
        self._blocks: list[tuple[int, int]] = []
        self._docs: list[tuple[int | None, int]] = []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append((doc_id, len(ids)))
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, np.uint32)
        at = 0
        while len(ids) - at >= least and at < len(ids):
            part = ids[at:at + BLOCK_IDS]
            words, escapes = encode_block(part)
            data = np.array([len(words), len(escapes)], "<u8").tobytes() + words.astype("<u8").tobytes() + escapes.astype("<u8").tobytes()
            self._out.write(data)
            self._blocks.append((self._at, len(part)))
            self._at += len(data)
            at += len(part)
        self._waiting, self._held = [ids[at:]], len(ids) - at

    def close(self) -> None:
        self._flush(1)
        names = np.array([d or 0 for d, _ in self._docs], "<i8")
        known = np.array([d is not None for d, _ in self._docs], "u1")
        footer = json.dumps({"blocks": len(self._blocks), "docs": len(self._docs)}).encode() + b"\n"
        footer += np.array(self._blocks, "<i8").tobytes() + names.tobytes() + known.tobytes()
        footer += np.array([n for _, n in self._docs], "<i8").tobytes()
        self._out.write(footer + np.array([len(footer)], "<i8").tobytes() + MAGIC)


def read_token_file(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents' names and ids of one file in its order, a block in memory at a time."""
    size = source.size()
    source.seek(size - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or cut short")
    length = int(np.frombuffer(tail, "<i8", 1)[0])
    source.seek(size - 16 - length)
    head, _, rest = source.read(length).partition(b"\n")
    n = json.loads(head)
    blocks = np.frombuffer(rest, "<i8", 2 * n["blocks"]).reshape(-1, 2)
    names = np.frombuffer(rest, "<i8", n["docs"], blocks.nbytes)
    known = np.frombuffer(rest, "u1", n["docs"], blocks.nbytes + names.nbytes)
    counts = np.frombuffer(rest, "<i8", n["docs"], blocks.nbytes + names.nbytes + known.nbytes)
    held, block = np.zeros(0, np.uint64), 0
    for name, is_known, count in zip(names.tolist(), known.tolist(), counts.tolist()):
        parts, have = [held], len(held)
        while have < count:
            source.seek(int(blocks[block, 0]))
            words, escapes = np.frombuffer(source.read(16), "<i8").tolist()
            data = np.frombuffer(source.read(8 * (words + escapes)), "<u8")
            parts.append(decode_block(data[:words], data[words:], int(blocks[block, 1])))
            have += len(parts[-1])
            block += 1
        ids = np.concatenate(parts) if len(parts) > 1 else held
        held = ids[count:]
        yield (name if is_known else None), ids[:count]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents (``doc_id``, ``text``), in ascending order of doc_id.

    Each task writes one file of a range of documents.  Returns one row per file: part, path,
    documents, ids; the parts' order is the documents' order.  Null ids come first, rows of one
    id are ordered by text, a null text is an empty one, and every document ends with
    ``end_id``.  The list is itself stored in ``folder``, so files are written once.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        first = next(batches, None)
        if first is None:
            return
        name, encoder = f"part-{part:06d}.tokens", token_ids(tokenizer)
        end, docs_n, ids_n = np.array([end_id], np.uint32), 0, 0
        with written_whole(folder, name) as out:
            file = TokenFileWriter(out)
            while first is not None:
                names = first.column("doc_id").to_pylist()
                for row, last, ids, offsets in encoder.encode(first.column("text")):
                    for i in range(last - row):
                        own = np.concatenate((ids[offsets[i]:offsets[i + 1]], end))
                        file.add(names[row + i], own)
                        docs_n, ids_n = docs_n + 1, ids_n + len(own)
                first = next(batches, None)
            file.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "documents": [docs_n], "ids": [ids_n]})

    rows = docs.select("doc_id", "text")
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    ordered.mapInArrow(write, "part long, path string, documents long, ids long").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def stored_token_counts(files: DataFrame) -> DataFrame:
    """Read token files back: doc_id, start (ids before the document), n_tokens, ids_crc32.

    ``files`` is the list that :func:`write_token_files` returns, one row per file.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(*(c.to_pylist() for c in batch.columns)):
                rows: list[tuple] = []
                with opened(path) as source:
                    for name, ids in read_token_file(source):
                        rows.append((name, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        at += len(ids)
                        if len(rows) == 10_000:
                            yield _counts(rows)
                            rows = []
                yield _counts(rows)

    return listed.repartitionByRange(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _counts(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    names = ("doc_id", "start", "n_tokens", "ids_crc32")
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids in the library's file format and read them back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return stored_token_counts(write_token_files(docs, shared_dir(spark, "tokens"), tokenizer_file("byte_bpe_50k.json")))
