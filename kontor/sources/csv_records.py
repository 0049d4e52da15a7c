"""Comma-separated files read in parallel, also where fields hold line breaks.

A line break ends a record only outside quotes.  Whether a block of a file begins inside quotes
depends on the number of quotes before it, so Spark first counts the quotes of every block and adds
them up along each file.  Then each task cuts its lines into whole records by itself.  The few
records that reach over the border of a block are put together from their pieces.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of a file that one task reads at a time.
BLOCK_BYTES = 128 << 20

Block = tuple[str, int]


def _lines(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """The lines under ``path`` with their file and the start of their block.

    The blocks must be the same every time the files are read, however many cores there are then.
    That is a setting of the session that opens the files, so they are opened by one of their own.
    """
    session, name = spark.newSession(), f"lines_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    session.read.text(path, lineSep="\n").select("value", "_metadata.file_path", "_metadata.file_block_start").createGlobalTempView(name)
    lines = spark.table(f"global_temp.{name}")
    spark.catalog.dropGlobalTempView(name)
    return lines.toDF("line", "file", "start")


def _cut_blocks(lines: DataFrame) -> dict[Block, int]:
    """The blocks that begin inside quotes, each with the start of the last one before it that does not.

    One small entry for a block of ``BLOCK_BYTES`` at most.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    along = Window.partitionBy("file").orderBy("start")
    inside = F.coalesce(F.sum("quotes").over(along.rowsBetween(Window.unboundedPreceding, -1)) % 2 == 1, F.lit(False))
    blocks = blocks.withColumn("inside", inside).withColumn("first", F.last(F.when(~F.col("inside"), F.col("start")), True).over(along))
    return {(r.file, r.start): r.first for r in blocks.where("inside").select("file", "start", F.col("first")).collect()}


def _joined(lines: pa.Array) -> str:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")[0].as_py()


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, pa.Array]]:
    """Runs of lines of one block."""
    for batch in batches:
        lines, files, starts = batch.columns
        codes, starts = np.asarray(files.dictionary_encode().indices), starts.to_numpy()
        edges = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(lines)]):
            if b > a:
                yield (files[a].as_py(), int(starts[a])), lines[a:b]


def _records(batches: Iterator[pa.RecordBatch], header: str, inside: dict[Block, int]) -> Iterator[tuple[Block, bool, str]]:
    """Texts of one or more records; True marks a piece of a record that a border cuts.

    The header of each file is left out.
    """
    block, rest, piece, skip = None, [], False, False
    for at, lines in _by_block(batches):
        if at != block:
            if rest:
                yield block, True, "\n".join(rest)
            block, rest, piece, skip = at, [], at in inside, at[1] == 0
            odd = int(piece)
        quotes = odd + np.cumsum(pc.count_substring(lines, '"').to_numpy())
        odd = int(quotes[-1]) % 2
        ends = np.flatnonzero(quotes % 2 == 0) + 1
        done = 0
        if len(ends) and (piece or skip):
            done = int(ends[0])
            first = "\n".join([*rest, _joined(lines[:done])])
            if piece:
                yield block, True, first
            elif first.removesuffix("\r") != header:
                raise ValueError(f"the header of {block[0]} differs from that of other files: {first[:200]}")
            rest, piece, skip = [], False, False
        if len(ends) and ends[-1] > done:
            yield block, False, "\n".join([*rest, _joined(lines[done:ends[-1]])])
            rest = []
        done = int(ends[-1]) if len(ends) else 0
        if done < len(lines):
            rest.append(_joined(lines[done:]))
    if rest:
        yield block, True, "\n".join(rest)


def _parsed(text: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The records of a text: an empty field is null, a quoted empty one an empty text."""
    data = (text + "\n").encode()
    table = csv.read_csv(
        pa.BufferReader(data), csv.ReadOptions(use_threads=False, block_size=len(data) + 1, column_names=names),
        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=len(names) > 1),
        csv.ConvertOptions(column_types={name: pa.string() for name in names}, strings_can_be_null=True, quoted_strings_can_be_null=False, null_values=[""]))
    return table.to_batches()


def read_csv(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All records of the comma-separated UTF-8 files under ``path``, every column as text.

    Columns take their names from the header line, which all files share.  Quotes stand around
    fields and are doubled inside; nothing else is an escape.  An empty field is NULL and a quoted
    empty one an empty text; blanks stay as they are.  A record with too many or too few fields, or
    a quote that is never closed, stops the read, since rows would be lost otherwise.  Without any
    line there are no columns.
    """
    lines = _lines(spark, path, block_bytes)
    header = lines.where("start = 0").select("line").first()
    if header is None:
        return spark.createDataFrame([], T.StructType())
    header = header.line.removesuffix("\r")
    names = [str(name) for name in csv.read_csv(pa.BufferReader((header + "\n").encode())).column_names]
    schema = T.StructType([T.StructField(name.removeprefix("\ufeff"), T.StringType()) for name in names])
    inside = _cut_blocks(lines)

    def whole(batches):
        for block, piece, text in _records(batches, header, inside):
            if not piece:
                yield from _parsed(text, names)
            elif block not in inside and (block[0], block[1]) not in reached:
                raise ValueError(f"a quote is never closed after byte {block[1]} of {block[0]}")

    def pieces(batches):
        for (file, start), piece, text in _records(batches, header, inside):
            if piece:
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([inside.get((file, start), start)]), pa.array([start]), pa.array([text])], ["file", "first", "start", "text"])

    def mended(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield from _parsed(text, names)

    reached = {(file, first) for (file, _), first in inside.items()}
    records = lines.mapInArrow(whole, schema)
    if not inside:
        return records
    # the pieces between one block that begins a record and the next, in order, are whole records again
    cut = lines.mapInArrow(pieces, "file string, first long, start long, text string").withColumn("place", F.monotonically_increasing_id())
    texts = cut.groupBy("file", "first").agg(F.array_sort(F.collect_list(F.struct("start", "place", "text"))).alias("pieces"))
    return records.unionAll(texts.select(F.array_join("pieces.text", "\n").alias("text")).mapInArrow(mended, schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated files that :func:`read_csv` reads back without a change."""
    df.write.mode("overwrite").csv(path, header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
