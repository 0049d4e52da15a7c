"""Write web pages as WARC archives and read archives back as a table of chunks.

A payload travels as rows of (record, chunk number, data), each with the number of bytes and the
digest so far, so a very large one is never assembled in the Python that writes or reads it.
Pages with a payload that another record already holds become ``revisit`` records without it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.shared_files import opened, written_whole
from kontor.session import shared_dir

CHUNK_BYTES = 1 << 20
_BASE32 = "0123456789abcdefghijklmnopqrstuv", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = re.compile(r"<urn:page:(-?\d+|none)>")
_CHUNKS = "page_id long, record_type string, refers_to long, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.lower(F.concat(*parts)), *_BASE32)


def archive_records(pages: DataFrame, least: int = 0) -> DataFrame:
    """Decide the record type of each page (``page_id``, ``url``, ``html``).

    Of equal payloads of at least ``least`` bytes the one with the largest page_id is the
    response and the others revisit it.  Rows that share that largest page_id are all responses,
    as are all rows if none of the equal ones has a page_id.  A null html is an empty payload.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("payload_digest", payload_digest(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # joined on one column more than grouped, so that a payload with very many copies can be split
    equal = rows.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"), F.max("page_id").alias("first"), F.count("*").alias("n"))
    equal = equal.where((F.col("n") > 1) & (F.col("payload_bytes") >= least)).drop("n")
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(equal, ["payload_digest", "payload_bytes"], "left").select(
        "page_id", "url", "payload_bytes", "payload_digest", F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first")).alias("refers_to"), F.when(~revisits, F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, folder: str, written_at: datetime | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one compressed archive per task; returns their paths and record counts (one row each)."""
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    last = F.greatest(F.lit(0), F.floor((F.coalesce(F.octet_length("payload"), F.lit(0)) - 1) / chunk_bytes)).cast("int")
    chunks = records.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    chunks = chunks.withColumn("payload", F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        name, n = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with written_whole(folder, name) as out:
            while first is not None:
                for row in range(first.num_rows):
                    r = {c: first.column(c)[row].as_py() for c in first.schema.names}
                    if r["chunk"] == 0:
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # each record is a gzip member
                        out.write(packer.compress(_head(r, date)))
                    out.write(packer.compress(r["payload"] or b""))
                    if r["chunk"] == r["last"]:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        n += 1
                first = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    chunks.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/files")
    return records.sparkSession.read.parquet(f"{folder}/files")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _head(r: dict, date: str) -> bytes:
    """WARC header and the HTTP header before the payload, which has the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r['payload_bytes']}\r\n\r\n".encode()
    held = r["payload_bytes"] if r["record_type"] == "response" else 0
    lines = ["WARC/1.1", f"WARC-Type: {r['record_type']}", f"WARC-Record-ID: {_name(r['page_id'])}", f"WARC-Date: {date}"]
    if url := re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", r["url"] or ""):
        lines.append(f"WARC-Target-URI: {url}")
    if r["record_type"] == "revisit":
        lines += [f"WARC-Refers-To: {_name(r['refers_to'])}", f"WARC-Profile: {_REVISIT}"]
    lines += [f"WARC-Payload-Digest: sha1:{r['payload_digest']}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + held}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _fields(source) -> dict[str, str]:
    fields = {}
    while (line := source.readline()) not in (b"\r\n", b""):
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return fields


def read_archive(source, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """Chunk rows of one archive in its order."""
    with gzip.GzipFile(fileobj=source) as text:
        while text.readline():
            fields = _fields(text)
            body = int(fields["content-length"])
            start = text.tell()
            http = _fields_after_status(text)
            left = body - (text.tell() - start)
            page, refers = (None if not (m := _RECORD.match(fields.get(k, ""))) or m[1] == "none" else int(m[1]) for k in ("warc-record-id", "warc-refers-to"))
            kind, chunk, seen, digest = fields["warc-type"], 0, 0, hashlib.sha1()
            while True:
                data = text.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError("archive cut short")
                left, seen = left - len(data), seen + len(data)
                digest.update(data)
                so_far = base64.b32encode(digest.digest()).decode()
                if not left and kind == "revisit":
                    seen, so_far = int(http["content-length"]), fields["warc-payload-digest"].partition(":")[2]
                elif not left and so_far != fields["warc-payload-digest"].partition(":")[2]:
                    raise ValueError(f"payload of record {fields['warc-record-id']} does not match its digest")
                yield page, kind, refers, chunk, data if with_data else None, seen, so_far, not left
                chunk += 1
                if not left:
                    break
            text.read(4)


def _fields_after_status(source) -> dict[str, str]:
    source.readline()
    return _fields(source)


def archive_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Chunk table of archives listed by ``path``: a row per chunk, an empty payload has one.

    The last chunk of a record has the digest and length of its full payload; those of a revisit
    come from its header.  A payload that does not match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with opened(path) as source:
                    rows, held = [], 0
                    for row in read_archive(source, chunk_bytes, with_data):
                        rows.append(row)
                        held += len(row[4] or b"")
                        if held >= 16 * chunk_bytes or len(rows) == 10_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    return files.select("path").repartitionByRange(max(1, files.count()), "path").mapInArrow(read, _CHUNKS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_())
    names = [c.split()[0] for c in _CHUNKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    records = archive_records(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    chunks = archive_chunks(write_archives(records, shared_dir(spark, "archives")), with_data=False)
    return chunks.where("last").select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to")
