"""Archives hold every page; equal payloads are stored once."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

from kontor.llm.web_archive import archive_chunks, archive_records, write_archives


def test_pages_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "u", "line\r\n\r\nWARC/1.1\r\n" * 50),
             (6, "http://f", "x" * 1000), (7, "http://g", "x" * 1000), (7, "http://g", "x" * 1000), (None, "http://h", "no id"), (9, "http://i", "<b>" + "長い" * 300)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = archive_chunks(write_archives(archive_records(docs), scratch + "/a", chunk_bytes=64), chunk_bytes=100).collect()
    payloads = defaultdict(bytes)
    for c in sorted(chunks, key=lambda c: c.chunk):
        if c.record_type == "response" and c.page_id != 7:
            payloads[c.page_id] += c.data
    html = {p: (h or "").encode() for p, _, h in pages}
    ends = {c.page_id: c for c in chunks if c.last}
    assert sum(c.last for c in chunks) == len(pages)
    for page, data in html.items():
        end = ends[page]
        assert end.bytes_so_far == len(data) and end.digest_so_far == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert page == 7 or end.record_type == "revisit" or payloads[page] == data
    assert {p: (e.record_type, e.refers_to) for p, e in ends.items() if e.refers_to} == {1: ("revisit", 2), 3: ("revisit", 4), 6: ("revisit", 7)}
    assert archive_chunks(write_archives(archive_records(docs.limit(0)), scratch + "/b")).count() == 0
    large = archive_records(docs, least=10**6).collect()
    assert {r.record_type for r in large} == {"response"}
