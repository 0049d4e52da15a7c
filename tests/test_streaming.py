"""Streams resume after a stop without losing or doubling rows.

The test splits a raw table into several arriving files, one of which
repeats rows of an earlier file, processes the first file, stops, adds
the rest and restarts from the same checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kontor import jobs
from kontor.plans import processed as P
from kontor.plans.layers import processed_schema
from kontor.schemas import RAW_TABLES
from kontor.streaming import ingest as S
from kontor.streaming import sales as SS
from tests.compare import assert_same


def _stage_files(spark, raw_path, folder, table):
    """Write the table as three files plus one file of repeated rows."""
    raw = spark.read.parquet(raw_path)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    paths = []
    for i, part in enumerate(parts):
        p = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    repeat = os.path.join(folder, "part3")
    parts[0].limit(500).coalesce(1).write.parquet(repeat)
    paths.append(repeat)
    files = []
    for p in paths:
        files += [os.path.join(p, f) for f in os.listdir(p) if f.endswith(".parquet")]
    return files


def _arrive(files, dest, table):
    os.makedirs(dest, exist_ok=True)
    for i, f in enumerate(files):
        os.link(f, os.path.join(dest, f"{table}-{len(os.listdir(dest)):03d}.parquet"))


def test_order_lines_stream_resumes(spark, odd_dir, scratch):
    files = _stage_files(spark, os.path.join(odd_dir, "order_lines.parquet"),
                         os.path.join(scratch, "staged"), "order_lines")
    source, target, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    _arrive(files[:1], source, "order_lines")
    S.ingest_order_lines_stream(spark, source, target, ckpt).awaitTermination()
    first = spark.read.parquet(target).count()
    _arrive(files[1:], source, "order_lines")
    S.ingest_order_lines_stream(spark, source, target, ckpt, max_files=1).awaitTermination()
    out = S.read_ingested(spark, target, processed_schema(spark, "order_lines"))
    assert 0 < first < out.count()
    assert_same(out, P.INGEST_ORDER_LINES_SQL, odd_dir)


def test_shipping_stream_resumes(spark, odd_dir, scratch):
    files = _stage_files(spark, os.path.join(odd_dir, "shipping.parquet"),
                         os.path.join(scratch, "staged"), "shipping")
    source, target, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    _arrive(files[:2], source, "shipping")
    S.ingest_shipping_stream(spark, source, target, ckpt).awaitTermination()
    _arrive(files[2:], source, "shipping")
    S.ingest_shipping_stream(spark, source, target, ckpt).awaitTermination()
    assert_same(S.read_ingested(spark, target, processed_schema(spark, "shipping")), P.INGEST_SHIPPING_SQL, odd_dir)


def test_yearly_country_sales_resume_and_wait_for_headers(spark, odd_dir, scratch):
    files = _stage_files(spark, os.path.join(odd_dir, "order_lines.parquet"),
                         os.path.join(scratch, "staged"), "order_lines")
    raw = os.path.join(scratch, "raw")
    _arrive(files[:2], raw, "order_lines")
    spark.read.parquet(os.path.join(odd_dir, "customers.parquet")).write.parquet(os.path.join(raw, "customers.parquet"))
    headers = spark.read.parquet(os.path.join(odd_dir, "order_headers.parquet"))
    early, late = headers.where("OrderID % 2 = 0"), headers.where("OrderID % 2 != 0")
    early.write.parquet(os.path.join(raw, "order_headers.parquet"))
    first = jobs.stream_yearly_country_sales(spark, raw).agg(F.sum("sales")).first()[0]
    late.write.mode("append").parquet(os.path.join(raw, "order_headers.parquet"))
    _arrive(files[2:], raw, "order_lines")
    both = jobs.stream_yearly_country_sales(spark, raw)
    assert 0 < first < both.agg(F.sum("sales")).first()[0]
    assert_same(both, SS.STREAM_YEARLY_COUNTRY_SALES_SQL, odd_dir)


def test_streams_fill_the_tables_of_the_batch_jobs(spark, odd_dir, scratch):
    """Also after a stop and a restart with more files."""
    for table, job, sql in (("order_lines", jobs.stream_ingest_order_lines, P.INGEST_ORDER_LINES_SQL),
                            ("shipping", jobs.stream_ingest_shipping, P.INGEST_SHIPPING_SQL)):
        files = _stage_files(spark, os.path.join(odd_dir, f"{table}.parquet"), os.path.join(scratch, f"staged-{table}"), table)
        raw = os.path.join(scratch, f"raw-{table}")
        _arrive(files[:1], raw, table)
        first = job(spark, raw, f"{scratch}/{table}").count()
        assert first == spark.table(f"processed.{table}").count() > 0
        _arrive(files[1:], raw, table)
        job(spark, raw, f"{scratch}/{table}")
        assert_same(spark.table(f"processed.{table}"), sql, odd_dir)


def test_empty_extracts_give_empty_tables(spark, scratch):
    for table, spec in RAW_TABLES.items():
        spark.createDataFrame([], spec.schema).coalesce(1).write.parquet(f"{scratch}/raw/{table}.parquet")
    assert jobs.stream_ingest_shipping(spark, f"{scratch}/raw").count() == 0
    assert jobs.stream_ingest_order_lines(spark, f"{scratch}/raw").count() == 0
    assert jobs.stream_yearly_country_sales(spark, f"{scratch}/raw").count() == 0
