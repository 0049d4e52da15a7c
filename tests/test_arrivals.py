"""Late orders and merging new ones into the lines by month."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kontor import jobs
from kontor.operators.running import highest_before
from kontor.plans.arrivals import LATE_ORDER_REPORT_SQL, late_order_report, merge_new_orders
from kontor.plans.layers import Layers, lines_by_month, partition_lines_by_month
from kontor.plans.marts import SalesTables
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_late_orders_equal_a_plain_window(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert assert_same(jobs.late_order_report(spark, folder), LATE_ORDER_REPORT_SQL, folder) > 0


def test_late_orders_by_hand(spark):
    days = [(1, 7, 5), (2, 7, 9), (3, None, 6), (4, 8, 9), (5, None, 2), (6, 9, None)]
    headers = spark.createDataFrame([(i, c, d and dt.date(2012, 5, d)) for i, c, d in days], "order_id long, customer_id long, order_date date")
    got = [(r.order_id, r.latest_seen.day, r.days_late, r.customer_late_orders) for r in late_order_report(headers).orderBy("order_id").collect()]
    assert got == [(3, 9, 3, 2), (5, 9, 7, 2)]


def test_highest_before_is_worked_out_range_by_range(spark):
    df = spark.range(5000).select(F.col("id"), F.pmod(F.xxhash64("id"), F.lit(100_000)).alias("v"), F.floor(F.col("id") / 3).alias("o"))
    got = highest_before(df, "o", "v", "top")
    top, before, rows = None, None, sorted(map(tuple, df.collect()))
    want = {}
    for i, v, o in rows:
        if i % 3 == 0:  # three rows share a place
            before = top
        want[i] = before
        top = v if top is None else max(top, v)
    assert {r.id: r.top for r in got.collect()} == want
    # small partitions are joined unless told otherwise
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = highest_before(df, "o", "v", "top").groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in rows) < 5000 / 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_merging_equals_a_full_build_and_keeps_other_months(spark, odd_dir, scratch):
    lay, every = Layers(spark, scratch + "/m", prefix="a1_"), SalesTables(spark, odd_dir)
    orders = every.raw("order_headers").select("OrderID").distinct()
    late = F.col("OrderID") >= orders.agg(F.percentile("OrderID", F.lit(0.97))).first()[0]
    part = lambda rows: SalesTables(spark, odd_dir, given={n: every.raw(n).where(rows) for n in ("order_headers", "order_lines")})
    partition_lines_by_month(part(~late), lay)
    files = lambda: {(r.y, r.m, r.f) for r in lay.table("presentation", "lines_by_month").select(
        F.col("fiscal_year").alias("y"), F.col("fiscal_month").alias("m"), F.input_file_name().alias("f")).distinct().collect()}
    before = files()
    report = merge_new_orders(part(late), lay).collect()
    after = files()
    got, want = lay.table("presentation", "lines_by_month"), lines_by_month(every)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    gained = {(r.fiscal_year, r.fiscal_month) for r in report if r.rewritten}
    assert before <= after and {(y, m) for y, m, _ in after - before} == gained
    assert 0 < len(gained) < len(report) and all((r.lines_after > r.lines_before) == r.rewritten for r in report)
    again = merge_new_orders(part(late), lay).collect()
    assert not any(r.rewritten for r in again) and files() == after
    assert {r.lines_after for r in again} == {r.lines_after for r in report}
