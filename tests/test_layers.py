"""Stored layers: ingestion, marts, publishing and repeatable reruns."""

from __future__ import annotations

import datetime as dt
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from kontor import jobs
from kontor.plans import layers as L
from kontor.plans.marts import SalesTables
from tests.compare import duck


def test_refresh_all_layers_is_repeatable(spark, sf0001, scratch):
    lay = L.Layers(spark, scratch + "/run", prefix="t1_")
    first = {(r.layer, r.table_name): r.row_count
             for r in L.refresh_all_layers(spark, sf0001, lay).collect()}
    second = {(r.layer, r.table_name): r.row_count
              for r in L.refresh_all_layers(spark, sf0001, lay).collect()}
    assert first == second
    assert len(first) == 8 + 4 + len(L.PUBLISHED)
    _, rows = duck("SELECT count(*) FROM (SELECT DISTINCT OrderID, LineNO FROM order_lines)", sf0001)
    assert first[("processed", "order_lines")] == rows[0][0]
    # The marts built from stored processed tables equal the ones built from raw.
    raw_marts = SalesTables(spark, sf0001)
    assert first[("presentation", "sales_wide")] == raw_marts.sales_wide.count()
    stored = lay.table("presentation", "sales_wide")
    assert stored.exceptAll(raw_marts.sales_wide).count() == 0


def test_ingest_order_headers_partitioned_and_typed(spark, sf0001, scratch):
    lay = L.Layers(spark, scratch + "/h", prefix="t2_")
    stored = L.ingest(spark, sf0001, "order_headers", lay)
    assert stored.columns == L.PROCESSED_COLUMNS["order_headers"]
    assert dict(stored.dtypes)["fiscal_year"] == "int"
    assert stored.select("ingestion_date").distinct().collect()[0][0] == dt.datetime(2013, 1, 15)
    raw = SalesTables(spark, sf0001).processed("order_headers")
    assert stored.exceptAll(raw.select(*stored.columns)).count() == 0
    assert raw.select(*stored.columns).exceptAll(stored).count() == 0
    # One folder per year plus one for rows without a date.
    years = {r[0] for r in stored.select("fiscal_year").distinct().collect()}
    assert None in years


def test_partition_lines_by_month_reads_one_month(spark, sf0001, scratch):
    lay = L.Layers(spark, scratch + "/m", prefix="t3_")
    t = SalesTables(spark, sf0001)
    stored = L.partition_lines_by_month(t, lay)
    month = L.read_month(lay, 2010, 3)
    want = stored.where((F.col("fiscal_year") == 2010) & (F.col("fiscal_month") == 3))
    assert month.count() == want.count() > 0
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()


def test_lines_of_year_views(spark, sf0001, scratch):
    lay = L.Layers(spark, scratch + "/y", prefix="t4_")
    t = SalesTables(spark, sf0001)
    stored = L.lines_of_year(t, lay, (2010, 2011))
    v2010 = spark.table(lay.name("presentation", "lines_2010"))
    assert v2010.count() == stored.where("year = 2010").count() > 0
    assert {r[0] for r in stored.select("year").distinct().collect()} == {2010, 2011}


def test_register_raw_tables_counts_all_rows(spark, sf0001, scratch):
    lay = L.Layers(spark, scratch + "/r", prefix="t5_")
    out = {r.table_name: r.row_count for r in L.register_raw_tables(spark, sf0001, lay).collect()}
    again = {r.table_name: r.row_count for r in L.register_raw_tables(spark, sf0001, lay).collect()}
    assert out == again
    _, rows = duck("SELECT count(*) FROM order_lines", sf0001)
    assert out["order_lines"] == rows[0][0]
    assert spark.table(lay.name("raw", "product")).schema == \
        jobs.tables(spark, sf0001).raw("product").schema


def test_publish_results_stores_each_result(spark, sf0001, scratch):
    lay = L.Layers(spark, scratch + "/p", prefix="t6_")
    t = SalesTables(spark, sf0001)
    counts = {r.table_name: r.row_count for r in L.publish_results(t, lay).collect()}
    assert set(counts) == set(L.PUBLISHED)
    for name, build in L.PUBLISHED.items():
        stored = lay.table("presentation", name)
        direct = build(t)
        assert counts[name] == direct.count()
        assert stored.exceptAll(direct).count() == 0


def test_lines_meet_their_orders_once(spark, sf0001, scratch):
    class Counted(SalesTables):
        met = 0

        @property
        def orders(self):
            Counted.met += 1
            return super().orders

    L.publish_results(Counted(spark, sf0001), L.Layers(spark, scratch + "/once", prefix="t18_"), {})
    assert Counted.met == 1


def test_independent_results_are_stored_at_the_same_time(spark, sf0001, scratch):
    both = Barrier(2, timeout=30)

    def result(tables):
        both.wait()
        return spark.range(3).toDF("n")

    counts = L.publish_results(SalesTables(spark, sf0001), L.Layers(spark, scratch + "/both", prefix="t19_"), {"one": result, "two": result})
    assert sorted(map(tuple, counts.collect())) == [("one", 3), ("two", 3)]


def test_readers_get_the_old_rows_until_the_new_ones_are_complete(spark, scratch):
    lay = L.Layers(spark, scratch + "/v", prefix="t7_")
    rows = lambda: sorted(r.n for r in lay.table("presentation", "numbers").collect())
    lay.save(spark.range(3).toDF("n"), "presentation", "numbers")
    lay.stage(spark.range(5).toDF("n"), "presentation", "numbers")
    assert rows() == [0, 1, 2]
    lay.switch("presentation", ["numbers"])
    assert rows() == [0, 1, 2, 3, 4]
    with pytest.raises(Exception):
        lay.save(spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("n")), "presentation", "numbers")
    assert rows() == [0, 1, 2, 3, 4]
    for n in (7, 2):
        assert lay.save(spark.range(n).toDF("n"), "presentation", "numbers").count() == n == len(rows())


def test_files_of_a_partition_follow_its_size(spark, scratch):
    lay = L.Layers(spark, scratch + "/f", prefix="t8_")
    df = spark.range(0, 20_000, 1, 32).select("id", (F.col("id") % 6).cast("int").alias("part"))
    stored = lay.save(df, "processed", "spread", partition_by=["part"])
    assert stored.columns == ["id", "part"] and stored.count() == 20_000
    assert stored.select(F.input_file_name()).distinct().count() == 6
