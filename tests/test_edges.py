"""Edge cases: dirty dates, wide prices, header lines, orphans, namesakes, ties, zero divisors."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kontor import jobs
from kontor.functions.dates import day_first_date, ytd_bounds
from kontor.plans.marts import SalesTables
from kontor.schemas import ORDER_LINES
from kontor.sources import raw as R
from kontor.sources.csv_records import write_csv
from tests import golden


def test_day_first_dates_are_strict(spark):
    texts = ["04/07/2010", "4/7/2010", "31/02/2010", "2010-07-04", " 04/07/2010", "", None,
             "29/02/2012", "29/02/2011", "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(day_first_date("s").alias("d")).collect()]
    assert got == [dt.date(2010, 7, 4), None, None, None, None, None, None,
                   dt.date(2012, 2, 29), None, None]


def test_leap_day_maps_to_28_february():
    assert ytd_bounds(dt.date(2012, 2, 29)) == (dt.date(2012, 1, 1), dt.date(2012, 2, 29),
                                                dt.date(2011, 1, 1), dt.date(2011, 2, 28))


def test_csv_extract_keeps_wide_prices_and_skips_header(spark, scratch):
    rows = [(1, 1, 5, 2, D("100.50000000"), D("0.1")), (1, 2, 6, 1, D("7.25"), None)]
    df = spark.createDataFrame(rows, ORDER_LINES.schema)
    path = os.path.join(scratch, "order_lines.csv")
    write_csv(df, path)
    back = R.read_raw(spark, scratch, "order_lines", fmt="csv")
    got = sorted(back.collect())
    assert len(got) == 2
    assert got[0].UnitPrice == D("100.50000000")
    assert back.where(F.col("OrderID").isNull()).count() == 0


@pytest.fixture()
def odd_gold(spark, scratch):
    # Made-up rows for the test: a line of an unknown product, a line with no product,
    # two customers sharing a company name, a dirty date and an exact repeat line.
    lines = golden.LINES + [(101, 3, 99, 1, D("5"), D("0")), (102, 2, None, 1, D("5"), D("0")),
                            (101, 1, 1, 2, D("10.000"), D("0"))]
    customers = golden.CUSTOMERS + [
        (4, "Alpha Moda", "D", "Zadar", "Croatia", 2, None, None, None, None, None)]
    headers = golden.HEADERS + [(107, "15/01/2010", 4, 1, 1, 1.0), (108, "2010-01-15", 4, 1, 1, 1.0)]
    lines += [(107, 1, 1, 3, D("10.000"), D("0")), (108, 1, 1, 3, D("10.000"), D("0"))]
    return golden.write_tables(spark, scratch, order_lines=lines, customers=customers,
                               order_headers=headers)


def test_orphans_stay_in_line_customer_only(spark, odd_gold):
    t = SalesTables(spark, odd_gold)
    assert t.line_customer.count() == 12
    assert t.sales_wide.count() == 10
    reasons = {(r.order_id, r.line_no): r.reason
               for r in jobs.orphan_order_lines(spark, odd_gold).collect()}
    assert reasons == {(101, 3): "no_product", (102, 2): "no_product"}


def test_namesakes_merge_by_name_not_by_id(spark, odd_gold):
    totals = {(r.year, r.company_name): r.ordered_amount_sum
              for r in jobs.partner_year_totals(spark, odd_gold).collect()}
    # Customer 1 (2 lines of product 1 in 2010) and namesake 4 (one dated line) merge.
    assert totals[(2010, "Alpha Moda")] == D("60.00")
    per_customer = {r.customer_id for r in jobs.avg_sale_per_transaction(spark, odd_gold).collect()}
    assert {1, 4} <= per_customer


def test_rows_without_a_date_are_kept_but_not_dated(spark, odd_gold):
    t = SalesTables(spark, odd_gold)
    undated = t.line_customer.where(F.col("order_date").isNull()).collect()
    assert [(r.order_id, r.fiscal_year) for r in undated] == [(108, None)]
    bad = {(r.table_name, r.order_id): r.raw_text
           for r in jobs.unparsed_dates(spark, odd_gold).collect()}
    assert bad == {("order_headers", 108): "2010-01-15"}


def test_ties_at_rank_n(spark):
    rows = [(2011, "a", D("10")), (2011, "b", D("9")), (2011, "c", D("9")), (2011, "d", D("8"))]
    df = spark.createDataFrame(rows, "year int, company_name string, s decimal(38,2)")
    from kontor.operators.ranking import top_k, top_n_within
    kept = top_n_within(df, ["year"], "s", 2).collect()
    assert sorted(r.company_name for r in kept) == ["a", "b", "c"]
    first = top_k(df, [F.col("s").desc(), F.col("company_name")], 2).collect()
    assert [r.company_name for r in first] == ["a", "b"]


def test_zero_divisors_give_null(spark, scratch):
    # Made-up rows: a customer whose earlier year sums to zero.
    lines = golden.LINES + [(109, 1, 1, 0, D("10.000"), D("0")), (110, 1, 1, 1, D("1.000"), D("0"))]
    headers = golden.HEADERS + [(109, "01/02/2010", 4, 1, 1, 1.0), (110, "01/02/2011", 4, 1, 1, 1.0)]
    customers = golden.CUSTOMERS + [(4, "Delta", "D", "Rab", "Croatia", 1, None, None, None, None, None)]
    folder = golden.write_tables(spark, scratch, order_lines=lines, order_headers=headers,
                                 customers=customers)
    yoy = {r.customer_id: r for r in jobs.year_over_year(spark, folder).collect()}
    assert yoy[4].previous_sales == 0 and yoy[4].sales_change_pct is None
    assert yoy[4].previous_quantity == 0 and yoy[4].quantity_change_pct is None
    assert yoy[1].sales_change_pct == 42.86


def test_empty_slice(spark, sf0001):
    r = jobs.slice_total(spark, sf0001, customer_id=-1).collect()[0]
    assert r.sales is None and r.lines == 0
