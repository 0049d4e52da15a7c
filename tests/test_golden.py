"""The golden example: as-written business figures and intended growth figures by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from kontor import jobs
from tests import golden


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _by_customer(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_average_sale_per_transaction(spark, gold):
    got = _by_customer(jobs.avg_sale_per_transaction(spark, gold), "avg_sale", "orders")
    assert got == {1: (D("56.67"), 3), 2: (D("90.00"), 2), 3: (D("20.02"), 1)}


def test_sales_per_customer(spark, gold):
    got = _by_customer(jobs.sales_per_customer(spark, gold), "sales")
    assert got == {1: (D("170.00"),), 2: (D("180.00"),), 3: (D("20.02"),)}


def test_price_point_totals(spark, gold):
    assert _by_customer(jobs.price_point_totals(spark, gold, 2010), "total") == \
        {1: (D("50.00"),), 2: (D("120.00"),)}
    assert _by_customer(jobs.price_point_totals(spark, gold, 2011), "total") == \
        {1: (D("100.00"),), 2: (D("60.00"),), 3: (D("20.02"),)}
    rounded = _by_customer(jobs.price_point_totals(spark, gold, 2011, round_lines=True), "total")
    assert rounded[3] == (D("20.03"),)


def test_customer_abs_change(spark, gold):
    got = _by_customer(jobs.customer_abs_change(spark, gold), "abs_change", "change_pct")
    assert got == {1: (D("50.00"), 50.0), 2: (D("60.00"), 100.0)}


def test_customer_crossed_totals(spark, gold):
    got = _by_customer(jobs.customer_crossed_totals(spark, gold),
                       "previous_total", "current_total", "difference")
    assert got == {1: (D("50.00"), D("200.00"), D("150.00")),
                   2: (D("120.00"), D("60.00"), D("60.00"))}


def test_cohort_cumulative_growth(spark, gold):
    got = _by_customer(jobs.cohort_cumulative_growth(spark, gold),
                       "running_total", "previous_running", "growth_pct")
    assert got == {1: (D("36210.00"), None, None),
                   2: (D("36210.00"), D("36210.00"), 0.0),
                   3: (D("36350.00"), D("36210.00"), 0.39)}


def test_year_over_year(spark, gold):
    got = _by_customer(jobs.year_over_year(spark, gold),
                       "previous_sales", "current_sales", "sales_change_pct")
    assert got == {1: (D("70"), D("100"), 42.86), 2: (D("120"), D("60"), -50.0),
                   3: (D("0"), D("20.02"), None)}


def test_ytd_vs_last_ytd(spark, gold):
    got = _by_customer(jobs.ytd_vs_last_ytd(spark, gold, dt.date(2011, 6, 30)),
                       "last_ytd_sales", "ytd_sales", "sales_growth_pct")
    assert got == {1: (D("50"), D("100"), 100.0), 2: (D("120"), D("0"), -100.0),
                   3: (D("0"), D("20.02"), None)}


def test_overall_average_sale(spark, gold):
    r = jobs.overall_average_sale(spark, gold).collect()[0]
    assert (r.sales, r.orders, r.customers, r.per_order, r.per_customer) == \
        (D("370.02"), 6, 3, D("61.67"), D("123.34"))


def test_mart_sizes(spark, gold):
    assert jobs.on_order_mart(spark, gold).count() == 5
    assert jobs.order_line_pairs(spark, gold).count() == 12
    counts = {r.name: r.rows for r in jobs.mart_row_counts(spark, gold).collect()}
    assert counts == {"lines": 8, "line_product": 8, "line_customer": 8, "sales_wide": 8,
                      "on_order": 5}


def test_expected_revenue_does_not_overflow(spark, gold):
    rows = {r.product_id: r for r in jobs.narrow_product_measures(spark, gold).collect()}
    assert rows[2].expected_revenue is None and rows[2].overflowed == 1
    wide = {r.product_id: r.expected_revenue
            for r in jobs.tables(spark, gold).products.collect()}
    assert wide[2] == D("12000.00")


def test_monthly_ytd_series_carries_forward(spark, gold):
    rows = {(r.customer_id, r.month): (r.ytd_sales, r.last_year_ytd_sales)
            for r in jobs.monthly_ytd_series(spark, gold).collect()}
    # Customer 1 buys in January and September 2010: months between carry January's total.
    assert rows[(1, dt.date(2010, 5, 1))] == (D("50"), None)
    assert rows[(1, dt.date(2010, 12, 1))] == (D("70"), None)
    assert rows[(1, dt.date(2011, 1, 1))] == (D("0"), D("50"))
    assert rows[(1, dt.date(2011, 2, 1))] == (D("100"), D("50"))
    # Every customer runs from January of its first year to December 2012.
    assert sum(1 for (c, _) in rows if c == 3) == 24
    assert sum(1 for (c, _) in rows if c == 1) == 36
