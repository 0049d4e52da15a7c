"""The chance to order again: better than the true share of all, and blind to what came later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kontor import jobs
from kontor.plans.retention import customer_reorder_chance

HEADERS = "order_id long, customer_id long, order_date date"


def _squared_errors(rows) -> tuple[float, float]:
    share = sum(r.reordered for r in rows) / len(rows)
    return sum((r.chance - r.reordered) ** 2 for r in rows) / len(rows), share * (1 - share)


@pytest.mark.parametrize("as_of", [dt.date(2011, 7, 1), dt.date(2012, 7, 1)])
def test_better_than_the_share_of_all_customers(spark, sf001, as_of):
    rows = jobs.customer_reorder_chance(spark, sf001, as_of).collect()
    error, of_share = _squared_errors(rows)
    assert len(rows) >= 500 and error < 0.95 * of_share


def test_one_row_per_customer_and_later_orders_do_not_matter(spark, sf001):
    as_of = dt.date(2012, 7, 1)
    headers = jobs.tables(spark, sf001).headers
    before = headers.where(F.col("order_date") < F.lit(as_of))
    full = {r.customer_id: r.chance for r in customer_reorder_chance(headers, as_of).collect()}
    cut = customer_reorder_chance(before, as_of).collect()
    assert {r.customer_id: r.chance for r in cut} == full and not any(r.reordered for r in cut)
    assert len(cut) == before.where("customer_id is not null").select("customer_id").distinct().count()


def test_odd_rows_and_edges_of_the_period(spark, odd_dir):
    assert all(0 <= r.chance <= 1 and r.reordered is not None for r in jobs.customer_reorder_chance(spark, odd_dir).collect())
    day, as_of = dt.timedelta(days=1), dt.date(2012, 7, 1)
    dates = [(1, as_of - day), (1, as_of), (2, as_of - day), (2, as_of + 90 * day), (3, as_of), (4, None), (None, as_of - day)]
    rows = spark.createDataFrame([(i, c, d) for i, (c, d) in enumerate(dates)], HEADERS)
    got = {r.customer_id: (r.chance, r.reordered) for r in customer_reorder_chance(rows, as_of).collect()}
    assert got == {1: (0.5, True), 2: (0.5, False)}
    assert customer_reorder_chance(spark.createDataFrame([], HEADERS)).count() == 0
