"""Approximate distinct counts stay within the promised error of the exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kontor import jobs
from tests.conftest import data_root


def _errors(approx, exact, keys, col):
    # NULL is a group of its own, so keys are matched null-safely.
    cond = [approx[k].eqNullSafe(exact[k]) for k in keys]
    joined = approx.join(exact, cond, "full_outer").collect()
    errs = []
    for r in joined:
        a, e = r[col], r["exact"]
        assert a is not None and e is not None
        errs.append((e, abs(a - e) / e))
    return errs


def test_distinct_customers_by_year(spark):
    d = os.path.join(data_root(), "sf0.1")
    approx = jobs.approx_distinct_customers_by_year(spark, d)
    lc = jobs.tables(spark, d).line_customer.where("fiscal_year IS NOT NULL")
    exact = lc.groupBy(F.col("fiscal_year").alias("year"), "country").agg(
        F.count_distinct("customer_id").alias("exact"))
    errs = _errors(approx, exact, ["year", "country"], "customers")
    assert max(e for _, e in errs) <= 0.15
    assert sum(e <= 0.05 for _, e in errs) >= 0.95 * len(errs)


def test_distinct_orders_by_product(spark):
    d = os.path.join(data_root(), "sf0.1")
    approx = jobs.approx_distinct_orders_by_product(spark, d)
    lp = jobs.tables(spark, d).line_product
    exact = lp.groupBy("product_id").agg(F.count_distinct("order_id").alias("exact"))
    errs = _errors(approx, exact, ["product_id"], "orders")
    assert max(e for _, e in errs) <= 0.15
    assert sum(e <= 0.05 for _, e in errs) >= 0.95 * len(errs)
    assert all(e == 0 for n, e in errs if n < 100)
