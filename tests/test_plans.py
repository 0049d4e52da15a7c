"""Physical plans: no Python UDFs or cartesian products; group limits; pushed filters."""

from __future__ import annotations

import re

import pytest

from kontor import jobs
from kontor.operators import dedupe
from kontor.plans.marts import SalesTables

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERY_JOBS = [
    "product_margin", "country_sales_by_year", "top_partners_expected", "partner_year_rank",
    "yearly_top_expected", "category_division_cost", "division_country_cost",
    "avg_sale_per_transaction", "customer_sales_rank", "customer_abs_change",
    "customer_crossed_totals", "cohort_cumulative_growth", "year_over_year", "ytd_vs_last_ytd",
    "monthly_ytd_series", "sales_margin_by", "overall_average_sale", "shipped_volume_by_product",
    "mart_row_counts", "orphan_order_lines", "duplicate_raw_rows", "reconcile_order_keys",
    "category_margin_by_year", "approx_distinct_orders_by_product",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(b in plan for b in BANNED), plan


def test_top_n_uses_group_limit(spark, sf0001):
    assert "WindowGroupLimit" in _plan(jobs.yearly_top_expected(spark, sf0001))


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(jobs.top_partners_expected(spark, sf0001))


def test_lines_are_made_distinct_without_hash_tables(spark, sf0001):
    """Hash tables of all lines and orders would take several times the memory of sorting them."""
    tables = SalesTables(spark, sf0001)
    assert "Aggregate" not in _plan(tables.lines) + _plan(tables.headers)
    assert tables.lines.exceptAll(tables.lines.distinct()).isEmpty()


@pytest.mark.parametrize("name", [
    "products_bought_together",
    "avg_sale_per_transaction",
    "sales_change_drivers",
    "sales_per_customer",
    "partner_year_totals",
    "yearly_top_cost",
    "yearly_top_expected",
    "yearly_top_ordered",
    "yearly_top_unit_margin",
    "overall_average_sale",
    "monthly_ytd_series",
    "approx_distinct_customers_by_year",
    "customer_abs_change",
    "customer_crossed_totals",
])
def test_more_rows_go_to_more_tasks(spark, sf001, monkeypatch, name):
    """A task gets no more rows, and so needs no more memory, when the tables grow."""
    monkeypatch.setattr(dedupe, "ROWS_OF_TASK", 1000)
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", _plan(getattr(jobs, name)(spark, sf001)))]
    assert max(tasks, default=0) * 1000 > spark.read.parquet(f"{sf001}/order_lines.parquet").count() / 2


@pytest.mark.parametrize("name", ["partition_lines_by_month", "partner_year_rank"])
def test_more_rows_go_to_more_tasks_in_steps(spark, sf001, monkeypatch, name):
    """The same for jobs that run in several steps, whose last plan doesn't show the first ones."""
    monkeypatch.setattr(dedupe, "ROWS_OF_TASK", 1000)
    sc, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    sc.setJobGroup(name, name)
    try:
        getattr(jobs, name)(spark, sf001)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(k) for job in tracker.getJobIdsForGroup(name) for k in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) * 1000 > spark.read.parquet(f"{sf001}/order_lines.parquet").count() / 2


def test_hot_customer_is_split(spark, sf001):
    """Both sides of the customer join come straight from a shuffle, and a skewed one is split."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        orders = SalesTables(spark, sf001).orders
        orders.collect()
        assert "SortMergeJoin(skew=true)" in orders._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_folders_are_read_afresh(spark, sf0001, scratch):
    for name in ("order_lines", "order_headers", "customers", "product"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    counts = lambda: {r.name: r.rows for r in jobs.mart_row_counts(spark, scratch).collect()}
    before = counts()
    more = spark.read.parquet(f"{sf0001}/order_lines.parquet").limit(40).selectExpr("OrderID", "LineNO + 1000 AS LineNO", "ProductID", "Quantity", "UnitPrice", "Discount")
    more.write.mode("append").parquet(f"{scratch}/order_lines.parquet")
    assert sum(counts().values()) > sum(before.values())


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.year_over_year(spark, sf0001))
    assert "ReadSchema: struct<CustomerID:bigint,Country" not in plan
    assert "Address" not in plan and "Discount" not in plan
