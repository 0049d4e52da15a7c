"""Runnable jobs: each takes a Spark session and a folder of raw extracts.

These are the entry points a scheduler calls.  Each opens the raw
extracts in ``raw_dir`` (Parquet by default), builds the marts it needs
lazily and returns the result DataFrame; nothing is collected.  Jobs that
store tables write under the session's shared checkpoint folder unless
given an output root.  Where the extracts are comma-separated text, set
``spark.kontor.rawFormat`` to ``csv``, and every job reads ``<table>.csv``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kontor.plans import companies, dashboard, growth, kpis, margins, purchasing, quality, reports, retention, shipments
from kontor.plans.marts import SalesTables
from kontor.plans.processed import shipping_rows_from_distinct


#: Session setting that names the format of the extracts, ``parquet`` (default) or ``csv``.
RAW_FORMAT = "spark.kontor.rawFormat"


def raw_format(spark: SparkSession) -> str:
    return spark.conf.get(RAW_FORMAT, "parquet")


def tables(spark: SparkSession, raw_dir: str, fmt: str | None = None) -> SalesTables:
    """The extracts in ``raw_dir`` as they are now."""
    return SalesTables(spark, raw_dir, fmt=fmt or raw_format(spark))


# Marts (lazy; the build_* jobs in kontor.plans.layers store them) ---------------

def line_product_mart(spark, raw_dir) -> DataFrame:
    return tables(spark, raw_dir).line_product


def line_customer_mart(spark, raw_dir) -> DataFrame:
    return tables(spark, raw_dir).line_customer


def sales_wide_mart(spark, raw_dir) -> DataFrame:
    return tables(spark, raw_dir).sales_wide


def on_order_mart(spark, raw_dir, at: dt.datetime | None = None) -> DataFrame:
    return tables(spark, raw_dir).on_order(at)


# Margins, partners and divisions ------------------------------------------------

def product_margin(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return kpis.product_margin(t.lines, t.products)


def country_sales_by_year(spark, raw_dir, years: Sequence[int] = (2011, 2012)) -> DataFrame:
    return kpis.country_sales_by_year(tables(spark, raw_dir).sales_wide, years)


def top_partners_expected(spark, raw_dir, year: int = 2011, k: int = 5) -> DataFrame:
    return kpis.top_partners_expected(tables(spark, raw_dir).sales_wide, year, k)


def top_partners_ordered(spark, raw_dir, year: int = 2011, k: int = 5) -> DataFrame:
    return kpis.top_partners_ordered(tables(spark, raw_dir).sales_wide, year, k)


def partner_year_totals(spark, raw_dir) -> DataFrame:
    return kpis.partner_year_totals(tables(spark, raw_dir).sales_wide)


def partner_year_rank(spark, raw_dir) -> DataFrame:
    return kpis.partner_year_rank(tables(spark, raw_dir).sales_wide)


def yearly_top_expected(spark, raw_dir, n: int = 5) -> DataFrame:
    return kpis.yearly_top_expected(tables(spark, raw_dir).sales_wide, n)


def yearly_top_ordered(spark, raw_dir, n: int = 3) -> DataFrame:
    return kpis.yearly_top_ordered(tables(spark, raw_dir).sales_wide, n)


def category_division_cost(spark, raw_dir, k: int = 10) -> DataFrame:
    return kpis.category_division_cost(tables(spark, raw_dir).on_order(), k)


def division_ordered(spark, raw_dir) -> DataFrame:
    return kpis.division_ordered(tables(spark, raw_dir).on_order())


def division_country_cost(spark, raw_dir, year: int = 2012) -> DataFrame:
    t = tables(spark, raw_dir)
    return kpis.division_country_cost(t.sales_wide, t.divisions, year)


def yearly_top_cost(spark, raw_dir, n: int = 5) -> DataFrame:
    return kpis.yearly_top_cost(tables(spark, raw_dir).sales_wide, n)


def yearly_top_unit_margin(spark, raw_dir, n: int = 5) -> DataFrame:
    return kpis.yearly_top_unit_margin(tables(spark, raw_dir).sales_wide, n)


def top_partners_profit(spark, raw_dir, year: int = 2011, k: int = 10) -> DataFrame:
    return kpis.top_partners_profit(tables(spark, raw_dir).sales_wide, year, k)


# Customer sales -------------------------------------------------------------------

def avg_sale_per_transaction(spark, raw_dir) -> DataFrame:
    return kpis.avg_sale_per_transaction(tables(spark, raw_dir).line_customer)


def sales_per_customer(spark, raw_dir) -> DataFrame:
    return kpis.sales_per_customer(tables(spark, raw_dir).line_customer)


def customer_sales_rank(spark, raw_dir, years: Sequence[int] = (2010, 2011)) -> DataFrame:
    return kpis.customer_sales_rank(tables(spark, raw_dir).line_customer, years)


def top_customers_sales(spark, raw_dir, year: int = 2010, k: int = 10) -> DataFrame:
    return kpis.top_customers_sales(tables(spark, raw_dir).line_customer, year, k)


def price_point_sales(spark, raw_dir, year: int = 2010, round_lines: bool = False) -> DataFrame:
    return growth.price_point_sales(tables(spark, raw_dir).line_customer, year, round_lines)


def price_point_totals(spark, raw_dir, year: int = 2010, round_lines: bool = False) -> DataFrame:
    return growth.price_point_totals(tables(spark, raw_dir).line_customer, year, round_lines)


def customer_abs_change(spark, raw_dir, previous: int = 2010, current: int = 2011,
                        k: int = 20) -> DataFrame:
    return growth.customer_abs_change(tables(spark, raw_dir).line_customer, previous, current, k)


def customer_crossed_totals(spark, raw_dir, previous: int = 2010, current: int = 2011) -> DataFrame:
    return growth.customer_crossed_totals(tables(spark, raw_dir).line_customer, previous, current)


def cohort_cumulative_growth(spark, raw_dir) -> DataFrame:
    return growth.cohort_cumulative_growth(tables(spark, raw_dir).sales_wide)


def closed_year_revenue(spark, raw_dir, as_of: dt.date = dt.date(2012, 6, 30)) -> DataFrame:
    return growth.closed_year_revenue(tables(spark, raw_dir).sales_wide, as_of)


def year_over_year(spark, raw_dir, previous: int = 2010, current: int = 2011) -> DataFrame:
    return growth.year_over_year(tables(spark, raw_dir).line_customer, previous, current)


def ytd_vs_last_ytd(spark, raw_dir, as_of: dt.date = growth.DEFAULT_AS_OF) -> DataFrame:
    return growth.ytd_vs_last_ytd(tables(spark, raw_dir).line_customer, as_of)


def monthly_ytd_series(spark, raw_dir, through: dt.date = dt.date(2012, 12, 1)) -> DataFrame:
    return growth.monthly_ytd_series(tables(spark, raw_dir).line_customer, through)


def sales_margin_by(spark, raw_dir, dim: str = "country") -> DataFrame:
    t = tables(spark, raw_dir)
    return growth.sales_margin_by(t.sales_wide, dim, t.divisions, t.categories)


def overall_average_sale(spark, raw_dir) -> DataFrame:
    return growth.overall_average_sale(tables(spark, raw_dir).line_customer)


def monthly_demand(spark, raw_dir, by_product: bool = False) -> DataFrame:
    return growth.monthly_demand(tables(spark, raw_dir).sales_wide, by_product)


def division_year_over_year(spark, raw_dir, previous: int = 2010, current: int = 2011) -> DataFrame:
    return growth.division_year_over_year(tables(spark, raw_dir).line_customer, previous, current)


def category_margin_by_year(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return growth.category_margin_by_year(t.sales_wide, t.categories)


def country_ytd_growth(spark, raw_dir, as_of: dt.date = growth.DEFAULT_AS_OF) -> DataFrame:
    return growth.country_ytd_growth(tables(spark, raw_dir).line_customer, as_of)


def customer_retention_between_years(spark, raw_dir, previous: int = 2010,
                                     current: int = 2011) -> DataFrame:
    return growth.customer_retention_between_years(tables(spark, raw_dir).line_customer,
                                                   previous, current)


def customer_first_order_month(spark, raw_dir) -> DataFrame:
    return growth.customer_first_order_month(tables(spark, raw_dir).headers)


# Products, shipments and lookups -----------------------------------------------------

def shipped_volume_by_product(spark, raw_dir, grain: str = "month") -> DataFrame:
    t = tables(spark, raw_dir)
    return shipments.shipped_volume_by_product(t.lines, t.shipments, grain)


def shipped_volume_by_customer(spark, raw_dir, grain: str = "month") -> DataFrame:
    t = tables(spark, raw_dir)
    return shipments.shipped_volume_by_customer(t.lines, t.shipments, grain)


def yearly_item_rank(spark, raw_dir, item: str = "category", measure: str = "quantity") -> DataFrame:
    return kpis.yearly_item_rank(tables(spark, raw_dir).sales_wide, item, measure)


def yearly_product_dense_rank(spark, raw_dir) -> DataFrame:
    return kpis.yearly_product_dense_rank(tables(spark, raw_dir).sales_wide)


def customer_division(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return kpis.customer_division(t.customers, t.divisions)


def line_shipment_pairs(spark, raw_dir, qty_low: int = 10, qty_high: int = 20,
                        customer_id: int | None = None) -> DataFrame:
    t = tables(spark, raw_dir)
    return shipments.line_shipment_pairs(t.lines, t.shipments, qty_low, qty_high, customer_id)


def order_line_pairs(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return shipments.order_line_pairs(t.line_customer, t.line_product)


def reconcile_order_keys(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return quality.reconcile_order_keys(t.raw("order_headers"), t.raw("order_lines"))


def slice_total(spark, raw_dir, customer_id: int = 100001, start: str = "2010-01-01",
                end: str = "2010-12-31") -> DataFrame:
    return kpis.slice_total(tables(spark, raw_dir).line_customer, customer_id, start, end)


def product_name_avg_margin(spark, raw_dir, name: str = "Linen Shirt Navy") -> DataFrame:
    return kpis.product_name_avg_margin(tables(spark, raw_dir).line_product, name)


def expected_revenue_by_product(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return kpis.expected_revenue_by_product(t.lines, t.products)


def ordered_amount_by_category(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return kpis.ordered_amount_by_category(t.lines, t.products)


def order_lookup(spark, raw_dir, order_id: int = 10001) -> DataFrame:
    return kpis.order_lookup(tables(spark, raw_dir).sales_wide, order_id)


def lines_of_products(spark, raw_dir, products: Sequence[int] = kpis.DEFAULT_PRODUCTS) -> DataFrame:
    return kpis.lines_of_products(tables(spark, raw_dir).lines, products)


def narrow_product_measures(spark, raw_dir) -> DataFrame:
    return quality.narrow_product_measures(tables(spark, raw_dir).products)


# Data checks ------------------------------------------------------------------------

def mart_row_counts(spark, raw_dir) -> DataFrame:
    return quality.mart_row_counts(tables(spark, raw_dir))


def orphan_order_lines(spark, raw_dir) -> DataFrame:
    return quality.orphan_order_lines(tables(spark, raw_dir))


def ship_before_order(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return quality.ship_before_order(t.shipments, t.headers)


def duplicate_raw_rows(spark, raw_dir) -> DataFrame:
    return quality.duplicate_raw_rows(tables(spark, raw_dir))


def profile_raw_tables(spark, raw_dir) -> DataFrame:
    return quality.profile_raw_tables(tables(spark, raw_dir))


# Storing jobs: each writes under ``root`` (default: a new shared folder) ----------

def _layers(spark: SparkSession, root: str | None):
    from kontor.plans.layers import Layers
    return Layers(spark, root)


def register_raw_tables(spark, raw_dir, root: str | None = None) -> DataFrame:
    from kontor.plans import layers as L
    return L.register_raw_tables(spark, raw_dir, _layers(spark, root), raw_format(spark))


def _ingest(table: str):
    def job(spark, raw_dir, root: str | None = None, at: dt.datetime | None = None) -> DataFrame:
        from kontor.plans import layers as L
        return L.ingest(spark, raw_dir, table, _layers(spark, root), at, raw_format(spark))
    job.__name__ = f"ingest_{table}"
    job.__doc__ = f"Clean raw {table} and replace the processed table; returns the stored rows."
    return job


ingest_category = _ingest("category")
ingest_division = _ingest("division")
ingest_shipper = _ingest("shipper")
ingest_customers = _ingest("customers")
ingest_product = _ingest("product")
ingest_order_headers = _ingest("order_headers")
ingest_order_lines = _ingest("order_lines")
ingest_shipping = _ingest("shipping")


def _build(mart: str):
    def job(spark, raw_dir, root: str | None = None, at: dt.datetime | None = None) -> DataFrame:
        from kontor.plans import layers as L
        return L.build_mart(tables(spark, raw_dir), mart, _layers(spark, root), at)
    job.__name__ = f"build_{mart}_mart"
    job.__doc__ = f"Store the {mart} mart as a presentation table; returns the stored rows."
    return job


build_line_product_mart = _build("line_product")
build_line_customer_mart = _build("line_customer")
build_sales_wide_mart = _build("sales_wide")
build_on_order_mart = _build("on_order")


def refresh_all_layers(spark, raw_dir, root: str | None = None,
                       at: dt.datetime | None = None) -> DataFrame:
    from kontor.plans import layers as L
    return L.refresh_all_layers(spark, raw_dir, _layers(spark, root), at, raw_format(spark))


def ingest_csv_extracts(spark, raw_dir, root: str | None = None) -> DataFrame:
    """Fill all processed tables from comma-separated extracts (``<table>.csv``).

    Returns what was read: rows, non-NULL values and different values of each raw column.
    """
    from kontor.plans import layers as L
    t = tables(spark, raw_dir, "csv")
    L.ingest_all(t, _layers(spark, root))
    return quality.raw_column_fill(t)


def publish_results(spark, raw_dir, root: str | None = None) -> DataFrame:
    from kontor.plans import layers as L
    return L.publish_results(tables(spark, raw_dir), _layers(spark, root))


def partition_lines_by_month(spark, raw_dir, root: str | None = None) -> DataFrame:
    from kontor.plans import layers as L
    return L.partition_lines_by_month(tables(spark, raw_dir), _layers(spark, root))


def lines_of_year(spark, raw_dir, years: Sequence[int] = (2010, 2011),
                  root: str | None = None) -> DataFrame:
    from kontor.plans import layers as L
    return L.lines_of_year(tables(spark, raw_dir), _layers(spark, root), years)


def unparsed_dates(spark, raw_dir, root: str | None = None) -> DataFrame:
    from kontor.plans import layers as L
    return L.store_unparsed_dates(tables(spark, raw_dir), _layers(spark, root))


# Approximate distinct counts -------------------------------------------------------

def approx_distinct_customers_by_year(spark, raw_dir) -> DataFrame:
    return kpis.approx_distinct_customers_by_year(tables(spark, raw_dir).line_customer)


def approx_distinct_orders_by_product(spark, raw_dir) -> DataFrame:
    return kpis.approx_distinct_orders_by_product(tables(spark, raw_dir).line_product)


# Streams: run over the arriving files until caught up, then return the output ------
# Files of a table arrive next to each other as ``<table>*.parquet``.  Without a ``root`` each
# folder of extracts has one of its own, so a later call goes on where the last one stopped.

def stream_ingest_order_lines(spark, raw_dir, root: str | None = None,
                              at: dt.datetime | None = None) -> DataFrame:
    """Stream the order-line files of ``raw_dir`` into the processed table ``order_lines``."""
    from kontor.session import lasting_dir
    from kontor.streaming import ingest as S
    root = root or lasting_dir(spark, "stream-lines", raw_dir)
    S.ingest_order_lines_stream(spark, f"{raw_dir.rstrip('/')}/order_lines*.parquet",
                                f"{root}/order_lines", f"{root}/_checkpoint", at).awaitTermination()
    return _adopt_stream(spark, "order_lines", root)


def stream_ingest_shipping(spark, raw_dir, root: str | None = None,
                           at: dt.datetime | None = None) -> DataFrame:
    """Stream the shipment files of ``raw_dir`` into the processed table ``shipping``."""
    from kontor.session import lasting_dir
    from kontor.streaming import ingest as S
    root = root or lasting_dir(spark, "stream-shipping", raw_dir)
    S.ingest_shipping_stream(spark, f"{raw_dir.rstrip('/')}/shipping*.parquet",
                             f"{root}/shipping", f"{root}/_checkpoint", at).awaitTermination()
    return _adopt_stream(spark, "shipping", root)


def _adopt_stream(spark: SparkSession, table: str, root: str) -> DataFrame:
    from kontor.plans import layers as L
    return L.Layers(spark, root).adopt("processed", table, L.processed_schema(spark, table), f"{root}/{table}")


def stream_yearly_country_sales(spark, raw_dir, root: str | None = None) -> DataFrame:
    """Stream the order-line files of ``raw_dir`` into running yearly country totals."""
    from kontor.session import lasting_dir
    from kontor.streaming import sales as S
    root = root or lasting_dir(spark, "stream-line-sales", raw_dir)
    q = S.start_line_sales(spark, f"{raw_dir.rstrip('/')}/order_lines*.parquet",
                           f"{root}/line_sales", f"{root}/_checkpoint")
    q.awaitTermination()
    sales = spark.read.schema(S.LINE_SALES).parquet(f"{root}/line_sales")
    return S.yearly_country_sales(sales, tables(spark, raw_dir))


def shipment_lead_time(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return shipments.shipment_lead_time(t.headers, t.shipments)


# Reports for sales and purchasing ------------------------------------------------------

def division_margin_trend(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return reports.division_margin_trend(t.sales_wide, t.divisions)


def product_abc_classes(spark, raw_dir, a_share: str = "0.8", b_share: str = "0.95") -> DataFrame:
    return reports.product_abc_classes(tables(spark, raw_dir).sales_wide, a_share, b_share)


def open_order_backlog(spark, raw_dir, as_of: dt.date = dt.date(2012, 12, 31)) -> DataFrame:
    t = tables(spark, raw_dir)
    return reports.open_order_backlog(t.lines, t.headers, shipping_rows_from_distinct(t.raw("shipping")), as_of)


# Dashboard, purchasing and arrivals ------------------------------------------------------

def sales_kpi_cube(spark, raw_dir) -> DataFrame:
    return dashboard.sales_kpi_cube(tables(spark, raw_dir))


def products_bought_together(spark, raw_dir, min_orders: int = 5) -> DataFrame:
    t = tables(spark, raw_dir)
    return purchasing.products_bought_together(t.lines, t.products, min_orders)


def category_demand_forecast(spark, raw_dir, start: dt.date = dt.date(2012, 1, 1)) -> DataFrame:
    t = tables(spark, raw_dir)
    sales = t.lines.join(t.headers, "order_id").join(t.products.select("product_id", "category_id"), "product_id")
    return purchasing.category_demand_forecast(purchasing.category_demand(sales), start)


def late_order_report(spark, raw_dir) -> DataFrame:
    from kontor.plans import arrivals
    return arrivals.late_order_report(tables(spark, raw_dir).headers)


# Drivers of sales and margin ----------------------------------------------------------------

def price_to_margin_bridge(spark, raw_dir) -> DataFrame:
    t = tables(spark, raw_dir)
    return margins.price_to_margin_bridge(t.processed("order_lines"), t.orders, t.products)


def sales_change_drivers(spark, raw_dir, previous: int = 2010, current: int = 2011) -> DataFrame:
    t = tables(spark, raw_dir)
    return margins.sales_change_drivers(t.lines, t.orders, t.products, previous, current)


def stock_cover_report(spark, raw_dir, as_of: dt.date = dt.date(2012, 12, 31)) -> DataFrame:
    t = tables(spark, raw_dir)
    return purchasing.stock_cover_report(t.lines, t.headers, t.products, as_of)


def customer_reorder_chance(spark, raw_dir, as_of: dt.date = dt.date(2012, 7, 1), days: int = 90) -> DataFrame:
    return retention.customer_reorder_chance(tables(spark, raw_dir).headers, as_of, days)


def unify_customers(spark, raw_dir) -> DataFrame:
    return companies.unify_customers(tables(spark, raw_dir).raw("customers"))
