"""Period comparisons: price points, year over year, year to date, cohorts.

Two families live here.  The *price point* results reproduce the
business's yearly totals, which sum quantity x price over distinct
(customer, quantity, price) combinations, so a repeated identical
purchase counts once.  The *year-over-year* and *year-to-date* results
sum every line and keep new and lost customers with a zero side.

Every comparison reads both periods in one pass and splits them with
conditional sums, so no self-join of the periods is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.dates import month_start, ytd_bounds
from kontor.functions.money import percent_change, ratio_half_up
from kontor.operators.ranking import rank_within, top_k
from kontor.plans.kpis import line_cost, line_sales
from kontor.plans.marts import with_sales
from kontor.schemas import SUM2_TYPE, SUM8_TYPE

#: Wide enough for any realistic sum, narrow enough that a difference of
#: two of them keeps all eight decimals.
_DIFF8 = T.DecimalType(36, 8)


def _in_year(year: int) -> Column:
    return F.col("fiscal_year") == year


# Price points --------------------------------------------------------------------

def price_point_sales(line_customer: DataFrame, year: int = 2010,
                      round_lines: bool = False) -> DataFrame:
    """Sales per (customer, quantity, sale price) in one year, rounded to cents."""
    lc = line_customer.where(_in_year(year))
    total = F.sum(F.round(line_sales(), 2)) if round_lines else F.round(F.sum(line_sales()), 2)
    return lc.groupBy("customer_id", "quantity", "sale_price").agg(
        total.cast(SUM2_TYPE).alias("sales"))


PRICE_POINT_SALES_SQL = with_sales("""
SELECT customer_id, quantity, sale_price, CAST(round(sum(quantity * sale_price), 2) AS DECIMAL(38,2)) AS sales
FROM o_lc WHERE fiscal_year = 2010 GROUP BY 1, 2, 3""")


def _price_points(line_customer: DataFrame, years: Sequence[int]) -> DataFrame:
    """Distinct (year, customer, quantity, price) rows of the given years."""
    return (line_customer.where(F.col("fiscal_year").isin(list(years)))
            .select(F.col("fiscal_year").alias("year"), "customer_id", "quantity", "sale_price")
            .distinct())


def _point_value(round_lines: bool) -> Column:
    value = F.col("quantity") * F.col("sale_price")
    return F.round(value, 2) if round_lines else value


def price_point_totals(line_customer: DataFrame, year: int = 2010,
                       round_lines: bool = False) -> DataFrame:
    """Per customer, quantity x price summed over distinct price points, rounded."""
    points = _price_points(line_customer, [year])
    return points.groupBy("customer_id").agg(
        F.round(F.sum(_point_value(round_lines)), 2).cast(SUM2_TYPE).alias("total"))


PRICE_POINT_TOTALS_SQL = with_sales("""
p AS (SELECT DISTINCT customer_id, quantity, sale_price FROM o_lc WHERE fiscal_year = 2010)
SELECT customer_id, CAST(round(sum(quantity * sale_price), 2) AS DECIMAL(38,2)) AS total
FROM p GROUP BY 1""")


def _two_year_points(line_customer: DataFrame, previous: int, current: int) -> DataFrame:
    """Per customer: raw price-point sums and point counts of both years.

    Only customers with price points in both years are kept.
    """
    points = _price_points(line_customer, [previous, current])
    per_year = points.groupBy("customer_id", "year").agg(
        F.sum(F.col("quantity") * F.col("sale_price")).alias("raw"),
        F.count(F.lit(1)).alias("points"))
    prev, cur = F.col("year") == previous, F.col("year") == current
    both = per_year.groupBy("customer_id").agg(
        F.sum(F.when(prev, F.col("raw"))).alias("raw_prev"),
        F.sum(F.when(cur, F.col("raw"))).alias("raw_cur"),
        F.sum(F.when(prev, F.col("points"))).alias("points_prev"),
        F.sum(F.when(cur, F.col("points"))).alias("points_cur"))
    return both.where(F.col("points_prev").isNotNull() & F.col("points_cur").isNotNull())


def customer_abs_change(line_customer: DataFrame, previous: int = 2010, current: int = 2011,
                        k: int = 20) -> DataFrame:
    """Unsigned change of yearly price-point totals as a percent of the later year.

    Customers buying in both years only; the k lowest percentages.
    """
    both = _two_year_points(line_customer, previous, current)
    prev_total = F.round(F.col("raw_prev"), 2).cast(SUM2_TYPE)
    cur_total = F.round(F.col("raw_cur"), 2).cast(SUM2_TYPE)
    out = both.select("customer_id", prev_total.alias("previous_total"),
                      cur_total.alias("current_total"))
    out = out.withColumn("abs_change", F.round(F.abs(F.col("current_total")
                                                     - F.col("previous_total")), 2)
                         .cast(SUM2_TYPE))
    out = out.withColumn("change_pct", F.try_divide(
        F.col("abs_change").cast(T.DoubleType()),
        F.col("current_total").cast(T.DoubleType())) * 100)
    return top_k(out, [F.col("change_pct").asc_nulls_last(), F.col("customer_id")], k)


CUSTOMER_ABS_CHANGE_SQL = with_sales("""
p AS (SELECT DISTINCT fiscal_year AS year, customer_id, quantity, sale_price FROM o_lc
      WHERE fiscal_year IN (2010, 2011)),
y AS (SELECT customer_id, year, CAST(round(sum(quantity * sale_price), 2) AS DECIMAL(38,2)) AS total
      FROM p GROUP BY 1, 2),
b AS (SELECT a.customer_id, a.total AS previous_total, c.total AS current_total
      FROM y a JOIN y c ON a.customer_id = c.customer_id AND a.year = 2010 AND c.year = 2011),
d AS (SELECT *, CAST(round(abs(current_total - previous_total), 2) AS DECIMAL(38,2)) AS abs_change FROM b)
SELECT *, CAST(abs_change AS DOUBLE) / NULLIF(CAST(current_total AS DOUBLE), 0) * 100 AS change_pct
FROM d ORDER BY change_pct ASC NULLS LAST, customer_id LIMIT 20""")


#: Widths whose product keeps all eight decimals.
_FACTOR, _POINTS = T.DecimalType(27, 8), T.DecimalType(10, 0)


def customer_crossed_totals(line_customer: DataFrame, previous: int = 2010,
                            current: int = 2011) -> DataFrame:
    """Each year's price-point total times the other year's point count, and their gap.

    The business compared the years by joining every price point of one
    year with every one of the other; that multiplies each total by the
    other year's count, which is computed here from sums and counts
    without forming the pairs.
    """
    both = _two_year_points(line_customer, previous, current)
    prev_total = F.round(F.col("raw_prev").cast(_FACTOR) * F.col("points_cur").cast(_POINTS), 2).cast(SUM2_TYPE)
    cur_total = F.round(F.col("raw_cur").cast(_FACTOR) * F.col("points_prev").cast(_POINTS), 2).cast(SUM2_TYPE)
    out = both.select("customer_id", prev_total.alias("previous_total"),
                      cur_total.alias("current_total"))
    out = out.withColumn("difference", F.abs(F.col("current_total") - F.col("previous_total"))
                         .cast(SUM2_TYPE))
    return out.orderBy(F.col("difference").desc_nulls_last(), "customer_id")


CUSTOMER_CROSSED_TOTALS_SQL = with_sales("""
p AS (SELECT DISTINCT fiscal_year AS year, customer_id, quantity, sale_price FROM o_lc
      WHERE fiscal_year IN (2010, 2011)),
y AS (SELECT customer_id, year, sum(quantity * sale_price) AS raw, count(*) AS points FROM p GROUP BY 1, 2),
b AS (SELECT a.customer_id,
             CAST(round(a.raw * c.points, 2) AS DECIMAL(38,2)) AS previous_total,
             CAST(round(c.raw * a.points, 2) AS DECIMAL(38,2)) AS current_total
      FROM y a JOIN y c ON a.customer_id = c.customer_id AND a.year = 2010 AND c.year = 2011)
SELECT *, CAST(abs(current_total - previous_total) AS DECIMAL(38,2)) AS difference FROM b""")


# Cohorts and closed years ----------------------------------------------------------

#: Calendar months in four-digit years: a hard bound on per-month tables.
MAX_MONTHS = 12 * 10000


def cohort_cumulative_growth(sales_wide: DataFrame) -> DataFrame:
    """Customers by first order month with lifetime expected revenue and a running total.

    Customers are ordered by (first month, id).  The running total of a
    month is shared by all its customers, so it is computed on one row per
    month (a table bounded by the calendar) and broadcast back.  The
    previous running value of the lowest id of a month is the previous
    month's total; every other customer's is its own month's.
    """
    dated = sales_wide.where(F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        month_start(F.min("order_date")).alias("first_month"),
        F.sum("expected_revenue").cast(SUM2_TYPE).alias("lifetime"))
    months = per_customer.groupBy("first_month").agg(
        F.sum("lifetime").alias("month_sum"), F.min("customer_id").alias("first_customer"))
    by_month = Window.orderBy("first_month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.select(
        "first_month", "first_customer",
        F.sum("month_sum").over(by_month).cast(SUM2_TYPE).alias("running_total"))
    months = months.withColumn("previous_month_running",
                               F.lag("running_total").over(Window.orderBy("first_month")))
    out = per_customer.join(F.broadcast(months), "first_month", "inner")
    previous = F.when(F.col("customer_id") == F.col("first_customer"),
                      F.col("previous_month_running")).otherwise(F.col("running_total"))
    out = out.select("customer_id", "first_month", "lifetime", "running_total",
                     previous.alias("previous_running"))
    return out.withColumn("growth_pct", percent_change("running_total", "previous_running"))


COHORT_CUMULATIVE_GROWTH_SQL = with_sales("""
c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month,
             CAST(sum(expected_revenue) AS DECIMAL(38,2)) AS lifetime
      FROM o_sw WHERE order_date IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(sum(lifetime) OVER (ORDER BY first_month RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
      FROM c),
q AS (SELECT *, lag(running_total) OVER (ORDER BY first_month, customer_id) AS previous_running FROM r)
SELECT customer_id, first_month, lifetime, running_total, previous_running,
       round(CAST((running_total - previous_running) * 100 AS DOUBLE) / NULLIF(CAST(previous_running AS DOUBLE), 0), 2) AS growth_pct
FROM q""")


def closed_year_revenue(sales_wide: DataFrame, as_of: dt.date = dt.date(2012, 6, 30)) -> DataFrame:
    """Order month and expected revenue of every line dated before ``as_of``'s year."""
    cutoff = F.lit(dt.date(as_of.year, 1, 1))
    return sales_wide.where(F.col("order_date") < cutoff).select(
        "order_id", "line_no", month_start("order_date").alias("order_month"),
        "expected_revenue")


CLOSED_YEAR_REVENUE_SQL = with_sales("""
SELECT order_id, line_no, CAST(date_trunc('month', order_date) AS DATE) AS order_month, expected_revenue
FROM o_sw WHERE order_date < DATE '2012-01-01'""")


def customer_first_order_month(headers: DataFrame) -> DataFrame:
    """Month of each customer's first dated order and its number of dated orders.

    ``headers`` holds one row per order, so counting rows counts orders.
    """
    dated = headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy("customer_id").agg(
        month_start(F.min("order_date")).alias("first_month"),
        F.count(F.lit(1)).alias("orders"))


CUSTOMER_FIRST_ORDER_MONTH_SQL = with_sales("""
SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month,
       count(DISTINCT order_id) AS orders
FROM o_hdr WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1""")


# Year over year ------------------------------------------------------------------

def _compare_periods(df: DataFrame, keys: Sequence[str], in_prev: Column, in_cur: Column,
                     names: tuple[str, str], with_quantity: bool = True) -> DataFrame:
    """Sales (and quantity) of two periods side by side; empty periods count 0."""
    kept = df.where(in_prev | in_cur)
    prev_name, cur_name = names
    aggs = [F.coalesce(F.sum(F.when(in_prev, line_sales())), F.lit(0)).cast(SUM8_TYPE).alias(f"{prev_name}_sales"),
            F.coalesce(F.sum(F.when(in_cur, line_sales())), F.lit(0)).cast(SUM8_TYPE).alias(f"{cur_name}_sales")]
    if with_quantity:
        aggs += [F.coalesce(F.sum(F.when(in_prev, F.col("quantity"))), F.lit(0))
                 .cast(T.LongType()).alias(f"{prev_name}_quantity"),
                 F.coalesce(F.sum(F.when(in_cur, F.col("quantity"))), F.lit(0))
                 .cast(T.LongType()).alias(f"{cur_name}_quantity")]
    return kept.groupBy(*keys).agg(*aggs)


def _sales_change(prev: str, cur: str) -> Column:
    return (F.col(cur).cast(_DIFF8) - F.col(prev).cast(_DIFF8)).cast(SUM8_TYPE)


def year_over_year(line_customer: DataFrame, previous: int = 2010, current: int = 2011,
                   keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Per key, sales and quantity in two years with signed and percent change."""
    both = _compare_periods(line_customer, list(keys), _in_year(previous), _in_year(current),
                            ("previous", "current"))
    return both.select(
        *keys, "previous_sales", "current_sales",
        _sales_change("previous_sales", "current_sales").alias("sales_change"),
        percent_change("current_sales", "previous_sales").alias("sales_change_pct"),
        "previous_quantity", "current_quantity",
        (F.col("current_quantity") - F.col("previous_quantity")).alias("quantity_change"),
        percent_change("current_quantity", "previous_quantity").alias("quantity_change_pct"))


def _yoy_sql(key: str, extra: str = "") -> str:
    return with_sales(f"""
t AS (SELECT {key},
        CAST(coalesce(sum(CASE WHEN fiscal_year = 2010 THEN quantity * sale_price END), 0) AS DECIMAL(38,8)) AS previous_sales,
        CAST(coalesce(sum(CASE WHEN fiscal_year = 2011 THEN quantity * sale_price END), 0) AS DECIMAL(38,8)) AS current_sales,
        CAST(coalesce(sum(CASE WHEN fiscal_year = 2010 THEN quantity END), 0) AS BIGINT) AS previous_quantity,
        CAST(coalesce(sum(CASE WHEN fiscal_year = 2011 THEN quantity END), 0) AS BIGINT) AS current_quantity
      FROM o_lc WHERE fiscal_year IN (2010, 2011) GROUP BY 1)
SELECT {key}, previous_sales, current_sales,
       CAST(current_sales - previous_sales AS DECIMAL(38,8)) AS sales_change,
       CAST(round((current_sales - previous_sales) * 100 / NULLIF(previous_sales, 0), 2) AS DOUBLE) AS sales_change_pct,
       previous_quantity, current_quantity{extra}
FROM t""")


YEAR_OVER_YEAR_SQL = _yoy_sql("customer_id", """,
       current_quantity - previous_quantity AS quantity_change,
       CAST(round(CAST((current_quantity - previous_quantity) * 100 AS DECIMAL(38,6)) / NULLIF(previous_quantity, 0), 2) AS DOUBLE) AS quantity_change_pct""")


def division_year_over_year(line_customer: DataFrame, previous: int = 2010,
                            current: int = 2011) -> DataFrame:
    """Sales and quantity per customer division in two years, with changes."""
    out = year_over_year(line_customer, previous, current, keys=("division_id",))
    return out.drop("quantity_change", "quantity_change_pct")


DIVISION_YEAR_OVER_YEAR_SQL = _yoy_sql("division_id")


def customer_retention_between_years(line_customer: DataFrame, previous: int = 2010,
                                     current: int = 2011) -> DataFrame:
    """Customers active in both years, only the earlier, or only the later."""
    active = (line_customer.where(F.col("fiscal_year").isin(previous, current))
              .groupBy("customer_id")
              .agg(F.max(_in_year(previous).cast("int")).alias("p"),
                   F.max(_in_year(current).cast("int")).alias("c")))
    return active.agg(
        F.count(F.when((F.col("p") == 1) & (F.col("c") == 1), 1)).alias("retained"),
        F.count(F.when((F.col("p") == 1) & (F.col("c") == 0), 1)).alias("lost"),
        F.count(F.when((F.col("p") == 0) & (F.col("c") == 1), 1)).alias("new"))


CUSTOMER_RETENTION_BETWEEN_YEARS_SQL = with_sales("""
a AS (SELECT customer_id, max(CASE WHEN fiscal_year = 2010 THEN 1 ELSE 0 END) AS p,
             max(CASE WHEN fiscal_year = 2011 THEN 1 ELSE 0 END) AS c
      FROM o_lc WHERE fiscal_year IN (2010, 2011) GROUP BY 1)
SELECT count(*) FILTER (WHERE p = 1 AND c = 1) AS retained,
       count(*) FILTER (WHERE p = 1 AND c = 0) AS lost,
       count(*) FILTER (WHERE p = 0 AND c = 1) AS new FROM a""")


# Year to date ---------------------------------------------------------------------

DEFAULT_AS_OF = dt.date(2012, 6, 30)


def _ytd_spans(as_of: dt.date) -> tuple[Column, Column]:
    start, end, last_start, last_end = ytd_bounds(as_of)
    d = F.col("order_date")
    return (d.between(F.lit(last_start), F.lit(last_end)), d.between(F.lit(start), F.lit(end)))


def ytd_vs_last_ytd(line_customer: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer, year-to-date sales and quantity against the same span a year earlier."""
    in_last, in_cur = _ytd_spans(as_of)
    both = _compare_periods(line_customer, ["customer_id"], in_last, in_cur, ("last_ytd", "ytd"))
    return both.select(
        "customer_id", "last_ytd_sales", "ytd_sales",
        percent_change("ytd_sales", "last_ytd_sales").alias("sales_growth_pct"),
        "last_ytd_quantity", "ytd_quantity",
        percent_change("ytd_quantity", "last_ytd_quantity").alias("quantity_growth_pct"))


def _ytd_sql(key: str, quantity: bool) -> str:
    q_cols = """,
        CAST(coalesce(sum(CASE WHEN l THEN quantity END), 0) AS BIGINT) AS last_ytd_quantity,
        CAST(coalesce(sum(CASE WHEN c THEN quantity END), 0) AS BIGINT) AS ytd_quantity""" if quantity else ""
    growth = "sales_growth_pct" if quantity else "growth_pct"
    q_out = """, last_ytd_quantity, ytd_quantity,
       CAST(round(CAST((ytd_quantity - last_ytd_quantity) * 100 AS DECIMAL(38,6)) / NULLIF(last_ytd_quantity, 0), 2) AS DOUBLE) AS quantity_growth_pct""" if quantity else ""
    return with_sales(f"""
s AS (SELECT *, order_date BETWEEN DATE '2011-01-01' AND DATE '2011-06-30' AS l,
             order_date BETWEEN DATE '2012-01-01' AND DATE '2012-06-30' AS c FROM o_lc),
t AS (SELECT {key},
        CAST(coalesce(sum(CASE WHEN l THEN quantity * sale_price END), 0) AS DECIMAL(38,8)) AS last_ytd_sales,
        CAST(coalesce(sum(CASE WHEN c THEN quantity * sale_price END), 0) AS DECIMAL(38,8)) AS ytd_sales{q_cols}
      FROM s WHERE l OR c GROUP BY 1)
SELECT {key}, last_ytd_sales, ytd_sales,
       CAST(round((ytd_sales - last_ytd_sales) * 100 / NULLIF(last_ytd_sales, 0), 2) AS DOUBLE) AS {growth}{q_out}
FROM t""")


YTD_VS_LAST_YTD_SQL = _ytd_sql("customer_id", True)


def country_ytd_growth(line_customer: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Year-to-date sales per customer country against the same span a year earlier."""
    in_last, in_cur = _ytd_spans(as_of)
    both = _compare_periods(line_customer, ["country"], in_last, in_cur, ("last_ytd", "ytd"),
                            with_quantity=False)
    return both.select("country", "last_ytd_sales", "ytd_sales",
                       percent_change("ytd_sales", "last_ytd_sales").alias("growth_pct"))


COUNTRY_YTD_GROWTH_SQL = _ytd_sql("country", False)


def monthly_ytd_series(line_customer: DataFrame, through: dt.date = dt.date(2012, 12, 1)) -> DataFrame:
    """Per customer and month, year-to-date sales resetting each January.

    Each customer gets every month from January of its first order year to
    ``through`` (or its last order month, if later); months without orders
    carry the total forward.  ``last_year_ytd_sales`` is the value twelve
    rows earlier on that complete grid.  Windows are partitioned by
    customer, and a customer's rows are bounded by the calendar.
    """
    dated = line_customer.where(F.col("order_date").isNotNull())
    monthly = dated.groupBy("customer_id", month_start("order_date").alias("month")) \
        .agg(F.sum(line_sales()).alias("sales"))
    span = monthly.groupBy("customer_id").agg(
        F.make_date(F.year(F.min("month")), F.lit(1), F.lit(1)).alias("first"),
        F.greatest(F.max("month"), F.lit(through)).alias("last"))
    grid = span.select("customer_id", F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = (grid.join(monthly, ["customer_id", "month"], "left")
              .withColumn("sales", F.coalesce(F.col("sales"), F.lit(0))))
    in_year = (Window.partitionBy("customer_id", F.year("month")).orderBy("month")
               .rowsBetween(Window.unboundedPreceding, 0))
    series = filled.select("customer_id", "month",
                           F.sum("sales").over(in_year).cast(SUM8_TYPE).alias("ytd_sales"))
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    return series.withColumn("last_year_ytd_sales", F.lag("ytd_sales", 12).over(by_customer))


MONTHLY_YTD_SERIES_SQL = with_sales("""
m AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
             sum(quantity * sale_price) AS sales
      FROM o_lc WHERE order_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT customer_id, make_date(year(min(month)), 1, 1) AS first,
             greatest(max(month), DATE '2012-12-01') AS last FROM m GROUP BY 1),
g AS (SELECT customer_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
f AS (SELECT g.customer_id, g.month, coalesce(m.sales, 0) AS sales
      FROM g LEFT JOIN m ON g.customer_id = m.customer_id AND g.month = m.month),
y AS (SELECT customer_id, month,
             CAST(sum(sales) OVER (PARTITION BY customer_id, year(month) ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)) AS ytd_sales
      FROM f)
SELECT *, lag(ytd_sales, 12) OVER (PARTITION BY customer_id ORDER BY month) AS last_year_ytd_sales FROM y""")


# Sales and margin by dimension -------------------------------------------------------

DIMENSIONS = ("country", "division", "category", "product", "customer")


def _margin_columns(df: DataFrame, key: str) -> DataFrame:
    sales = F.col("sales").cast(_DIFF8)
    cost = F.col("cost").cast(_DIFF8)
    return df.select(
        F.col(key).alias("dim_value"),
        F.col("sales").cast(SUM8_TYPE).alias("sales"),
        F.col("cost").cast(SUM8_TYPE).alias("cost"),
        (sales - cost).cast(SUM8_TYPE).alias("margin"),
        F.try_divide((sales - cost).cast(T.DoubleType()), sales.cast(T.DoubleType()))
        .alias("margin_share"))


def sales_margin_by(sales_wide: DataFrame, dim: str = "country",
                    divisions: DataFrame | None = None,
                    categories: DataFrame | None = None) -> DataFrame:
    """Sales, purchase cost, margin and margin share per value of one dimension.

    Lines are totalled per raw key first; division and category names are
    attached to those totals (a handful of rows) and totalled again by
    name, so names shared by several ids merge and unknown ids give NULL.
    """
    if dim not in DIMENSIONS:
        raise ValueError(f"dim must be one of {DIMENSIONS}")
    raw_key = {"country": "country", "division": "division_id", "category": "category_id",
               "product": "product_id", "customer": "customer_id"}[dim]
    totals = sales_wide.groupBy(raw_key).agg(F.sum(line_sales()).alias("sales"),
                                             F.sum(line_cost()).alias("cost"))
    if dim == "division":
        names = divisions.select("division_id", F.col("division_name").alias("dim_value"))
        totals = totals.join(names, "division_id", "left")
    elif dim == "category":
        names = categories.select("category_id", F.col("category_name").alias("dim_value"))
        totals = totals.join(names, "category_id", "left")
    else:
        totals = totals.withColumn("dim_value", F.col(raw_key).cast(T.StringType()))
    regrouped = totals.groupBy("dim_value").agg(F.sum("sales").alias("sales"),
                                                F.sum("cost").alias("cost"))
    return _margin_columns(regrouped, "dim_value")


SALES_MARGIN_BY_SQL = with_sales("""
t AS (SELECT country AS dim_value, CAST(sum(quantity * sale_price) AS DECIMAL(38,8)) AS sales,
             CAST(sum(quantity * unit_cost) AS DECIMAL(38,8)) AS cost FROM o_sw GROUP BY 1)
SELECT dim_value, sales, cost, CAST(sales - cost AS DECIMAL(38,8)) AS margin,
       CAST(sales - cost AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS margin_share FROM t""")


def category_margin_by_year(sales_wide: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, cost and margin per category name and year, ranked by margin in the year."""
    totals = (_dated_lines(sales_wide)
              .groupBy(F.col("fiscal_year").alias("year"), "category_id")
              .agg(F.sum(line_sales()).alias("sales"), F.sum(line_cost()).alias("cost")))
    names = categories.select("category_id", "category_name")
    named = totals.join(names, "category_id", "left").groupBy("year", "category_name") \
        .agg(F.sum("sales").alias("sales"), F.sum("cost").alias("cost"))
    sales = F.col("sales").cast(_DIFF8)
    cost = F.col("cost").cast(_DIFF8)
    measured = named.select(
        "year", "category_name",
        F.col("sales").cast(SUM8_TYPE).alias("sales"),
        F.col("cost").cast(SUM8_TYPE).alias("cost"),
        (sales - cost).cast(SUM8_TYPE).alias("margin"),
        F.try_divide((sales - cost).cast(T.DoubleType()), sales.cast(T.DoubleType()))
        .alias("margin_share"))
    return rank_within(measured, ["year"], "margin").select(
        "year", "category_name", "sales", "cost", "margin", "margin_share", "rnk")


def _dated_lines(df: DataFrame) -> DataFrame:
    return df.where(F.col("fiscal_year").isNotNull())


CATEGORY_MARGIN_BY_YEAR_SQL = with_sales("""
c AS (SELECT DISTINCT CategoryID AS category_id, CategoryName AS category_name FROM category),
t AS (SELECT s.fiscal_year AS year, c.category_name,
             CAST(sum(s.quantity * s.sale_price) AS DECIMAL(38,8)) AS sales,
             CAST(sum(s.quantity * s.unit_cost) AS DECIMAL(38,8)) AS cost
      FROM o_sw s LEFT JOIN c ON s.category_id = c.category_id
      WHERE s.fiscal_year IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, CAST(sales - cost AS DECIMAL(38,8)) AS margin,
             CAST(sales - cost AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS margin_share FROM t)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY margin DESC) AS INTEGER) AS rnk
FROM m WHERE margin IS NOT NULL""")


# Overall averages and demand ---------------------------------------------------------

def overall_average_sale(line_customer: DataFrame) -> DataFrame:
    """Total sales over the number of orders and over the number of customers.

    Sales are summed per (customer, order) and then per customer before the
    grand total, so both distinct counts become plain counts and the hot
    customer's lines collapse early.
    """
    per_order = line_customer.groupBy("customer_id", "order_id").agg(F.sum(line_sales()).alias("s"))
    per_customer = per_order.groupBy("customer_id").agg(F.sum("s").alias("s"),
                                                        F.count(F.lit(1)).alias("n"))
    total = per_customer.agg(F.sum("s").cast(SUM8_TYPE).alias("sales"),
                             F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("orders"),
                             F.count(F.lit(1)).alias("customers"))
    return total.select(
        "sales", "orders", "customers",
        ratio_half_up("sales", "orders").cast(SUM2_TYPE).alias("per_order"),
        ratio_half_up("sales", "customers").cast(SUM2_TYPE)
        .alias("per_customer"))


OVERALL_AVERAGE_SALE_SQL = with_sales("""
t AS (SELECT CAST(sum(quantity * sale_price) AS DECIMAL(38,8)) AS sales, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS customers FROM o_lc)
SELECT sales, orders, customers,
       CAST(floor(CAST(sales * 100 AS DOUBLE) / NULLIF(orders, 0) + 0.5) / 100 AS DECIMAL(38,2)) AS per_order,
       CAST(floor(CAST(sales * 100 AS DOUBLE) / NULLIF(customers, 0) + 0.5) / 100 AS DECIMAL(38,2)) AS per_customer
FROM t""")


def monthly_demand(sales_wide: DataFrame, by_product: bool = False) -> DataFrame:
    """Quantity and sales per order month, optionally per product."""
    dated = sales_wide.where(F.col("order_date").isNotNull())
    product = F.col("product_id") if by_product else F.lit(None).cast(T.LongType())
    return dated.groupBy(month_start("order_date").alias("month"),
                         product.alias("product_id")).agg(
        F.sum("quantity").cast(T.LongType()).alias("quantity"),
        F.sum(line_sales()).cast(SUM8_TYPE).alias("sales"))


MONTHLY_DEMAND_SQL = with_sales("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(NULL AS BIGINT) AS product_id,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(quantity * sale_price) AS DECIMAL(38,8)) AS sales
FROM o_sw WHERE order_date IS NOT NULL GROUP BY 1""")
