"""Reports for sales and purchasing: margin trends, best sellers and open orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.dates import month_start
from kontor.operators.ranking import total_above
from kontor.plans.kpis import line_cost, line_sales
from kontor.plans.marts import with_sales
from kontor.schemas import SUM8_TYPE
from kontor.session import checkpoint_root

#: Leaves room to subtract two sums, or to multiply one by a share, without losing decimals.
_EXACT = T.DecimalType(34, 8)


def _total(amount: Column) -> Column:
    """Sum in which a missing amount counts as nothing."""
    return F.sum(F.coalesce(amount, F.lit(0))).cast(_EXACT)


def division_margin_trend(sales_wide: DataFrame, divisions: DataFrame) -> DataFrame:
    """Monthly sales, cost and margin per division, with the mean margin of three months.

    A division's months run from its first with lines to the last of any division; those
    without lines show 0.
    """
    dated = sales_wide.where(F.col("order_date").isNotNull())
    sold = dated.groupBy("division_id", month_start("order_date").alias("sold")).agg(
        _total(line_sales()).alias("sales"), _total(line_cost()).alias("cost"))
    by_month = Window.partitionBy("division_id").orderBy("sold")
    # one row per division and month is left, so the last month of all may be sought in one task
    last = F.max("sold").over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.add_months(F.lead("sold").over(by_month), -1), last)
    months = sold.withColumn("until", until).withColumn(
        "month", F.explode(F.sequence("sold", "until", F.expr("interval 1 month"))))
    empty = F.col("month") != F.col("sold")
    sales, cost = (F.when(empty, 0).otherwise(F.col(c)).cast(_EXACT) for c in ("sales", "cost"))
    filled = months.select("division_id", "month", sales.alias("sales"), cost.alias("cost"))
    margin = (F.col("sales") - F.col("cost")).cast(SUM8_TYPE)
    recent = Window.partitionBy("division_id").orderBy("month").rowsBetween(-2, 0)
    trend = filled.withColumn("margin", margin).withColumn("margin_avg_3m", F.avg(F.col("margin").cast("double")).over(recent))
    return trend.join(divisions.select("division_id", "division_name"), "division_id", "left").select(
        "division_id", "division_name", "month", F.col("sales").cast(SUM8_TYPE).alias("sales"),
        F.col("cost").cast(SUM8_TYPE).alias("cost"), "margin",
        F.try_divide(F.col("margin").cast("double"), F.col("sales").cast("double")).alias("margin_share"), "margin_avg_3m")


DIVISION_MARGIN_TREND_SQL = with_sales("""
m AS (SELECT division_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
             sum(coalesce(quantity * sale_price, 0)) AS sales, sum(coalesce(quantity * unit_cost, 0)) AS cost
      FROM o_sw WHERE order_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT division_id, min(month) AS first, (SELECT max(month) FROM m) AS last FROM m GROUP BY 1),
g AS (SELECT division_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
f AS (SELECT g.division_id, g.month, CAST(coalesce(m.sales, 0) AS DECIMAL(38,8)) AS sales,
             CAST(coalesce(m.cost, 0) AS DECIMAL(38,8)) AS cost
      FROM g LEFT JOIN m ON g.division_id IS NOT DISTINCT FROM m.division_id AND g.month = m.month)
SELECT f.division_id, d.DivisionName AS division_name, month, sales, cost, CAST(sales - cost AS DECIMAL(38,8)) AS margin,
       CAST(sales - cost AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS margin_share,
       avg(CAST(sales - cost AS DOUBLE)) OVER (PARTITION BY f.division_id ORDER BY month
                                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS margin_avg_3m
FROM f LEFT JOIN division d ON f.division_id = d.DivisionID""")


def product_abc_classes(sales_wide: DataFrame, a_share: str = "0.8", b_share: str = "0.95") -> DataFrame:
    """Class each year's products by the share of sales that better sellers hold.

    A product is A while those selling more hold less than ``a_share`` of the year's positive
    sales, B while they hold less than ``b_share``, else C.  Equal sellers share a class.
    """
    dated = sales_wide.where(F.col("fiscal_year").isNotNull())
    products = dated.groupBy(F.col("fiscal_year").alias("year"), "product_id").agg(_total(line_sales()).alias("sales"))
    checkpoint_root(products.sparkSession)
    products = products.checkpoint(eager=True)
    positive = F.greatest(F.col("sales"), F.lit(0))
    values = products.groupBy("year", "sales").agg(F.sum(positive).cast(_EXACT).alias("own"))
    placed = total_above(values, ["year"], "sales", "own", "above").withColumn("above", F.col("above").cast(_EXACT))
    years = values.groupBy("year").agg(F.sum("own").cast(_EXACT).alias("total"))
    held = products.join(placed, ["year", "sales"]).join(years, "year")
    share = F.try_divide((F.col("above") + F.col("own")).cast("double"), F.col("total").cast("double"))
    less_than = lambda part: F.col("above") < F.col("total") * F.lit(Decimal(str(part)))
    return held.select("year", "product_id", F.col("sales").cast(SUM8_TYPE).alias("sales"), share.alias("cumulative_share"),
                       F.when(less_than(a_share), "A").when(less_than(b_share), "B").otherwise("C").alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = with_sales("""
p AS (SELECT fiscal_year AS year, product_id, CAST(sum(coalesce(quantity * sale_price, 0)) AS DECIMAL(38,8)) AS sales
      FROM o_sw WHERE fiscal_year IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, sum(greatest(sales, 0)) OVER (PARTITION BY year) AS total,
             sum(greatest(sales, 0)) OVER (PARTITION BY year ORDER BY sales DESC) AS held,
             sum(greatest(sales, 0)) OVER (PARTITION BY year, sales) AS own FROM p)
SELECT year, product_id, sales, CAST(held AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN held - own < total * 0.8 THEN 'A' WHEN held - own < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM s""")


def open_order_backlog(lines: DataFrame, headers: DataFrame, shipments: DataFrame,
                       as_of: dt.date = dt.date(2012, 12, 31)) -> DataFrame:
    """Lines ordered by ``as_of`` of which nothing had been shipped, with age and value.

    A shipment without a date counts as made.  ``shipments`` may hold repeats.
    """
    day = F.lit(as_of)
    ordered = headers.where(F.col("order_date") <= day).select("order_id", "order_date", "customer_id")
    shipped = shipments.where(F.col("shipping_date").isNull() | (F.col("shipping_date") <= day)).select("order_id", "line_no")
    return lines.join(ordered, "order_id").join(shipped, ["order_id", "line_no"], "left_anti").select(
        "order_id", "line_no", "customer_id", "product_id", "quantity", "order_date",
        F.date_diff(day, "order_date").alias("days_open"), line_sales().cast(SUM8_TYPE).alias("open_value"))


OPEN_ORDER_BACKLOG_SQL = with_sales("""
s AS (SELECT OrderID, LineNO, CASE WHEN regexp_full_match(ShipmentDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   THEN CAST(try_strptime(ShipmentDate, '%d/%m/%Y') AS DATE) END AS d FROM shipping),
l AS (SELECT DISTINCT order_id, line_no, product_id, quantity, sale_price FROM o_lin),
h AS (SELECT DISTINCT order_id, order_date, customer_id FROM o_hdr WHERE order_date <= DATE '2012-12-31')
SELECT l.order_id, l.line_no, h.customer_id, l.product_id, l.quantity, h.order_date,
       CAST(DATE '2012-12-31' - h.order_date AS INTEGER) AS days_open,
       CAST(l.quantity * l.sale_price AS DECIMAL(38,8)) AS open_value
FROM l JOIN h ON l.order_id = h.order_id
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.OrderID = l.order_id AND s.LineNO = l.line_no
                  AND (s.d IS NULL OR s.d <= DATE '2012-12-31'))""")
