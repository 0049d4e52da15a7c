"""Yearly sales per customer country, kept current as order lines arrive.

The stream stores each order line's sales once: repeats are dropped by (order, line number)
in the state store, and the file sink commits every batch exactly once.  The totals join the
stored sales to the orders and customers known when they are read, so a line counts as soon as
its order's header has arrived, whichever came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.plans.marts import SalesTables
from kontor.schemas import ORDER_LINES, SUM8_TYPE
from kontor.sources.raw import conform
from kontor.streaming.ingest import read_stream, start_ingest


#: Columns of the stored line sales.
LINE_SALES = "order_id long, sales decimal(29, 8)"


def line_sales_stream(raw_lines: DataFrame) -> DataFrame:
    """Order and sales of every streamed line, repeats once."""
    lines = conform(raw_lines, ORDER_LINES).dropDuplicates(list(ORDER_LINES.key))
    return lines.select(F.col("OrderID").alias("order_id"), (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(29, 8)").alias("sales"))


def start_line_sales(spark: SparkSession, source: str, target: str, checkpoint: str,
                     available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append the sales of arriving lines to ``target``; returns the running query."""
    raw = read_stream(spark, source, ORDER_LINES.schema, max_files)
    return start_ingest(line_sales_stream(raw), target, checkpoint, available_now=available_now)


def yearly_country_sales(line_sales: DataFrame, tables: SalesTables) -> DataFrame:
    """Totals per (order year, customer country) of the stored line sales."""
    by_order = line_sales.groupBy("order_id").agg(F.sum("sales").alias("sales"))
    orders = tables.orders.where(F.col("fiscal_year").isNotNull())
    return (by_order.join(orders, "order_id").groupBy(F.col("fiscal_year").alias("year"), "country")
            .agg(F.sum("sales").cast(SUM8_TYPE).alias("sales")))


#: DuckDB statement of the final totals, over the raw tables.
STREAM_YEARLY_COUNTRY_SALES_SQL = """
WITH h AS (SELECT DISTINCT OrderID, CustomerID,
             CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%d/%m/%Y') AS DATE) END AS d
           FROM order_headers),
l AS (SELECT DISTINCT OrderID, LineNO, Quantity, UnitPrice FROM order_lines),
c AS (SELECT DISTINCT CustomerID, Country FROM customers)
SELECT CAST(year(h.d) AS INTEGER) AS year, c.Country AS country,
       CAST(sum(l.Quantity * l.UnitPrice) AS DECIMAL(38,8)) AS sales
FROM l JOIN h ON l.OrderID = h.OrderID JOIN c ON h.CustomerID = c.CustomerID
WHERE h.d IS NOT NULL GROUP BY 1, 2"""
