"""Shipments: shipped volumes and line/shipment pairings.

A line can ship in parts, so shipment rows are reduced to one row per
(order, line, product) at its earliest dated shipment before joining the
lines: split shipments never double a line's quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.operators.joins import pair_on_key
from kontor.plans.marts import with_sales

GRAINS = ("month", "year")


def first_shipments(shipments: DataFrame) -> DataFrame:
    """Earliest dated shipment of each (order, line, product) and its customer."""
    dated = shipments.where(F.col("shipping_date").isNotNull())
    return dated.groupBy("order_id", "line_no", "product_id").agg(
        F.min("shipping_date").alias("first_date"), F.min("customer_id").alias("customer_id"))


def _shipped(lines: DataFrame, shipments: DataFrame, key: str, grain: str) -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    first = first_shipments(shipments)
    joined = first.join(lines.select("order_id", "line_no", "product_id", "quantity"),
                        ["order_id", "line_no", "product_id"], "inner")
    return joined.groupBy(key, F.trunc("first_date", grain).alias("period")).agg(
        F.sum("quantity").cast(T.LongType()).alias("quantity"))


def shipped_volume_by_product(lines: DataFrame, shipments: DataFrame, grain: str = "month") -> DataFrame:
    """Shipped quantity per product and month (or year) of first shipment."""
    return _shipped(lines, shipments, "product_id", grain)


def shipped_volume_by_customer(lines: DataFrame, shipments: DataFrame, grain: str = "month") -> DataFrame:
    """Shipped quantity per shipment customer and month (or year) of first shipment."""
    return _shipped(lines, shipments, "customer_id", grain)


_FIRST_SHIP_SQL = """
s AS (SELECT DISTINCT OrderID AS order_id, LineNO AS line_no, ProductID AS product_id, CustomerID AS customer_id,
             CASE WHEN regexp_full_match(ShipmentDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(ShipmentDate, '%d/%m/%Y') AS DATE) END AS d
      FROM shipping),
f AS (SELECT order_id, line_no, product_id, min(d) AS first_date, min(customer_id) AS customer_id
      FROM s WHERE d IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT f.*, l.quantity FROM f JOIN o_lin l
      ON f.order_id = l.order_id AND f.line_no = l.line_no AND f.product_id = l.product_id)"""

SHIPPED_VOLUME_BY_PRODUCT_SQL = with_sales(_FIRST_SHIP_SQL + """
SELECT product_id, CAST(date_trunc('month', first_date) AS DATE) AS period, CAST(sum(quantity) AS BIGINT) AS quantity
FROM j GROUP BY 1, 2""")

SHIPPED_VOLUME_BY_CUSTOMER_SQL = with_sales(_FIRST_SHIP_SQL + """
SELECT customer_id, CAST(date_trunc('month', first_date) AS DATE) AS period, CAST(sum(quantity) AS BIGINT) AS quantity
FROM j GROUP BY 1, 2""")


def line_shipment_pairs(lines: DataFrame, shipments: DataFrame, qty_low: int = 10,
                        qty_high: int = 20, customer_id: int | None = None) -> DataFrame:
    """Each line in a quantity range paired with every shipment row of its order.

    An order with a kept lines and b kept shipment rows gives a x b pairs;
    both sides are filtered before the join.
    """
    kept = lines.where(F.col("quantity").between(qty_low, qty_high)) \
        .select("order_id", "line_no", "quantity")
    ships = shipments
    if customer_id is not None:
        ships = ships.where(F.col("customer_id") == customer_id)
    ships = ships.select("order_id", F.col("line_no").alias("ship_line_no"), "customer_id",
                         "shipping_date")
    return pair_on_key(kept, ships, "order_id").select(
        "order_id", "line_no", "quantity", "ship_line_no", "customer_id", "shipping_date")


LINE_SHIPMENT_PAIRS_SQL = with_sales("""
s AS (SELECT DISTINCT OrderID AS order_id, LineNO AS ship_line_no, ShipperID, CustomerID AS customer_id, ProductID, EmployeeID,
             ShipmentDate FROM shipping)
SELECT l.order_id, l.line_no, l.quantity, s.ship_line_no, s.customer_id,
       CASE WHEN regexp_full_match(s.ShipmentDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s.ShipmentDate, '%d/%m/%Y') AS DATE) END AS shipping_date
FROM o_lin l JOIN s ON l.order_id = s.order_id WHERE l.quantity BETWEEN 10 AND 20""")


def order_line_pairs(line_customer: DataFrame, line_product: DataFrame) -> DataFrame:
    """Every customer-known line with every product-known line of the same order."""
    left = line_customer.select("order_id", "line_no", "customer_id")
    right = line_product.select("order_id", F.col("line_no").alias("other_line_no"),
                                F.col("product_id").alias("other_product_id"))
    return pair_on_key(left, right, "order_id").select(
        "order_id", "line_no", "customer_id", "other_line_no", "other_product_id")


ORDER_LINE_PAIRS_SQL = with_sales("""
SELECT a.order_id, a.line_no, a.customer_id, b.line_no AS other_line_no, b.product_id AS other_product_id
FROM o_lc a JOIN o_lp b ON a.order_id = b.order_id""")


def shipment_lead_time(headers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Days from order to first shipment, per carrier of that shipment and order month.

    Each (order, line, product) takes its earliest dated shipment and that
    shipment's carrier (the smallest carrier id on the day, for a tie).
    Lines of dated orders only.  ``early_lines`` counts first shipments
    dated before the order; the day statistics cover the others.
    """
    dated = shipments.where(F.col("shipping_date").isNotNull())
    first = dated.groupBy("order_id", "line_no", "product_id").agg(
        F.min(F.struct("shipping_date", "shipper_id")).alias("_f"))
    first = first.select("order_id", F.col("_f.shipping_date").alias("first_date"),
                         F.col("_f.shipper_id").alias("shipper_id"))
    orders = headers.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lead = first.join(orders, "order_id", "inner").withColumn(
        "days", F.datediff("first_date", "order_date"))
    on_time = F.col("days") >= 0
    return lead.groupBy("shipper_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.when(on_time, 1)).alias("shipped_lines"),
        F.count(F.when(~on_time, 1)).alias("early_lines"),
        F.try_divide(F.sum(F.when(on_time, F.col("days"))).cast(T.DoubleType()),
                     F.count(F.when(on_time, 1))).alias("avg_days"),
        F.max(F.when(on_time, F.col("days"))).alias("max_days"))


SHIPMENT_LEAD_TIME_SQL = with_sales("""
s AS (SELECT DISTINCT OrderID AS order_id, LineNO AS line_no, ProductID AS product_id, ShipperID AS shipper_id,
             CASE WHEN regexp_full_match(ShipmentDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(ShipmentDate, '%d/%m/%Y') AS DATE) END AS d
      FROM shipping),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_no, product_id ORDER BY d, shipper_id NULLS FIRST) AS k
      FROM s WHERE d IS NOT NULL),
f AS (SELECT r.order_id, r.shipper_id, r.d AS first_date, h.order_date,
             CAST(r.d - h.order_date AS INTEGER) AS days
      FROM r JOIN o_hdr h ON r.order_id = h.order_id WHERE r.k = 1 AND h.order_date IS NOT NULL)
SELECT shipper_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) FILTER (WHERE days >= 0) AS shipped_lines, count(*) FILTER (WHERE days < 0) AS early_lines,
       CAST(sum(days) FILTER (WHERE days >= 0) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE days >= 0), 0) AS avg_days,
       max(days) FILTER (WHERE days >= 0) AS max_days
FROM f GROUP BY 1, 2""")
