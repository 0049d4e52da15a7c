"""Raw extract -> processed table, one function per table.

Each function takes the raw DataFrame (source column names, declared
types) and returns the processed rows: snake_case names, repeats counted
once, day-first date text parsed strictly, derived measures, and an
``ingestion_date`` stamp.  Writing is separate (:mod:`kontor.plans.layers`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.dates import day_first_date, fiscal_year
from kontor.operators.dedupe import distinct_by_key, distinct_rows
from kontor.schemas import (CATEGORY, CUSTOMERS, DIVISION, MEASURE_TYPE, ORDER_HEADERS,
                            ORDER_LINES, PRODUCT, SHIPPER, SHIPPING)

#: Load time used when a job is not given one, so reruns give equal rows.
DEFAULT_AT = dt.datetime(2013, 1, 15, 0, 0, 0)


def timestamp_literal(at: dt.datetime | None) -> Column:
    """A TIMESTAMP literal for ``at`` read as UTC, whatever the session zone."""
    at = at or DEFAULT_AT
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(at.isoformat() + "Z").cast(T.TimestampType())


def _renamed(df: DataFrame, mapping: dict[str, str]) -> list[Column]:
    """Renamed columns of ``df``; source columns it lacks are skipped."""
    have = set(df.columns)
    return [F.col(src).alias(dst) for src, dst in mapping.items() if src in have]


def clean_category(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return (distinct_by_key(raw, CATEGORY.key)
            .select(*_renamed(raw, CATEGORY.renames))
            .withColumn("ingestion_date", timestamp_literal(at)))


def clean_division(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return (distinct_by_key(raw, DIVISION.key)
            .select(*_renamed(raw, DIVISION.renames))
            .withColumn("ingestion_date", timestamp_literal(at)))


def clean_shipper(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return (distinct_by_key(raw, SHIPPER.key)
            .select(*_renamed(raw, SHIPPER.renames))
            .withColumn("ingestion_date", timestamp_literal(at)))


def customer_rows(raw: DataFrame) -> DataFrame:
    """Customers once each, six of eleven columns, text exactly as given."""
    kept = raw.select(*[c for c in CUSTOMERS.keep if c in raw.columns])
    return kept.distinct().select(*_renamed(kept, CUSTOMERS.renames))


def clean_customers(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Processed customers with both the ``env`` tag and the load stamp."""
    return (customer_rows(raw)
            .withColumn("env", F.lit("Production"))
            .withColumn("ingestion_date", timestamp_literal(at)))


def product_rows(raw: DataFrame) -> DataFrame:
    """Products with the five stock and margin measures.

    Money stays exact: the measures are DECIMAL(18,2), wide enough for any
    stock value, and a NULL operand gives NULL.  Product ids are unique in
    the extract, so no de-duplication shuffle is spent on this table.
    """
    p = raw.select(*_renamed(raw, PRODUCT.renames))
    total = (F.col("units_in_stock") + F.col("units_on_order"))
    return p.withColumns({
        "total_units": total,
        "margin_value": (F.col("list_price") - F.col("unit_cost")).cast(MEASURE_TYPE),
        "buying_cost": (total * F.col("unit_cost")).cast(MEASURE_TYPE),
        "expected_revenue": (total * F.col("list_price")).cast(MEASURE_TYPE),
        "ordered_amount": (F.col("units_on_order") * F.col("list_price")).cast(MEASURE_TYPE),
    })


def clean_product(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return product_rows(raw).withColumn("ingestion_date", timestamp_literal(at))


def header_rows(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Orders once each, hash-partitioned on the order id for the line join.

    The order date is parsed strictly; a row without a valid date is kept
    with NULL date and year.
    """
    h = distinct_by_key(raw, ORDER_HEADERS.key, cluster_by=["OrderID"], parts=parts)
    cols = [F.col("OrderID").alias("order_id"),
            day_first_date("OrderDate").alias("order_date")]
    cols += _renamed(h, {k: v for k, v in ORDER_HEADERS.renames.items() if k != "OrderID"})
    return h.select(*cols).withColumn("fiscal_year", fiscal_year("order_date"))


def clean_order_headers(raw: DataFrame, at: dt.datetime | None = None, parts: int | None = None) -> DataFrame:
    return header_rows(raw, parts).withColumn("ingestion_date", timestamp_literal(at))


def line_rows(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Lines once each per (order, line number), hash-partitioned on the order id.

    Prices of 100 or more and discounts keep their exact decimal types.
    """
    lines = distinct_by_key(raw, ORDER_LINES.key, cluster_by=["OrderID"], parts=parts)
    return lines.select(*_renamed(raw, ORDER_LINES.renames))


def clean_order_lines(raw: DataFrame, at: dt.datetime | None = None, parts: int | None = None) -> DataFrame:
    return line_rows(raw, parts).withColumn("ingestion_date", timestamp_literal(at))


def shipping_rows(raw: DataFrame) -> DataFrame:
    """Distinct shipment rows with the strictly parsed date and its year.

    A line can ship in parts, so there is no key: only exact repeats merge.
    """
    return shipping_rows_from_distinct(distinct_rows(raw))


def shipping_rows_from_distinct(s: DataFrame) -> DataFrame:
    """Renamed, date-parsed shipment rows from already distinct raw rows."""
    return s.select(
        *_renamed(s, SHIPPING.renames),
        day_first_date("ShipmentDate").alias("shipping_date"),
    ).withColumn("sh_fiscal_year", fiscal_year("shipping_date"))


def clean_shipping(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return shipping_rows(raw).withColumn("ingestion_date", timestamp_literal(at))


#: Raw table name -> cleaning function.
CLEANERS = {
    "category": clean_category,
    "division": clean_division,
    "shipper": clean_shipper,
    "product": clean_product,
    "customers": clean_customers,
    "order_headers": clean_order_headers,
    "order_lines": clean_order_lines,
    "shipping": clean_shipping,
}


# DuckDB statements of the processed tables (load time 2013-01-15 UTC) -------------

_AT_SQL = "TIMESTAMP '2013-01-15 00:00:00'"
_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
             "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")

INGEST_CATEGORY_SQL = f"""SELECT DISTINCT CategoryID AS category_id, CategoryName AS category_name,
  Description AS description, {_AT_SQL} AS ingestion_date FROM category"""
INGEST_DIVISION_SQL = f"""SELECT DISTINCT DivisionID AS division_id, DivisionName AS division_name,
  {_AT_SQL} AS ingestion_date FROM division"""
INGEST_SHIPPER_SQL = f"""SELECT DISTINCT ShipperID AS shipper_id, CompanyName AS company_shipper,
  {_AT_SQL} AS ingestion_date FROM shipper"""
INGEST_CUSTOMERS_SQL = f"""SELECT DISTINCT CustomerID AS customer_id, CompanyName AS company_name,
  ContactName AS contact_name, City AS city, Country AS country, DivisionID AS division_id,
  'Production' AS env, {_AT_SQL} AS ingestion_date FROM customers"""
INGEST_PRODUCT_SQL = f"""SELECT ProductID AS product_id, ProductName AS product_name, SupplierID AS supplier_id,
  CategoryID AS category_id, QuantityPerUnit AS qty_per_unit, UnitCost AS unit_cost, UnitPrice AS list_price,
  UnitsInStock AS units_in_stock, UnitsOnOrder AS units_on_order, UnitsInStock + UnitsOnOrder AS total_units,
  CAST(UnitPrice - UnitCost AS DECIMAL(18,2)) AS margin_value,
  CAST((UnitsInStock + UnitsOnOrder) * UnitCost AS DECIMAL(18,2)) AS buying_cost,
  CAST((UnitsInStock + UnitsOnOrder) * UnitPrice AS DECIMAL(18,2)) AS expected_revenue,
  CAST(UnitsOnOrder * UnitPrice AS DECIMAL(18,2)) AS ordered_amount, {_AT_SQL} AS ingestion_date
FROM product"""
INGEST_ORDER_HEADERS_SQL = f"""WITH h AS (SELECT DISTINCT OrderID AS order_id, {_DATE_SQL.format(c='OrderDate')} AS order_date,
  CustomerID AS customer_id, EmployeeID AS employee_id, ShipperID AS shipper_id, Freight AS freight
  FROM order_headers)
SELECT *, CAST(year(order_date) AS INTEGER) AS fiscal_year, {_AT_SQL} AS ingestion_date FROM h"""
INGEST_ORDER_LINES_SQL = f"""SELECT DISTINCT OrderID AS order_id, LineNO AS line_no, ProductID AS product_id,
  Quantity AS quantity, UnitPrice AS sale_price, Discount AS discount, {_AT_SQL} AS ingestion_date
FROM order_lines"""
INGEST_SHIPPING_SQL = f"""WITH s AS (SELECT DISTINCT * FROM shipping)
SELECT OrderID AS order_id, LineNO AS line_no, ShipperID AS shipper_id, CustomerID AS customer_id,
  ProductID AS product_id, EmployeeID AS employee_id, {_DATE_SQL.format(c='ShipmentDate')} AS shipping_date,
  CAST(year({_DATE_SQL.format(c='ShipmentDate')}) AS INTEGER) AS sh_fiscal_year, {_AT_SQL} AS ingestion_date
FROM s"""
