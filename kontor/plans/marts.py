"""Sales marts: order lines joined to their order, customer and product.

``SalesTables`` opens one folder of raw extracts and hands out the
processed tables and the four marts as lazy DataFrames:

* ``line_product``  - lines with their product's cost, list price, margin
* ``line_customer`` - lines with their order's date, year and customer
* ``sales_wide``    - lines with order, customer and product
* ``on_order``      - ``sales_wide`` lines whose product has stock on order

Join plan.  Lines and headers are de-duplicated on an exchange hashed by
order id, so their join needs no further shuffle.  Customers and products
are made distinct as whole rows, so their joins deal both sides anew and
adaptive execution can split the partitions of hot keys (one customer places
a large share of orders, one product sits on a large share of lines) or
broadcast a side that it has measured to be small.  Headers meet customers before
lines, because headers are several times smaller than lines.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.dedupe import parts_for
from kontor.plans import processed as P
from kontor.sources.raw import read_raw

LINE_PRODUCT_COLUMNS = ["order_id", "line_no", "product_id", "quantity", "sale_price",
                        "product_name", "category_id", "unit_cost", "list_price",
                        "margin_value"]
LINE_CUSTOMER_COLUMNS = ["order_id", "line_no", "product_id", "quantity", "sale_price",
                         "order_date", "fiscal_year", "customer_id", "company_name",
                         "country", "division_id"]
SALES_WIDE_COLUMNS = ["order_id", "line_no", "quantity", "sale_price", "order_date",
                      "fiscal_year", "customer_id", "company_name", "country",
                      "division_id", "product_id", "product_name", "category_id",
                      "unit_cost", "list_price", "margin_value", "ordered_amount",
                      "expected_revenue"]
ON_ORDER_COLUMNS = ["order_id", "line_no", "product_id", "product_name", "category_id",
                    "unit_cost", "list_price", "margin_value", "order_date", "fiscal_year",
                    "ordered_amount", "expected_revenue", "customer_id", "company_name",
                    "division_id"]
#: Product columns carried into the marts (plus stock counts for measures).
PRODUCT_MART_COLUMNS = ["product_id", "product_name", "category_id", "unit_cost",
                        "list_price", "margin_value", "ordered_amount", "expected_revenue",
                        "units_in_stock", "units_on_order"]


class SalesTables:
    """Processed tables and marts of one folder of raw extracts, built lazily.

    ``fmt`` is ``"parquet"`` or ``"csv"``.  ``at`` is the load stamp of the
    processed tables.  Raw tables in ``given`` take the place of the files.
    """

    def __init__(self, spark: SparkSession, raw_root: str, fmt: str = "parquet",
                 at: dt.datetime | None = None, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self.fmt = fmt
        self.at = at or P.DEFAULT_AT
        self._raw: dict[str, DataFrame] = dict(given or {})

    # Raw and processed -----------------------------------------------------

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.raw_root, name, self.fmt)
        return self._raw[name]

    def processed(self, name: str) -> DataFrame:
        """The processed table ``name``, with its load stamp."""
        dealt = {"parts": self.parts(name)} if name in ("order_lines", "order_headers") else {}
        return P.CLEANERS[name](self.raw(name), self.at, **dealt)

    def parts(self, name: str) -> int | None:
        """Parts to deal a raw table into; None for text, which would have to be read once more to count its rows."""
        return None if self.fmt == "csv" else parts_for(self.raw(name))

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct lines (without discount), clustered by order id."""
        raw = self.raw("order_lines").drop("Discount")
        return P.line_rows(raw, self.parts("order_lines"))

    @cached_property
    def headers(self) -> DataFrame:
        """Distinct orders with date, year and customer, clustered by order id."""
        raw = self.raw("order_headers").select("OrderID", "OrderDate", "CustomerID")
        return P.header_rows(raw, self.parts("order_headers"))

    @cached_property
    def customers(self) -> DataFrame:
        """Distinct customers with the columns the marts carry."""
        raw = self.raw("customers").select("CustomerID", "CompanyName", "Country", "DivisionID")
        return P.customer_rows(raw)

    @cached_property
    def products(self) -> DataFrame:
        return P.product_rows(self.raw("product"))

    @cached_property
    def shipments(self) -> DataFrame:
        return P.shipping_rows(self.raw("shipping"))

    @property
    def categories(self) -> DataFrame:
        return P.clean_category(self.raw("category")).drop("ingestion_date")

    @property
    def divisions(self) -> DataFrame:
        return P.clean_division(self.raw("division")).drop("ingestion_date")

    # Marts ------------------------------------------------------------------

    @property
    def orders(self) -> DataFrame:
        """Orders that reach a known customer, with the customer's columns."""
        cust = self.customers.select("customer_id", "company_name", "country", "division_id")
        return self.headers.select("order_id", "order_date", "fiscal_year", "customer_id") \
            .join(cust, "customer_id", "inner")

    @property
    def line_customer(self) -> DataFrame:
        lc = self.lines.join(self.orders, "order_id", "inner")
        return lc.select(*LINE_CUSTOMER_COLUMNS)

    def _product_side(self) -> DataFrame:
        return self.products.select(*PRODUCT_MART_COLUMNS)

    @property
    def line_product(self) -> DataFrame:
        lp = self.lines.join(self._product_side(), "product_id", "inner")
        return lp.select(*LINE_PRODUCT_COLUMNS)

    @property
    def sales_lines(self) -> DataFrame:
        """``sales_wide`` plus the product's stock counts (for measures)."""
        lc = self.lines.join(self.orders, "order_id", "inner")
        return lc.join(self._product_side(), "product_id", "inner")

    @property
    def sales_wide(self) -> DataFrame:
        return self.sales_lines.select(*SALES_WIDE_COLUMNS)

    def widened(self, line_customer: DataFrame) -> DataFrame:
        """``sales_wide`` from a ``line_customer`` mart that is stored already."""
        return line_customer.join(self._product_side(), "product_id", "inner").select(*SALES_WIDE_COLUMNS)

    def on_order(self, at: dt.datetime | None = None) -> DataFrame:
        return build_on_order(self.sales_wide, at or self.at)


def build_on_order(sales_wide: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Lines whose product has stock on order (ordered amount above zero)."""
    return (sales_wide.where(F.col("ordered_amount") > 0)
            .select(*ON_ORDER_COLUMNS)
            .withColumn("created_at", P.timestamp_literal(at)))


# DuckDB statements of the same tables, used by the tests ---------------------

DAY_FIRST_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                 "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")

#: Cleaned tables and marts as DuckDB CTEs over the raw tables.
SALES_CTES_SQL = f"""
o_hdr AS (
  SELECT DISTINCT OrderID AS order_id, {DAY_FIRST_SQL.format(c='OrderDate')} AS order_date,
         CustomerID AS customer_id, EmployeeID AS employee_id, ShipperID AS shipper_id,
         Freight AS freight
  FROM order_headers),
o_hdry AS (SELECT *, CAST(year(order_date) AS INTEGER) AS fiscal_year FROM o_hdr),
o_lin AS (
  SELECT DISTINCT OrderID AS order_id, LineNO AS line_no, ProductID AS product_id,
         Quantity AS quantity, UnitPrice AS sale_price, Discount AS discount
  FROM order_lines),
o_cus AS (
  SELECT DISTINCT CustomerID AS customer_id, CompanyName AS company_name,
         ContactName AS contact_name, City AS city, Country AS country,
         DivisionID AS division_id
  FROM customers),
o_prd AS (
  SELECT ProductID AS product_id, ProductName AS product_name, SupplierID AS supplier_id,
         CategoryID AS category_id, QuantityPerUnit AS qty_per_unit, UnitCost AS unit_cost,
         UnitPrice AS list_price, UnitsInStock AS units_in_stock,
         UnitsOnOrder AS units_on_order,
         UnitsInStock + UnitsOnOrder AS total_units,
         CAST(UnitPrice - UnitCost AS DECIMAL(18,2)) AS margin_value,
         CAST((UnitsInStock + UnitsOnOrder) * UnitCost AS DECIMAL(18,2)) AS buying_cost,
         CAST((UnitsInStock + UnitsOnOrder) * UnitPrice AS DECIMAL(18,2)) AS expected_revenue,
         CAST(UnitsOnOrder * UnitPrice AS DECIMAL(18,2)) AS ordered_amount
  FROM product),
o_lc AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.sale_price, h.order_date,
         h.fiscal_year, c.customer_id, c.company_name, c.country, c.division_id
  FROM o_lin l JOIN o_hdry h ON l.order_id = h.order_id
       JOIN o_cus c ON h.customer_id = c.customer_id),
o_lp AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.sale_price, p.product_name,
         p.category_id, p.unit_cost, p.list_price, p.margin_value
  FROM o_lin l JOIN o_prd p ON l.product_id = p.product_id),
o_sw AS (
  SELECT lc.order_id, lc.line_no, lc.quantity, lc.sale_price, lc.order_date, lc.fiscal_year,
         lc.customer_id, lc.company_name, lc.country, lc.division_id, p.product_id,
         p.product_name, p.category_id, p.unit_cost, p.list_price, p.margin_value,
         p.ordered_amount, p.expected_revenue, p.units_in_stock, p.units_on_order
  FROM o_lc lc JOIN o_prd p ON lc.product_id = p.product_id)
"""


def with_sales(body: str) -> str:
    """DuckDB query text: the sales CTEs followed by ``body`` (more CTEs or a SELECT)."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {SALES_CTES_SQL} {body}"
    return f"WITH {SALES_CTES_SQL}, {body}"


LINE_PRODUCT_SQL = with_sales("SELECT * FROM o_lp")
LINE_CUSTOMER_SQL = with_sales("SELECT * FROM o_lc")
SALES_WIDE_SQL = with_sales(f"SELECT {', '.join(SALES_WIDE_COLUMNS)} FROM o_sw")
ON_ORDER_SQL = with_sales(
    f"SELECT {', '.join(ON_ORDER_COLUMNS)}, TIMESTAMP '2013-01-15 00:00:00' AS created_at "
    "FROM o_sw WHERE ordered_amount > 0")
