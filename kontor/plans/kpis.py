"""Business results over the sales marts: margins, partners, divisions.

Each function takes mart DataFrames (see :mod:`kontor.plans.marts`) and
returns the result rows.  Totals are exact decimals, summed before any
rounding.  "Company" groups by company name, so customers sharing a name
are merged; "customer" groups by id.  The ``*_SQL`` constants state the
same results as DuckDB queries over the raw tables; the tests compare.

Stock measures (``expected_revenue``, ``ordered_amount``) belong to a
product, yet several reports sum them once per order line, as the
business defined them; true sales and margin are in
:func:`kontor.plans.growth.sales_margin_by`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.money import ratio_half_up
from kontor.operators.ranking import rank_within, top_k, top_n_within
from kontor.plans.marts import with_sales
from kontor.schemas import SUM2_TYPE, SUM8_TYPE

def line_sales() -> F.Column:
    """Sales of a line before discount: quantity x sale price."""
    return F.col("quantity") * F.col("sale_price")


def line_cost() -> F.Column:
    """Purchase cost of a line: quantity x product unit cost."""
    return F.col("quantity") * F.col("unit_cost")


def list_profit() -> F.Column:
    """Profit of a line at list price: quantity x (list price - unit cost)."""
    return F.col("quantity") * (F.col("list_price") - F.col("unit_cost"))


def _mean_double(col: str):
    """Mean of a decimal column as a double, from the exact sum."""
    return F.try_divide(F.sum(col).cast(T.DoubleType()), F.count(col))


def _sum2(expr) -> F.Column:
    return F.sum(expr).cast(SUM2_TYPE)


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("fiscal_year").isNotNull())


def _year_totals(sales_wide: DataFrame, keys: Sequence[str], name: str, expr) -> DataFrame:
    """Per-year totals of ``expr``; lines without a date are left out."""
    return (_dated(sales_wide)
            .groupBy(F.col("fiscal_year").alias("year"), *keys)
            .agg(_sum2(expr).alias(name)))


# Product margin ----------------------------------------------------------------

def product_margin(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mean unit margin of each sold product over its lines, largest first.

    Every line of a product carries the product's own margin, so the lines
    are counted per product first (partial counts before the shuffle) and
    joined to the products afterwards: the join sees one row per product
    instead of one per line, and the hot product costs nothing extra.  The
    mean is the exact sum (count x margin) over the count.
    """
    counted = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    out = products.join(counted, "product_id", "inner").select(
        "product_id", "product_name",
        F.try_divide((F.col("_lines") * F.col("margin_value")).cast(T.DoubleType()),
                     F.col("_lines")).alias("avg_margin"))
    return out.orderBy(F.col("avg_margin").desc_nulls_last(), "product_id")


PRODUCT_MARGIN_SQL = with_sales("""
SELECT product_id, product_name, CAST(sum(margin_value) AS DOUBLE) / count(margin_value) AS avg_margin
FROM o_lp GROUP BY product_id, product_name
ORDER BY avg_margin DESC NULLS LAST, product_id""")


# Expected revenue and ordered amount by company ----------------------------------

def country_sales_by_year(sales_wide: DataFrame, years: Sequence[int] = (2011, 2012)) -> DataFrame:
    """Stock-based expected revenue per year and customer country."""
    out = _year_totals(sales_wide.where(F.col("fiscal_year").isin(list(years))),
                       ["country"], "expected_revenue_sum", F.col("expected_revenue"))
    return out.orderBy(F.col("expected_revenue_sum").desc_nulls_last(), "year", "country")


COUNTRY_SALES_BY_YEAR_SQL = with_sales("""
SELECT fiscal_year AS year, country, CAST(sum(expected_revenue) AS DECIMAL(38,2)) AS expected_revenue_sum
FROM o_sw WHERE fiscal_year IN (2011, 2012) GROUP BY 1, 2
ORDER BY expected_revenue_sum DESC NULLS LAST, year, country NULLS FIRST""")


def top_partners_expected(sales_wide: DataFrame, year: int = 2011, k: int = 5) -> DataFrame:
    """The k (country, company) groups of one year with the largest expected revenue."""
    sw = sales_wide.where(F.col("fiscal_year") == year)
    out = (sw.groupBy(F.col("fiscal_year").alias("year"), "country", "company_name")
           .agg(_sum2("expected_revenue").alias("expected_revenue_sum"),
                _sum2("ordered_amount").alias("ordered_amount_sum")))
    return top_k(out, [F.col("expected_revenue_sum").desc_nulls_last(), F.col("year"),
                       F.col("country"), F.col("company_name")], k)


TOP_PARTNERS_EXPECTED_SQL = with_sales("""
SELECT fiscal_year AS year, country, company_name,
       CAST(sum(expected_revenue) AS DECIMAL(38,2)) AS expected_revenue_sum,
       CAST(sum(ordered_amount) AS DECIMAL(38,2)) AS ordered_amount_sum
FROM o_sw WHERE fiscal_year = 2011 GROUP BY 1, 2, 3
ORDER BY expected_revenue_sum DESC NULLS LAST, year, country NULLS FIRST, company_name NULLS FIRST
LIMIT 5""")


def top_partners_ordered(sales_wide: DataFrame, year: int = 2011, k: int = 5) -> DataFrame:
    """The k company names of one year with the largest ordered amount."""
    sw = sales_wide.where(F.col("fiscal_year") == year)
    out = (sw.groupBy(F.col("fiscal_year").alias("year"), "company_name")
           .agg(_sum2("ordered_amount").alias("ordered_amount_sum")))
    return top_k(out, [F.col("ordered_amount_sum").desc_nulls_last(), F.col("year"),
                       F.col("company_name")], k)


TOP_PARTNERS_ORDERED_SQL = with_sales("""
SELECT fiscal_year AS year, company_name, CAST(sum(ordered_amount) AS DECIMAL(38,2)) AS ordered_amount_sum
FROM o_sw WHERE fiscal_year = 2011 GROUP BY 1, 2
ORDER BY ordered_amount_sum DESC NULLS LAST, year, company_name NULLS FIRST LIMIT 5""")


def partner_year_totals(sales_wide: DataFrame) -> DataFrame:
    """Expected revenue and ordered amount per year and company name."""
    out = (_dated(sales_wide)
           .groupBy(F.col("fiscal_year").alias("year"), "company_name")
           .agg(_sum2("expected_revenue").alias("expected_revenue_sum"),
                _sum2("ordered_amount").alias("ordered_amount_sum")))
    return out.orderBy(F.col("expected_revenue_sum").desc_nulls_last(),
                       F.col("ordered_amount_sum").desc_nulls_last(), "year", "company_name")


PARTNER_YEAR_TOTALS_SQL = with_sales("""
SELECT fiscal_year AS year, company_name,
       CAST(sum(expected_revenue) AS DECIMAL(38,2)) AS expected_revenue_sum,
       CAST(sum(ordered_amount) AS DECIMAL(38,2)) AS ordered_amount_sum
FROM o_sw WHERE fiscal_year IS NOT NULL GROUP BY 1, 2""")


def partner_year_rank(sales_wide: DataFrame) -> DataFrame:
    """Every company name ranked within its year by expected revenue."""
    totals = _year_totals(sales_wide, ["company_name"], "expected_revenue_sum",
                          F.col("expected_revenue"))
    ranked = rank_within(totals, ["year"], "expected_revenue_sum")
    return ranked.select("year", "company_name", "expected_revenue_sum", "rnk") \
        .orderBy(F.col("year").desc(), "rnk", "company_name")


def _rank_sql(measure_expr: str, name: str, keys: str, n: int | None, where: str = "",
              dense: bool = False, rank_name: str = "rnk") -> str:
    fn = "dense_rank" if dense else "rank"
    cut = f"WHERE {rank_name} <= {n}" if n is not None else ""
    return with_sales(f"""
t AS (SELECT fiscal_year AS year, {keys}, CAST(sum({measure_expr}) AS DECIMAL(38,2)) AS {name}
      FROM o_sw WHERE fiscal_year IS NOT NULL {where} GROUP BY ALL),
r AS (SELECT *, CAST({fn}() OVER (PARTITION BY year ORDER BY {name} DESC) AS INTEGER) AS {rank_name}
      FROM t WHERE {name} IS NOT NULL)
SELECT * FROM r {cut}""")


PARTNER_YEAR_RANK_SQL = _rank_sql("expected_revenue", "expected_revenue_sum", "company_name", None)


def yearly_top_expected(sales_wide: DataFrame, n: int = 5) -> DataFrame:
    """The top n company names of each year by expected revenue, ties included."""
    totals = _year_totals(sales_wide, ["company_name"], "expected_revenue_sum",
                          F.col("expected_revenue"))
    return top_n_within(totals, ["year"], "expected_revenue_sum", n)


YEARLY_TOP_EXPECTED_SQL = _rank_sql("expected_revenue", "expected_revenue_sum", "company_name", 5)


def yearly_top_ordered(sales_wide: DataFrame, n: int = 3) -> DataFrame:
    """The top n company names of each year by ordered amount, ties included."""
    totals = _year_totals(sales_wide, ["company_name"], "ordered_amount_sum",
                          F.col("ordered_amount"))
    return top_n_within(totals, ["year"], "ordered_amount_sum", n)


YEARLY_TOP_ORDERED_SQL = _rank_sql("ordered_amount", "ordered_amount_sum", "company_name", 3)


def yearly_top_cost(sales_wide: DataFrame, n: int = 5) -> DataFrame:
    """The top n company names of each year by purchase cost of what they bought."""
    totals = _year_totals(sales_wide, ["company_name"], "cost_sum", line_cost())
    return top_n_within(totals, ["year"], "cost_sum", n)


YEARLY_TOP_COST_SQL = _rank_sql("quantity * unit_cost", "cost_sum", "company_name", 5)


def yearly_top_unit_margin(sales_wide: DataFrame, n: int = 5) -> DataFrame:
    """The top n company names of each year by per-unit list margin summed per line."""
    totals = _year_totals(sales_wide, ["company_name"], "unit_margin_sum",
                          F.col("list_price") - F.col("unit_cost"))
    return top_n_within(totals, ["year"], "unit_margin_sum", n)


YEARLY_TOP_UNIT_MARGIN_SQL = _rank_sql("list_price - unit_cost", "unit_margin_sum",
                                       "company_name", 5)


def top_partners_profit(sales_wide: DataFrame, year: int = 2011, k: int = 10) -> DataFrame:
    """The k company names of one year with the largest list-price profit."""
    out = (sales_wide.where(F.col("fiscal_year") == year)
           .groupBy("company_name").agg(_sum2(list_profit()).alias("list_profit_sum")))
    return top_k(out, [F.col("list_profit_sum").desc_nulls_last(), F.col("company_name")], k)


TOP_PARTNERS_PROFIT_SQL = with_sales("""
SELECT company_name, CAST(sum(quantity * (list_price - unit_cost)) AS DECIMAL(38,2)) AS list_profit_sum
FROM o_sw WHERE fiscal_year = 2011 GROUP BY 1
ORDER BY list_profit_sum DESC NULLS LAST, company_name NULLS FIRST LIMIT 10""")


# On-order lines by category and division ------------------------------------------

def category_division_cost(on_order: DataFrame, k: int = 10) -> DataFrame:
    """Mean unit cost per (category, division) of on-order lines; the k highest.

    The mean is the exact decimal sum over the count, rounded half up.
    """
    out = on_order.groupBy("category_id", "division_id").agg(
        F.round(F.try_divide(F.sum("unit_cost"), F.count("unit_cost")), 2)
        .cast(T.DecimalType(18, 2)).alias("avg_unit_cost"))
    return top_k(out, [F.col("avg_unit_cost").desc_nulls_last(), F.col("category_id"),
                       F.col("division_id")], k)


CATEGORY_DIVISION_COST_SQL = with_sales("""
t AS (SELECT category_id, division_id,
             CAST(floor(CAST(sum(unit_cost) * 100 AS DOUBLE) / count(unit_cost) + 0.5) / 100 AS DECIMAL(18,2)) AS avg_unit_cost
      FROM o_sw WHERE ordered_amount > 0 GROUP BY 1, 2)
SELECT * FROM t ORDER BY avg_unit_cost DESC NULLS LAST, category_id NULLS FIRST, division_id NULLS FIRST LIMIT 10""")


def division_ordered(on_order: DataFrame) -> DataFrame:
    """Ordered amount of on-order lines per customer division."""
    out = on_order.groupBy("division_id").agg(_sum2("ordered_amount").alias("ordered_amount_sum"))
    return out.orderBy(F.col("ordered_amount_sum").desc_nulls_last(), "division_id")


DIVISION_ORDERED_SQL = with_sales("""
SELECT division_id, CAST(sum(ordered_amount) AS DECIMAL(38,2)) AS ordered_amount_sum
FROM o_sw WHERE ordered_amount > 0 GROUP BY 1""")


def division_country_cost(sales_wide: DataFrame, divisions: DataFrame, year: int = 2012) -> DataFrame:
    """Purchase cost per division, country and year for one year.

    Lines are totalled per (division id, country) first and only then
    joined to the division names, so the join sees aggregated rows.
    """
    totals = (sales_wide.where(F.col("fiscal_year") == year)
              .groupBy("division_id", "country", F.col("fiscal_year").alias("year"))
              .agg(F.sum(line_cost()).alias("cost_sum")))
    names = divisions.select("division_id", "division_name")
    out = totals.join(names, "division_id", "inner").select(
        "division_id", "division_name", "country", "year",
        F.col("cost_sum").cast(SUM2_TYPE).alias("cost_sum"))
    return out.orderBy(F.col("cost_sum").desc_nulls_last(), "division_id", "country")


DIVISION_COUNTRY_COST_SQL = with_sales("""
d AS (SELECT DISTINCT DivisionID AS division_id, DivisionName AS division_name FROM division)
SELECT s.division_id, d.division_name, s.country, s.fiscal_year AS year,
       CAST(sum(s.quantity * s.unit_cost) AS DECIMAL(38,2)) AS cost_sum
FROM o_sw s JOIN d ON s.division_id = d.division_id
WHERE s.fiscal_year = 2012 GROUP BY 1, 2, 3, 4""")


# Customer sales ---------------------------------------------------------------

def _order_sales(line_customer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales per order (keys must include what the result groups by).

    Aggregating to orders first turns a distinct-order count into a plain
    count and keeps the hot customer's rows to one per order.
    """
    return line_customer.groupBy(*keys, "order_id").agg(F.sum(line_sales()).alias("order_sales"))


def avg_sale_per_transaction(line_customer: DataFrame) -> DataFrame:
    """Average sales value per order of each customer, largest first."""
    per_order = _order_sales(line_customer, ["customer_id", "company_name"])
    out = per_order.groupBy("customer_id", "company_name").agg(
        F.sum("order_sales").cast(SUM8_TYPE).alias("sales_sum"),
        F.count(F.lit(1)).alias("orders"))
    out = out.select("customer_id", "company_name", "orders",
                     ratio_half_up("sales_sum", "orders")
                     .cast(SUM2_TYPE).alias("avg_sale"))
    return out.orderBy(F.col("avg_sale").desc_nulls_last(), "customer_id")


AVG_SALE_PER_TRANSACTION_SQL = with_sales("""
t AS (SELECT customer_id, company_name, sum(quantity * sale_price) AS s, count(DISTINCT order_id) AS orders
      FROM o_lc GROUP BY 1, 2)
SELECT customer_id, company_name, orders,
       CAST(CASE WHEN s >= 0 THEN floor(CAST(s * 100 AS DOUBLE) / orders + 0.5) / 100
                 ELSE -floor(CAST(-s * 100 AS DOUBLE) / orders + 0.5) / 100 END AS DECIMAL(38,2)) AS avg_sale
FROM t""")


def sales_per_customer(line_customer: DataFrame) -> DataFrame:
    """Total sales of each customer, rounded to cents after summing."""
    out = line_customer.groupBy("customer_id", "company_name").agg(
        F.round(F.sum(line_sales()), 2).cast(SUM2_TYPE).alias("sales"))
    return out.orderBy("customer_id")


SALES_PER_CUSTOMER_SQL = with_sales("""
SELECT customer_id, company_name, CAST(round(sum(quantity * sale_price), 2) AS DECIMAL(38,2)) AS sales
FROM o_lc GROUP BY 1, 2 ORDER BY customer_id""")


def _customer_year_sales(line_customer: DataFrame, years: Sequence[int]) -> DataFrame:
    return (line_customer.where(F.col("fiscal_year").isin(list(years)))
            .groupBy(F.col("fiscal_year").alias("year"), "customer_id", "company_name")
            .agg(F.sum(line_sales()).cast(SUM8_TYPE).alias("sales_sum")))


def customer_sales_rank(line_customer: DataFrame, years: Sequence[int] = (2010, 2011)) -> DataFrame:
    """Customers ranked within each chosen year by total sales."""
    totals = _customer_year_sales(line_customer, years)
    return rank_within(totals, ["year"], "sales_sum").select(
        "year", "customer_id", "company_name", "sales_sum", "rnk")


CUSTOMER_SALES_RANK_SQL = with_sales("""
t AS (SELECT fiscal_year AS year, customer_id, company_name,
             CAST(sum(quantity * sale_price) AS DECIMAL(38,8)) AS sales_sum
      FROM o_lc WHERE fiscal_year IN (2010, 2011) GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY sales_sum DESC) AS INTEGER) AS rnk
FROM t WHERE sales_sum IS NOT NULL""")


def top_customers_sales(line_customer: DataFrame, year: int = 2010, k: int = 10) -> DataFrame:
    """The k customers with the largest sales in one year."""
    totals = _customer_year_sales(line_customer, [year]).drop("year")
    return top_k(totals, [F.col("sales_sum").desc_nulls_last(), F.col("customer_id")], k)


TOP_CUSTOMERS_SALES_SQL = with_sales("""
SELECT customer_id, company_name, CAST(sum(quantity * sale_price) AS DECIMAL(38,8)) AS sales_sum
FROM o_lc WHERE fiscal_year = 2010 GROUP BY 1, 2
ORDER BY sales_sum DESC NULLS LAST, customer_id LIMIT 10""")


# Lookups and simple slices ---------------------------------------------------------

def customer_division(customers: DataFrame, divisions: DataFrame) -> DataFrame:
    """Each customer with the name of its division; unknown divisions left out."""
    return customers.join(divisions.select("division_id", "division_name"),
                          "division_id", "inner") \
        .select("customer_id", "company_name", "division_id", "division_name")


CUSTOMER_DIVISION_SQL = with_sales("""
d AS (SELECT DISTINCT DivisionID AS division_id, DivisionName AS division_name FROM division)
SELECT c.customer_id, c.company_name, c.division_id, d.division_name
FROM o_cus c JOIN d ON c.division_id = d.division_id""")


def slice_total(line_customer: DataFrame, customer_id: int = 100001,
                start: str = "2010-01-01", end: str = "2010-12-31") -> DataFrame:
    """Sales of one customer within an inclusive date range, and its line count."""
    kept = line_customer.where((F.col("customer_id") == customer_id)
                               & F.col("order_date").between(F.to_date(F.lit(start)),
                                                             F.to_date(F.lit(end))))
    return kept.agg(F.sum(line_sales()).cast(SUM8_TYPE).alias("sales"),
                    F.count(F.lit(1)).alias("lines"))


SLICE_TOTAL_SQL = with_sales("""
SELECT CAST(sum(quantity * sale_price) AS DECIMAL(38,8)) AS sales, count(*) AS lines
FROM o_lc WHERE customer_id = 100001 AND order_date BETWEEN DATE '2010-01-01' AND DATE '2010-12-31'""")


def product_name_avg_margin(line_product: DataFrame, name: str = "Linen Shirt Navy") -> DataFrame:
    """Mean unit margin over the sold lines of products with one exact name."""
    kept = line_product.where(F.col("product_name") == name)
    return kept.agg(_mean_double("margin_value").alias("avg_margin"),
                    F.count(F.lit(1)).alias("lines"))


PRODUCT_NAME_AVG_MARGIN_SQL = with_sales("""
SELECT CAST(sum(margin_value) AS DOUBLE) / count(margin_value) AS avg_margin, count(*) AS lines
FROM o_lp WHERE product_name = 'Linen Shirt Navy'""")


def _lines_per_product(lines: DataFrame) -> DataFrame:
    """Number of lines of each product (partial counts before the shuffle)."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))


def expected_revenue_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Expected revenue summed over each product's sold lines.

    Lines are counted per product before the join; the sum over n lines of
    one product's value is n times that value.
    """
    counted = _lines_per_product(lines)
    return counted.join(products.select("product_id", "expected_revenue"), "product_id") \
        .select("product_id", "lines",
                (F.col("lines") * F.col("expected_revenue")).cast(SUM2_TYPE)
                .alias("expected_revenue_sum"))


EXPECTED_REVENUE_BY_PRODUCT_SQL = with_sales("""
SELECT l.product_id, count(*) AS lines, CAST(sum(p.expected_revenue) AS DECIMAL(38,2)) AS expected_revenue_sum
FROM o_lin l JOIN o_prd p ON l.product_id = p.product_id GROUP BY 1""")


def ordered_amount_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered amount summed over sold lines per product category."""
    counted = _lines_per_product(lines)
    joined = counted.join(products.select("product_id", "category_id", "ordered_amount"),
                          "product_id")
    return joined.groupBy("category_id").agg(
        _sum2(F.col("lines") * F.col("ordered_amount")).alias("ordered_amount_sum"))


ORDERED_AMOUNT_BY_CATEGORY_SQL = with_sales("""
SELECT p.category_id, CAST(sum(p.ordered_amount) AS DECIMAL(38,2)) AS ordered_amount_sum
FROM o_lin l JOIN o_prd p ON l.product_id = p.product_id GROUP BY 1""")


def order_lookup(sales_wide: DataFrame, order_id: int = 10001) -> DataFrame:
    """All sales lines of one order with customer and product details."""
    return sales_wide.where(F.col("order_id") == order_id).select(
        "order_id", "line_no", "order_date", "customer_id", "company_name",
        "product_id", "product_name", "quantity", "sale_price")


ORDER_LOOKUP_SQL = with_sales("""
SELECT order_id, line_no, order_date, customer_id, company_name, product_id, product_name,
       quantity, sale_price FROM o_sw WHERE order_id = 10001""")

DEFAULT_PRODUCTS = tuple(range(10045, 10051))


def lines_of_products(lines: DataFrame, products: Sequence[int] = DEFAULT_PRODUCTS) -> DataFrame:
    """Order lines of the listed products."""
    return lines.where(F.col("product_id").isin(list(products))).select(
        "order_id", "line_no", "product_id", "quantity", "sale_price")


LINES_OF_PRODUCTS_SQL = with_sales("""
SELECT order_id, line_no, product_id, quantity, sale_price FROM o_lin
WHERE product_id BETWEEN 10045 AND 10050""")


# Rankings of products and categories --------------------------------------------

def yearly_product_dense_rank(sales_wide: DataFrame) -> DataFrame:
    """Products ranked without gaps within each year by expected revenue."""
    totals = _year_totals(sales_wide, ["product_id"], "expected_revenue_sum",
                          F.col("expected_revenue"))
    return rank_within(totals, ["year"], "expected_revenue_sum", rank_name="drnk",
                       dense=True).select("year", "product_id", "expected_revenue_sum", "drnk")


YEARLY_PRODUCT_DENSE_RANK_SQL = _rank_sql("expected_revenue", "expected_revenue_sum",
                                          "product_id", None, dense=True, rank_name="drnk")

ITEM_COLUMNS = {"category": "category_id", "product": "product_id"}
ITEM_MEASURES = {"quantity": lambda: F.col("quantity"), "sales": line_sales,
                 "ordered_amount": lambda: F.col("ordered_amount")}


def yearly_item_rank(sales_wide: DataFrame, item: str = "category",
                     measure: str = "quantity") -> DataFrame:
    """Categories or products ranked within each year by quantity, sales or ordered amount."""
    key = ITEM_COLUMNS[item]
    totals = (_dated(sales_wide)
              .groupBy(F.col("fiscal_year").alias("year"), F.col(key).alias("item_id"))
              .agg(F.sum(ITEM_MEASURES[measure]()).cast(SUM8_TYPE).alias("total")))
    return rank_within(totals, ["year"], "total").select("year", "item_id", "total", "rnk")


YEARLY_ITEM_RANK_SQL = with_sales("""
t AS (SELECT fiscal_year AS year, category_id AS item_id, CAST(sum(quantity) AS DECIMAL(38,8)) AS total
      FROM o_sw WHERE fiscal_year IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rnk
FROM t WHERE total IS NOT NULL""")


# Approximate distinct counts ----------------------------------------------------------

#: log2 of the HLL sketch's register count: relative error about 1.04 / 2^(k/2),
#: 0.8% at 14.  Small sets are kept as exact lists of 26-bit hashes.
HLL_LG_K = 14
#: Products estimated to be in fewer orders than this are counted exactly.
COUNTED_ORDERS = 128


def approx_distinct(col: str) -> F.Column:
    """Distinct count estimated with a mergeable HLL sketch (DataSketches).

    Sketches are built per task and merged, so the memory per group is
    bounded whatever the group's size; for small groups the sketch still
    holds the hashes themselves and the count is exact up to collisions.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_customers_by_year(line_customer: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order year and country."""
    return (_dated(line_customer)
            .groupBy(F.col("fiscal_year").alias("year"), "country")
            .agg(approx_distinct("customer_id").alias("customers")))


def approx_distinct_orders_by_product(line_product: DataFrame) -> DataFrame:
    """Estimated distinct orders containing each product; products in few orders are counted.

    A sketch of a small set is only off when two hashes collide, so its estimate tells surely
    enough which products are worth an exact count.
    """
    estimated = line_product.groupBy("product_id").agg(approx_distinct("order_id").alias("orders"))
    few = estimated.where(F.col("orders") < COUNTED_ORDERS).select("product_id")
    counted = (line_product.select("product_id", "order_id").join(few, "product_id", "left_semi")
               .groupBy("product_id").agg(F.count_distinct("order_id").alias("counted")))
    return estimated.join(counted, "product_id", "left").select(
        "product_id", F.coalesce("counted", "orders").alias("orders"))
