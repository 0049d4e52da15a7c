"""Sales figures for every combination of year, division, country and category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.money import ratio_half_up
from kontor.plans.kpis import line_cost, line_sales
from kontor.plans.marts import SalesTables, with_sales
from kontor.schemas import SUM8_TYPE

DIMENSIONS = ("year", "division", "country", "category")
#: Leaves room to subtract two sums without losing decimals.
_EXACT = T.DecimalType(37, 8)


def sales_kpi_cube(tables: SalesTables) -> DataFrame:
    """Sales, cost, margin, orders and customers of each group of the 16 subsets of ``DIMENSIONS``.

    Lines are summed once, per order and category, and an order has one customer, year, division
    and country.  So each count of different orders or customers is a count of rows of a table that
    is already summed: of orders, or of customers with the year and category if these are grouped.
    Division and country follow from the customer, so their subsets share those rows.
    """
    products = tables.products.select("product_id", "category_id", "unit_cost").join(
        tables.categories.select("category_id", F.col("category_name").alias("category")), "category_id", "left")
    orders = tables.orders.join(tables.divisions.select("division_id", F.col("division_name").alias("division")), "division_id", "left")
    sums = lambda: (F.sum("sales").alias("sales"), F.sum("cost").alias("cost"))
    bought = (tables.lines.join(products, "product_id").groupBy("order_id", "category")
              .agg(F.sum(line_sales()).alias("sales"), F.sum(line_cost()).alias("cost")))
    placed = bought.join(orders.select("order_id", "customer_id", F.col("fiscal_year").alias("year"), "division", "country"), "order_id")

    who = ["customer_id", "division", "country"]
    whole = placed.groupBy("order_id", *who, "year").agg(*sums())
    yearly = whole.groupBy(*who, "year").agg(*sums(), F.count(F.lit(1)).alias("orders"))
    yearly_category = placed.groupBy(*who, "year", "category").agg(*sums(), F.count(F.lit(1)).alias("orders"))
    again = lambda df, *more: df.groupBy(*who, *more).agg(*sums(), F.sum("orders").alias("orders"))
    parts = [(yearly_category, ["year", "category"]), (yearly, ["year"]), (again(yearly_category, "category"), ["category"]), (again(yearly), [])]
    return reduce(DataFrame.unionByName, [_subsets(df, fixed) for df, fixed in parts])


def _subsets(customers: DataFrame, fixed: list[str]) -> DataFrame:
    """Group one row per customer and ``fixed`` dimensions by these and each subset of division and country."""
    sets = [[*fixed, *more] for more in ([], ["division"], ["country"], ["division", "country"])]
    free = [c for c in ("division", "country")]
    totals = customers.groupingSets([[F.col(c) for c in s] for s in sets], *(F.col(c) for c in [*fixed, *free])).agg(
        F.sum("sales").cast(_EXACT).alias("sales"), F.sum("cost").cast(_EXACT).alias("cost"), F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"),
        *(F.grouping(c).alias(f"no_{c}") for c in free))
    listed = {c: F.lit(c) for c in fixed} | {c: F.when(F.col(f"no_{c}") == 0, F.lit(c)) for c in free}
    dims = {"year": "int", "division": "string", "country": "string", "category": "string"}
    margin = F.col("sales") - F.col("cost")
    return totals.select(
        F.concat_ws(",", *(listed[c] for c in DIMENSIONS if c in listed), F.lit(None).cast("string")).alias("grouped_by"),
        *((F.col(c) if c in listed else F.lit(None)).cast(kind).alias(c) for c, kind in dims.items()),
        F.col("sales").cast(SUM8_TYPE).alias("sales"), F.col("cost").cast(SUM8_TYPE).alias("cost"), margin.cast(SUM8_TYPE).alias("margin"),
        F.try_divide(margin.cast("double"), F.col("sales").cast("double")).alias("margin_share"), "orders", "customers",
        ratio_half_up("sales", "orders").alias("sales_per_order"), ratio_half_up("sales", "customers").alias("sales_per_customer"))


#: Cents of a quotient, rounded half up on whole numbers.
_PER_SQL = ("CAST(CAST(sign(sales) * ((2 * CAST(abs(sales) * 100000000 AS HUGEINT) + 1000000 * {n}) // (2000000 * {n})) AS HUGEINT) AS DECIMAL(38,2)) / 100 "
            "AS sales_per_{name}")

SALES_KPI_CUBE_SQL = with_sales(f"""
x AS (SELECT s.fiscal_year AS year, d.DivisionName AS division, s.country, c.CategoryName AS category,
             s.order_id, s.customer_id, s.quantity * s.sale_price AS sales, s.quantity * s.unit_cost AS cost
      FROM o_sw s LEFT JOIN division d ON s.division_id = d.DivisionID LEFT JOIN category c ON s.category_id = c.CategoryID),
g AS (SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(division) = 0 THEN 'division' END,
                       CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
             year, division, country, category, CAST(sum(sales) AS DECIMAL(38,8)) AS sales, CAST(sum(cost) AS DECIMAL(38,8)) AS cost,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM x GROUP BY CUBE (year, division, country, category))
SELECT grouped_by, year, division, country, category, sales, cost, CAST(sales - cost AS DECIMAL(38,8)) AS margin,
       CAST(sales - cost AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS margin_share, orders, customers,
       {_PER_SQL.format(n="orders", name="order")}, {_PER_SQL.format(n="customers", name="customer")}
FROM g""")
