"""Data checks on the raw extracts and the marts.

Repeated rows, conflicting keys, unparseable dates, lines that cannot
reach the sales mart, shipments dated before their order, key
reconciliation between the two fact extracts, mart row counts and numeric
profiles.  Each check is one or two aggregations over the data, with no
collection to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.dates import day_first_date
from kontor.functions.money import fits_narrow, to_narrow
from kontor.plans.marts import SalesTables, with_sales
from kontor.schemas import RAW_TABLES


def duplicate_counts(raw: DataFrame, table_name: str, key: tuple[str, ...] | None) -> DataFrame:
    """Rows, distinct rows, repeats and keys carrying two or more distinct rows.

    Distinct rows are counted with their copies in one aggregation; with a
    key they are then counted per key, which gives both the distinct total
    and the conflicting keys in a single chain.
    """
    variants = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if key:
        per_key = variants.groupBy(*key).agg(F.count(F.lit(1)).alias("_v"),
                                             F.sum("_copies").alias("_rows"))
        totals = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType()).alias("rows"),
            F.coalesce(F.sum("_v"), F.lit(0)).cast(T.LongType()).alias("distinct_rows"),
            F.count(F.when(F.col("_v") >= 2, 1)).cast(T.LongType()).alias("conflicting_keys"))
    else:
        totals = variants.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast(T.LongType()).alias("rows"),
            F.count(F.lit(1)).cast(T.LongType()).alias("distinct_rows"),
            F.lit(None).cast(T.LongType()).alias("conflicting_keys"))
    return totals.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                         (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
                         "conflicting_keys")


def duplicate_raw_rows(tables: SalesTables) -> DataFrame:
    """Repeat and key-conflict counts of all eight raw extracts."""
    parts = [duplicate_counts(tables.raw(name), name, spec.key)
             for name, spec in RAW_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def _dup_sql(name: str, key: str | None) -> str:
    conflict = (f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) "
                f"GROUP BY {key} HAVING count(*) >= 2))") if key else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated, "
            f"{conflict} AS conflicting_keys")


DUPLICATE_RAW_ROWS_SQL = " UNION ALL ".join(
    _dup_sql(n, ", ".join(s.key) if s.key else None) for n, s in RAW_TABLES.items())


def unparsed_dates(tables: SalesTables) -> DataFrame:
    """Distinct raw order and shipment rows whose date text is not a valid date."""
    hdr = tables.raw("order_headers").distinct()
    shp = tables.raw("shipping").distinct()
    bad_h = hdr.where(day_first_date("OrderDate").isNull()).select(
        F.lit("order_headers").alias("table_name"), F.col("OrderID").alias("order_id"),
        F.lit(None).cast(T.IntegerType()).alias("line_no"), F.col("OrderDate").alias("raw_text"))
    bad_s = shp.where(day_first_date("ShipmentDate").isNull()).select(
        F.lit("shipping").alias("table_name"), F.col("OrderID").alias("order_id"),
        F.col("LineNO").alias("line_no"), F.col("ShipmentDate").alias("raw_text"))
    return bad_h.unionByName(bad_s)


UNPARSED_DATES_SQL = with_sales("""
h AS (SELECT DISTINCT * FROM order_headers), s AS (SELECT DISTINCT * FROM shipping)
SELECT 'order_headers' AS table_name, OrderID AS order_id, CAST(NULL AS INTEGER) AS line_no, OrderDate AS raw_text
FROM h WHERE (CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%d/%m/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT 'shipping', OrderID, LineNO, ShipmentDate
FROM s WHERE (CASE WHEN regexp_full_match(ShipmentDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(ShipmentDate, '%d/%m/%Y') AS DATE) END) IS NULL""")


def orphan_order_lines(tables: SalesTables) -> DataFrame:
    """Lines that cannot reach the sales mart, with the first missing link.

    Customers are looked up per order, before the orders meet their lines.
    """
    lines = tables.lines.select("order_id", "line_no", "product_id")
    orders = tables.headers.select("order_id", F.col("customer_id").alias("_cust"),
                                   F.lit(True).alias("_has_order"))
    cust = tables.customers.select(
        F.col("customer_id").alias("_cust"), F.lit(True).alias("_has_customer"))
    prod = tables.products.select(
        "product_id", F.lit(True).alias("_has_product"))
    joined = (lines.join(orders.join(cust, "_cust", "left"), "order_id", "left")
              .join(prod, "product_id", "left"))
    reason = (F.when(F.col("_has_order").isNull(), "no_order")
              .when(F.col("_has_customer").isNull(), "no_customer")
              .when(F.col("_has_product").isNull(), "no_product"))
    return joined.select("order_id", "line_no", "product_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


ORPHAN_ORDER_LINES_SQL = with_sales("""
SELECT l.order_id, l.line_no, l.product_id,
       CASE WHEN h.order_id IS NULL THEN 'no_order'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN p.product_id IS NULL THEN 'no_product' END AS reason
FROM o_lin l LEFT JOIN o_hdr h ON l.order_id = h.order_id
     LEFT JOIN o_cus c ON h.customer_id = c.customer_id
     LEFT JOIN o_prd p ON l.product_id = p.product_id
WHERE h.order_id IS NULL OR c.customer_id IS NULL OR p.product_id IS NULL""")


def ship_before_order(shipments: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct (order, line, shipping date) shipped before the order date."""
    s = shipments.where(F.col("shipping_date").isNotNull()) \
        .select("order_id", "line_no", "shipping_date").distinct()
    h = headers.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return (s.join(h, "order_id", "inner")
            .where(F.col("shipping_date") < F.col("order_date"))
            .select("order_id", "line_no", "order_date", "shipping_date",
                    F.datediff("order_date", "shipping_date").alias("days_early")))


SHIP_BEFORE_ORDER_SQL = with_sales("""
s AS (SELECT DISTINCT OrderID AS order_id, LineNO AS line_no,
             CASE WHEN regexp_full_match(ShipmentDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(ShipmentDate, '%d/%m/%Y') AS DATE) END AS shipping_date
      FROM shipping)
SELECT s.order_id, s.line_no, h.order_date, s.shipping_date,
       CAST(h.order_date - s.shipping_date AS INTEGER) AS days_early
FROM s JOIN o_hdr h ON s.order_id = h.order_id
WHERE s.shipping_date IS NOT NULL AND h.order_date IS NOT NULL AND s.shipping_date < h.order_date""")


def reconcile_order_keys(headers_raw: DataFrame, lines_raw: DataFrame) -> DataFrame:
    """Distinct order ids in each fact extract and in both, in one aggregation."""
    ids = (headers_raw.select(F.col("OrderID").alias("id"), F.lit(1).alias("h"), F.lit(0).alias("l"))
           .unionByName(lines_raw.select(F.col("OrderID").alias("id"), F.lit(0).alias("h"),
                                         F.lit(1).alias("l")))
           .where(F.col("id").isNotNull())
           .groupBy("id").agg(F.max("h").alias("h"), F.max("l").alias("l")))
    counts = ids.agg(F.count(F.when(F.col("h") == 1, 1)).alias("header_orders"),
                     F.count(F.when(F.col("l") == 1, 1)).alias("line_orders"),
                     F.count(F.when((F.col("h") == 1) & (F.col("l") == 1), 1)).alias("both_orders"))
    return counts.select("header_orders", "line_orders", "both_orders",
                         (F.col("header_orders") - F.col("both_orders")).alias("headers_without_lines"),
                         (F.col("line_orders") - F.col("both_orders")).alias("lines_without_header"))


RECONCILE_ORDER_KEYS_SQL = """
WITH h AS (SELECT DISTINCT OrderID FROM order_headers), l AS (SELECT DISTINCT OrderID FROM order_lines),
b AS (SELECT count(*) AS n FROM h JOIN l USING (OrderID))
SELECT (SELECT count(*) FROM h) AS header_orders, (SELECT count(*) FROM l) AS line_orders,
       b.n AS both_orders, (SELECT count(*) FROM h) - b.n AS headers_without_lines,
       (SELECT count(*) FROM l) - b.n AS lines_without_header FROM b"""


def mart_row_counts(tables: SalesTables) -> DataFrame:
    """Row counts of the distinct lines and of each mart, from one pass over the lines."""
    lines = tables.lines.select("order_id", "product_id")
    orders = tables.headers.select("order_id", F.col("customer_id").alias("_cust"))
    cust = tables.customers.select(
        F.col("customer_id").alias("_cust"), F.lit(True).alias("_c"))
    prod = tables.products.select(
        "product_id", F.lit(True).alias("_p"), (F.col("ordered_amount") > 0).alias("_oo"))
    flags = (lines.join(orders.join(cust, "_cust", "left"), "order_id", "left")
             .join(prod, "product_id", "left"))
    c, p = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    counts = flags.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(p, 1)).alias("line_product"),
        F.count(F.when(c, 1)).alias("line_customer"),
        F.count(F.when(c & p, 1)).alias("sales_wide"),
        F.count(F.when(c & p & F.coalesce(F.col("_oo"), F.lit(False)), 1)).alias("on_order"))
    names = ["lines", "line_product", "line_customer", "sales_wide", "on_order"]
    stacked = ", ".join(f"'{n}', {n}" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stacked}) AS (name, rows)")


MART_ROW_COUNTS_SQL = with_sales("""
SELECT 'lines' AS name, count(*) AS rows FROM o_lin
UNION ALL SELECT 'line_product', count(*) FROM o_lp
UNION ALL SELECT 'line_customer', count(*) FROM o_lc
UNION ALL SELECT 'sales_wide', count(*) FROM o_sw
UNION ALL SELECT 'on_order', count(*) FROM o_sw WHERE ordered_amount > 0""")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def profile_columns(raw: DataFrame, table_name: str) -> DataFrame | None:
    """Count, mean, sample standard deviation, min and max of each numeric column.

    All columns are profiled in one aggregation, then unpivoted.
    """
    cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, _NUMERIC)]
    if not cols:
        return None
    aggs = []
    for c in cols:
        x = F.col(c).cast(T.DoubleType())
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = raw.agg(*aggs)
    rows = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {rows}) AS (column_name, non_null, mean, stddev, min_value, max_value)")


def profile_raw_tables(tables: SalesTables) -> DataFrame:
    """Numeric profiles of every raw extract."""
    parts = [profile_columns(tables.raw(n), n) for n in RAW_TABLES]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def _profile_sql() -> str:
    parts = []
    for name, spec in RAW_TABLES.items():
        for f in spec.schema.fields:
            if isinstance(f.dataType, _NUMERIC):
                c = f.name
                parts.append(
                    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
                    f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
                    f"min(CAST({c} AS DOUBLE)) AS min_value, max(CAST({c} AS DOUBLE)) AS max_value FROM {name}")
    return " UNION ALL ".join(parts)


PROFILE_RAW_TABLES_SQL = _profile_sql()


def column_fill(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows, non-NULL values and different non-NULL values of each column.

    All columns are counted together: each value of a row becomes a row of its own, and equal
    ones are summed before they are dealt out.
    """
    # adding zero makes the two zeros of a floating-point column one value
    text = lambda f: (F.col(f.name) + 0.0 if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f.name)).cast("string")
    values = raw.select(F.explode(F.array(*(F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in raw.schema))).alias("cell"))
    counts = values.groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"), F.count("value").alias("distinct_values"))
    # an empty table has columns too
    columns = raw.sparkSession.createDataFrame([(table_name, c) for c in raw.columns], "table_name string, column_name string")
    return columns.join(found, "column_name", "left").select("table_name", "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "filled", "distinct_values")))


def raw_column_fill(tables: SalesTables) -> DataFrame:
    """:func:`column_fill` of every raw extract."""
    return reduce(DataFrame.unionByName, [column_fill(tables.raw(n), n) for n in RAW_TABLES])


RAW_COLUMN_FILL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, count({f.name}) AS filled, count(DISTINCT {f.name}) AS distinct_values FROM {name}"
    for name, spec in RAW_TABLES.items() for f in spec.schema)


def narrow_product_measures(products: DataFrame) -> DataFrame:
    """Product money measures in the source's DECIMAL(6,2); NULL where they do not fit.

    ``overflowed`` counts the measures of the row lost to size.
    """
    measures = ["margin_value", "buying_cost", "expected_revenue", "ordered_amount"]
    lost = sum((F.when(F.col(m).isNotNull() & ~fits_narrow(m), 1).otherwise(0)
                for m in measures), F.lit(0))
    return products.select("product_id", *[to_narrow(m).alias(m) for m in measures],
                           lost.cast(T.IntegerType()).alias("overflowed"))


NARROW_PRODUCT_MEASURES_SQL = with_sales("""
SELECT product_id,
  CASE WHEN abs(margin_value) < 10000 THEN CAST(margin_value AS DECIMAL(6,2)) END AS margin_value,
  CASE WHEN abs(buying_cost) < 10000 THEN CAST(buying_cost AS DECIMAL(6,2)) END AS buying_cost,
  CASE WHEN abs(expected_revenue) < 10000 THEN CAST(expected_revenue AS DECIMAL(6,2)) END AS expected_revenue,
  CASE WHEN abs(ordered_amount) < 10000 THEN CAST(ordered_amount AS DECIMAL(6,2)) END AS ordered_amount,
  CAST((CASE WHEN abs(margin_value) >= 10000 THEN 1 ELSE 0 END) + (CASE WHEN abs(buying_cost) >= 10000 THEN 1 ELSE 0 END)
     + (CASE WHEN abs(expected_revenue) >= 10000 THEN 1 ELSE 0 END) + (CASE WHEN abs(ordered_amount) >= 10000 THEN 1 ELSE 0 END) AS INTEGER) AS overflowed
FROM o_prd""")
