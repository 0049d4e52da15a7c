"""Orders that arrive later than others of their time: who sends them, and bringing the monthly mart up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators.running import highest_before
from kontor.plans.layers import Layers, lines_by_month
from kontor.plans.marts import DAY_FIRST_SQL, SalesTables
from kontor.session import shared_dir

MONTH = ["fiscal_year", "fiscal_month"]


def late_order_report(headers: DataFrame) -> DataFrame:
    """Orders older than one that arrived before them; orders arrive by ascending id.

    ``latest_seen`` is the latest order date among all smaller ids, ``days_late`` its distance to the
    order's own date, and ``customer_late_orders`` the number of late orders of the same customer.
    """
    dated = headers.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    seen = highest_before(dated, "order_id", "order_date", "latest_seen")
    late = seen.where(F.col("latest_seen") > F.col("order_date"))
    counts = late.groupBy(F.col("customer_id").alias("late_customer")).agg(F.count(F.lit(1)).alias("customer_late_orders"))
    return late.join(counts, F.col("customer_id").eqNullSafe(F.col("late_customer"))).select(
        "order_id", "customer_id", "order_date", "latest_seen", F.datediff("latest_seen", "order_date").alias("days_late"), "customer_late_orders")


LATE_ORDER_REPORT_SQL = f"""
WITH h AS (SELECT DISTINCT OrderID AS order_id, CustomerID AS customer_id, {DAY_FIRST_SQL.format(c='OrderDate')} AS order_date FROM order_headers),
s AS (SELECT *, max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen FROM h WHERE order_date IS NOT NULL)
SELECT order_id, customer_id, order_date, latest_seen, CAST(latest_seen - order_date AS INTEGER) AS days_late,
       count(*) OVER (PARTITION BY customer_id) AS customer_late_orders
FROM s WHERE latest_seen > order_date"""


def merge_new_orders(arrived: SalesTables, layers: Layers) -> DataFrame:
    """Add the lines of newly arrived orders to the stored lines by month.

    An order's header and lines arrive together, and a late order joins the month of its own date.
    Lines that are stored already are left out, so merging the same orders again changes nothing,
    also after a merge that stopped midway.  New lines become new files of their months: nothing
    stored is rewritten, so a stop can't lose any of it, and other months keep their files.

    Returns the lines of each month before and after, and whether it got new ones.
    """
    stored, spark = layers.table("presentation", "lines_by_month"), arrived.spark
    coming = lines_by_month(arrived)
    # at most one number per month of the calendar; only their partitions are read
    month = F.coalesce(F.col("fiscal_year") * 12 + F.col("fiscal_month"), F.lit(0))
    months = [r[0] for r in coming.select(month).distinct().collect()]
    touched = stored.where(month.isin(months)).select("order_id", "line_no")
    folder = shared_dir(spark, "arrived-lines")
    coming.join(touched, ["order_id", "line_no"], "left_anti").write.parquet(folder)
    new = spark.read.schema(coming.schema).parquet(folder)
    layers.append(new, "presentation", "lines_by_month", partition_by=MONTH)

    after = layers.table("presentation", "lines_by_month").groupBy(*MONTH).agg(F.count(F.lit(1)).alias("lines_after"))
    gained = new.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("gained"))
    counts = after.join(gained, _same_month(after, gained), "left").select(*(after[c] for c in MONTH), "lines_after", F.coalesce("gained", F.lit(0)).alias("gained"))
    return counts.select(*MONTH, (F.col("lines_after") - F.col("gained")).alias("lines_before"), "lines_after", (F.col("gained") > 0).alias("rewritten"))


def _same_month(a: DataFrame, b: DataFrame):
    """Lines without a date have a month of their own, which is NULL."""
    return a["fiscal_year"].eqNullSafe(b["fiscal_year"]) & a["fiscal_month"].eqNullSafe(b["fiscal_month"])
