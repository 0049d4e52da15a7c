"""Running values over a whole table, without a task that holds the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.session import checkpoint_root


def highest_before(df: DataFrame, order_col: str, value: str, name: str) -> DataFrame:
    """Add the highest ``value`` of all rows with a smaller ``order_col``; NULL for the first.

    The rows are sorted into ranges over all tasks.  Each range takes over the highest value of the
    ranges before it, from a table with one row per range, and goes on from there by itself.  Equal
    places in the order share a range and see the same rows.
    """
    checkpoint_root(df.sparkSession)
    # a row keeps the number of its range in the checkpoint
    ranged = df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    taken = ranged.groupBy("_range").agg(F.max(value).alias("_top")).select("_range", F.max("_top").over(earlier).alias("_taken"))
    inside = Window.partitionBy("_range").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    return ranged.join(taken, "_range").withColumn(name, F.greatest("_taken", F.max(value).over(inside))).drop("_range", "_taken")
