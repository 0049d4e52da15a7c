"""Every past state of each customer, so that old sales keep the division and country of their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.plans.layers import Layers

STATE = ["company_name", "contact_name", "city", "country", "division_id"]
_TABLE = ("processed", "customer_history")
_SCHEMA = ("customer_id bigint, company_name string, contact_name string, city string, country string, "
           "division_id bigint, valid_from date, valid_to date")


def start_customer_history(layers: Layers) -> DataFrame:
    """Store a history without customers, in place of any earlier one."""
    return layers.save(layers.spark.createDataFrame([], _SCHEMA), *_TABLE)


def track_customers(customers: DataFrame, day: dt.date, layers: Layers) -> DataFrame:
    """Bring the stored history up to date with the full extract of ``day``; returns it.

    A row holds from ``valid_from`` until the day before ``valid_to``, or until now if that is NULL.
    A customer whose state changed or who is missing has the old row closed; a changed, new or
    returning one gets a new row.  The latest day can be applied again, also with a corrected
    extract: what it did before is taken back first.  An earlier day is refused.
    """
    history, on = layers.table(*_TABLE), F.lit(day)
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and latest > day:
        raise ValueError(f"the history already holds changes of {latest}, after {day}")
    known = history.where(F.col("valid_from") < on).withColumn("valid_to", F.when(F.col("valid_to") < on, F.col("valid_to")))

    row = lambda side, start, end: F.struct(
        F.col(f"{side}.customer_id"), *(F.col(f"{side}.{c}") for c in STATE), start.cast("date").alias("valid_from"), end.cast("date").alias("valid_to"))
    old, new = F.col("old.customer_id").isNotNull(), F.col("new.customer_id").isNotNull()
    same = old & new
    for c in STATE:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    met = known.where("valid_to is null").alias("old").join(customers.select("customer_id", *STATE).distinct().alias("new"), F.col("old.customer_id") == F.col("new.customer_id"), "full")
    rows = F.array(F.when(old, row("old", F.col("old.valid_from"), F.when(~same, on))), F.when(new & ~same, row("new", on, F.lit(None))))
    now = met.select(F.explode(F.array_compact(rows)).alias("row")).select("row.*")
    return layers.save(known.where("valid_to is not null").unionByName(now), *_TABLE)


def customers_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The customers as they were on ``day``."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(held).select("customer_id", *STATE)
