"""Customer records of one company under one id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.operators.components import connected_components


def _letters(text: str) -> Column:
    """Text without white space and case; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"(?U)\s+", "")), F.lit(""))


def unify_customers(customers: DataFrame) -> DataFrame:
    """The company of each customer: records that agree in name and country, or in phone, also over others.

    ``customers`` are raw rows.  Each name and each phone links its customers to the smallest id among
    them, so a phone that very many share gives no more links than it has customers.
    """
    named = F.struct(_letters("CompanyName").alias("name"), _letters("Country").alias("country"))
    phone = F.nullif(F.regexp_replace("Phone", "[^0-9]", ""), F.lit(""))
    rows = customers.select(F.col("CustomerID").alias("customer_id"), named.alias("named"), phone.alias("phone")).distinct()
    keys = F.array(F.when(F.col("named.name").isNotNull() & F.col("named.country").isNotNull(), F.to_json("named")), F.col("phone"))
    held = rows.select("customer_id", F.explode(F.array_compact(keys)).alias("key"))
    # the constant keeps the join's key unlike the grouping's, so that a hot phone can be split
    first = held.groupBy("key").agg(F.min("customer_id").alias("first")).withColumn("known", F.lit(True))
    links = held.withColumn("known", F.lit(True)).join(first, ["key", "known"]).where("customer_id <> first")

    found = connected_components(links.select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    everyone = rows.select("customer_id").distinct()
    placed = everyone.join(found, F.col("customer_id") == F.col("node"), "left").select("customer_id", F.coalesce("component", "customer_id").alias("company_id"))
    sizes = found.groupBy(F.col("component").alias("company")).agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, F.col("company_id") == F.col("company"), "left").select("customer_id", "company_id", F.coalesce("size", F.lit(1)).alias("company_size"))
