"""Connected components of a graph given by its edges, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id of every node on an edge (``a``, ``b``: longs, not null).

    Returns node and component.  In each round every node points its larger neighbours, then its
    smaller ones, to the smallest id it knows of, until the edges are stars.  Rounds grow with
    the logarithm of the longest path.  Each round's edges are stored in the shared folder.
    """
    folder, turn, before = shared_dir(edges.sparkSession, "components"), 0, None
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), f"{folder}/given")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _stored(_pointed(both), f"{folder}/{turn}-larger")
        edges = _stored(_pointed(edges), f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())
        turn, before = turn + 1, now


def _stored(edges: DataFrame, folder: str) -> DataFrame:
    """The different edges, from the larger to the smaller node, computed once."""
    edges.where("a > b").distinct().write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def _pointed(edges: DataFrame) -> DataFrame:
    """For each node ``a``: its neighbours ``b`` and itself, pointed to the smallest of them all.

    With edges both ways only the larger neighbours are pointed; a node keeps its own pointer.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("lowest")).select("a", F.least("a", "lowest").alias("low"), F.lit(True).alias("known"))
    # the constant keeps the join's key unlike the grouping's, so that a hot node can be split
    joined = edges.withColumn("known", F.lit(True)).join(low, ["a", "known"])
    return joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("p")).select("p.*")
