"""Ranks, top-n per group and top-k, planned for large inputs.

``top_n_within`` filters on a window rank; Spark turns that into a
per-partition group limit before and after the shuffle, so each group
sends at most about n rows per map task across the network.

``rank_within`` ranks every row.  A plain window partitioned by year would
put a whole year's groups in one task, so instead the values are sorted into
ranges over all tasks: a row's rank is the number of rows in higher ranges of
its year (from a small table) plus its rank inside its own range.  Ranges
grow in number with the data.  Ties are collapsed to one row per distinct
value first, so a value shared by many rows never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.session import checkpoint_root


def _desc(col: str) -> Column:
    return F.col(col).desc()


def top_n_within(df: DataFrame, partition: Sequence[str], order_col: str, n: int,
                 rank_name: str = "rnk", dense: bool = False) -> DataFrame:
    """Rows whose descending rank within ``partition`` is at most ``n``.

    Ties at rank n are all kept, so a partition can give more than n rows.
    Rows with a NULL order value are left out.
    """
    w = Window.partitionBy(*partition).orderBy(_desc(order_col))
    rank_fn = F.dense_rank() if dense else F.rank()
    return (df.where(F.col(order_col).isNotNull())
            .withColumn(rank_name, rank_fn.over(w))
            .where(F.col(rank_name) <= n)
            .withColumn(rank_name, F.col(rank_name).cast(T.IntegerType())))


def rank_within(df: DataFrame, partition: Sequence[str], order_col: str,
                rank_name: str = "rnk", dense: bool = False) -> DataFrame:
    """Descending rank of ``order_col`` within ``partition`` for every row.

    ``rank`` leaves gaps after ties (1 + rows with a larger value);
    ``dense`` does not (1 + distinct larger values).  Rows with a NULL
    order value are left out.
    """
    part = list(partition) or ["_all"]
    v = order_col
    scored = df.where(F.col(v).isNotNull())
    if not partition:
        scored = scored.withColumn("_all", F.lit(0))
    # The rows feed the cut points, the bucket offsets and the final join;
    # a reliable checkpoint (in the shared checkpoint folder) computes them
    # once and cuts the lineage, so a lost executor never recomputes the input.
    checkpoint_root(df.sparkSession)
    scored = scored.checkpoint(eager=True)

    # Each distinct value counts for its rows, or once if ranks are to have no gaps.
    values = scored.groupBy(*part, v).agg((F.lit(1) if dense else F.count(F.lit(1))).alias("_n"))
    ranked = total_above(values, part, v, "_n", "_above").select(
        *part, v, (F.col("_above") + 1).cast(T.IntegerType()).alias(rank_name))
    out = scored.join(ranked, on=[*part, v], how="inner")
    return out.drop("_all") if not partition else out


def total_above(values: DataFrame, partition: Sequence[str], order_col: str, amount: str,
                name: str) -> DataFrame:
    """Add the sum of ``amount`` over all larger values of ``order_col`` in the partition.

    ``values`` has one row per partition and value.  They are sorted into ranges over all tasks,
    and the sums of higher ranges are added to those inside a range, so no task holds a whole
    partition.
    """
    part = list(partition)
    checkpoint_root(values.sparkSession)
    # A range keeps its number in the checkpoint, and lower numbers hold larger values.
    ranged = (values.repartitionByRange(*part, _desc(order_col)).withColumn("_b", F.spark_partition_id())
              .checkpoint(eager=True))
    before = (Window.unboundedPreceding, -1)
    higher = Window.partitionBy(*part).orderBy("_b").rowsBetween(*before)
    offsets = ranged.groupBy(*part, "_b").agg(F.sum(amount).alias("_sum")).select(
        *part, "_b", F.coalesce(F.sum("_sum").over(higher), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*part, "_b").orderBy(_desc(order_col)).rowsBetween(*before)
    total = F.col("_off") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return ranged.join(offsets, [*part, "_b"]).withColumn(name, total).drop("_b", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each task keeps only its own top k."""
    return df.orderBy(*order).limit(k)
