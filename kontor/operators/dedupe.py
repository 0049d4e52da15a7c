"""Counting repeated rows once.

The extracts contain exact repeat rows.  Where the table promises that
rows equal in their key are copies, de-duplicating on the key alone is
enough and hashes far less than the whole row.  ``cluster_by`` lets the
caller choose the shuffle key so that the same exchange also serves a
later join or aggregation (hash partitioning on a prefix of the key
satisfies the clustering the de-duplication needs).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task sorts; their number bounds its memory, however large the table is.
ROWS_OF_TASK = 500_000


def parts_for(df: DataFrame) -> int:
    """Parts of at most about ``ROWS_OF_TASK`` rows to deal a table into, and one per core at least.

    Merging and splitting of partitions by their bytes would not do: repetitive order data is packed so
    well that a partition of usual size holds millions of rows.  Counting the rows of Parquet files reads
    only their footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_OF_TASK))


def distinct_by_key(df: DataFrame, key: Sequence[str],
                    cluster_by: Sequence[str] | None = None, parts: int | None = None) -> DataFrame:
    """One row per key value, for tables whose equal-key rows are copies.

    Rows are hash-partitioned on ``cluster_by`` (default: the key), sorted, and
    of equal neighbours the first stays.  A task so keeps its rows in memory
    once, and can put them on disk, where ``distinct`` would hold two hash
    tables of them.  The exchange and the order also serve a later join on
    ``cluster_by``.  Select only the needed columns first: every column is part
    of the comparison.  ``parts`` is the number of partitions, for large tables (see :func:`parts_for`).
    """
    first = list(cluster_by or key)
    known = {c.lower() for c in first}
    equal = first + [f"`{c}`" for c in df.columns if c.lower() not in known]
    place = F.row_number().over(Window.partitionBy(*equal).orderBy(first[0]))
    dealt = df.repartition(parts, *first) if parts else df.repartition(*first)
    return dealt.withColumn("_place", place).where("_place = 1").drop("_place")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats counted once, comparing every column (NULL equals NULL)."""
    return df.distinct()
