"""Joins whose fan-out is the requested result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def pair_on_key(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Many-to-many equi-join: every left row with every right row of its key.

    The output of a key is the product of its row counts on both sides;
    callers use it only where that fan-out is the requested result.
    """
    return left.join(right, on=key, how="inner")

