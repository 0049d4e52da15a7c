"""The distributed rank equals a plain window rank, ties and NULLs included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kontor.operators.ranking import rank_within


def _data(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        year = rng.choice([2009, 2010, 2011])
        value = None if rng.random() < 0.02 else rng.choice(range(400)) * 1.5
        rows.append((year, f"k{i}", value))
    rows += [(2012, "only", 1.0)]
    return spark.createDataFrame(rows, "year int, key string, v double")


def _brute(df, dense):
    fn = F.dense_rank() if dense else F.rank()
    w = Window.partitionBy("year").orderBy(F.col("v").desc())
    return {(r.year, r.key): r.rnk for r in
            df.where("v IS NOT NULL").select("year", "key", fn.over(w).alias("rnk")).collect()}


def test_rank_matches_window(spark):
    df = _data(spark, 1)
    got = {(r.year, r.key): r.rnk for r in rank_within(df, ["year"], "v").collect()}
    assert got == _brute(df, dense=False)


def test_dense_rank_matches_window(spark):
    df = _data(spark, 2)
    got = {(r.year, r.key): r.rnk for r in rank_within(df, ["year"], "v", dense=True).collect()}
    assert got == _brute(df, dense=True)


def test_rank_without_partition(spark):
    df = _data(spark, 3).drop("year").withColumn("year", F.lit(1))
    got = {r.key: r.rnk for r in rank_within(df.drop("year"), [], "v").collect()}
    want = {k: v for (_, k), v in _brute(df, dense=False).items()}
    assert got == want


def test_small_groups_use_a_plain_window(spark):
    df = _data(spark, 4)
    got = {(r.year, r.key): r.rnk for r in rank_within(df, ["year"], "v").collect()}
    assert got == _brute(df, dense=False)
