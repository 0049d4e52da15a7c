"""Mix sources to target weights that change over training.

Each source has a schedule of weights over training time.  Its integral sets the source's share
of all training words; a share stops where its source would repeat too often, and what is over
goes to the other sources.  A source's documents follow each other in a random but fixed order,
again from the start when it is used up.  Inverting the integral of the schedule turns the words
that come before a document into its training time, and sorting by time gives the curriculum.

Words before a document are summed over ranges of its hash: first over a thousand wide ranges,
then over a thousand parts of each.  No step gathers a source in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights at equally spaced times, for the first, second, third source and so on, repeating.
#: Their integrals are 3, 1 and 2: the first kind fades, the second grows, the third is steady.
SCHEDULES = ((4.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0))
WORD = r"[^\x20\x09-\x0D]+"
_SOURCE = ("no_source", "source_name")
_RANGES = 10  # bits of hash per level


def _segments(schedule: tuple[float, ...]) -> Column:
    """Straight pieces of a schedule: time and integral where it starts, weight there, slope."""
    step = 1 / (len(schedule) - 1)
    pieces, done = [], 0.0
    for i, (a, b) in enumerate(zip(schedule, schedule[1:])):
        pieces.append(F.struct(*(F.lit(float(v)).alias(k) for k, v in
                                 (("integral", done), ("time", i * step), ("weight", a), ("slope", (b - a) / step)))))
        done += (a + b) / 2 * step
    return F.array(*pieces)


def _weight(schedule: tuple[float, ...]) -> float:
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:])) / (len(schedule) - 1)


def source_targets(sizes: DataFrame, schedules: tuple, share: float, most_repeats: float) -> DataFrame:
    """Add weight, schedule and target to one row per source (no_source, source_name, source_size).

    Sources take the schedules in turn, by code point, the null source last.  Targets are in
    proportion to weight and add up to ``share`` times all words, but none exceeds
    ``most_repeats`` times its source.  The windows cover one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(*_SOURCE)) - 1) % len(schedules)
    pick = lambda values: F.element_at(F.array(*values), (turn + 1).cast("int"))
    rows = sizes.select(*_SOURCE, "source_size", pick([F.lit(_weight(s)) for s in schedules]).alias("weight"),
                        pick([_segments(s) for s in schedules]).alias("schedule"))
    rows = rows.withColumn("most", most_repeats * F.col("source_size")).withColumn("fills_at", F.try_divide("most", "weight"))
    # sources that are full first, first; the rate at which the rest share what those leave
    order = Window.orderBy("fills_at", *_SOURCE)
    everything = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(everything) - (F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
    rate = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("rate", rate)
    rate = F.min(F.when(F.col("rate") <= F.col("fills_at"), F.struct("fills_at", *_SOURCE, "rate"))).over(everything)["rate"]
    return rows.select(*_SOURCE, "source_size", "weight", "schedule",
                       F.least("most", F.coalesce(rate * F.col("weight"), F.col("most"))).alias("target"))


def _before(rows: DataFrame, keys: list[str], order: str) -> Column:
    """Words of the rows that come before, within ``keys``."""
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("words").over(window), F.lit(0))


def mix_plan(docs: DataFrame, schedules: tuple = SCHEDULES, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """What the mix takes of each document (``doc_id``, ``text``, ``source``).

    Returns ``row`` (all columns of the document), size (its words), source_size, target and
    ``passes``: one entry for each time the mix takes the document, with the words taken and the
    training time from 0 to 1.  Only the document at which a source reaches its target is taken
    in part.  Documents that are not taken have no passes.  A null text has no words, a null
    source is a source of its own, and repeated rows count each.
    """
    wide, fine = [*_SOURCE, "wide"], [*_SOURCE, "wide", "fine"]
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source_name"), order.alias("place"),
        F.shiftrightunsigned(order, 64 - _RANGES).alias("wide"),
        F.shiftrightunsigned(order, 64 - 2 * _RANGES).bitwiseAND((1 << _RANGES) - 1).alias("fine"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"))
    by_fine = rows.groupBy(*fine).agg(F.sum("words").alias("words"))
    by_wide = by_fine.groupBy(*wide).agg(F.sum("words").alias("words"))
    targets = source_targets(by_wide.groupBy(*_SOURCE).agg(F.sum("words").alias("source_size")), schedules, share, most_repeats)
    by_wide = by_wide.select(*wide, _before(by_wide, list(_SOURCE), "wide").alias("wide_before")).join(targets, list(_SOURCE))
    by_fine = by_fine.select(*fine, _before(by_fine, wide, "fine").alias("fine_before")).join(by_wide, wide)
    rows = rows.join(by_fine, fine)
    before = F.col("wide_before") + F.col("fine_before") + _before(rows, fine, "place")
    rows = rows.withColumn("before", before).withColumn("budget", F.round("target").cast("long"))

    def taken(turn: Column) -> Column:
        start = turn * F.col("source_size") + F.col("before")
        words = F.greatest(F.lit(0), F.least(F.col("words"), F.col("budget") - start))
        return F.struct(words.alias("words"), _time(F.try_divide(start + words / 2, F.col("target")), F.col("schedule"), F.col("weight")).alias("time"))

    turns = F.sequence(F.lit(0), F.lit(math.ceil(most_repeats) - 1))
    passes = F.filter(F.transform(turns, taken), lambda p: p["words"] > 0)
    return rows.select("row", F.col("words").alias("size"), "source_size", "target", passes.alias("passes"))


def _time(done: Column, schedule: Column, weight: Column) -> Column:
    """Training time at which the share ``done`` of a source's target has been used."""
    goal = done * weight
    piece = F.try_element_at(F.filter(schedule, lambda s: s["integral"] <= goal), F.lit(-1))
    area = goal - piece["integral"]
    root = F.sqrt(F.greatest(F.lit(0.0), piece["weight"] * piece["weight"] + 2 * piece["slope"] * area))
    return piece["time"] + F.coalesce(F.try_divide(2 * area, piece["weight"] + root), F.lit(0.0))


def mix_documents(docs: DataFrame, schedules: tuple = SCHEDULES, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """The mixed documents in training order, each as often as the mix takes it.

    Keeps the columns.  Documents stay whole: the one at which a source reaches its target is
    kept if at least half of it is due.
    """
    plan = mix_plan(docs, schedules, share, most_repeats)
    due = plan.select("row", "size", F.explode("passes").alias("pass")).where(2 * F.col("pass.words") >= F.col("size"))
    return due.orderBy("pass.time").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def documents_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document, in the order of first use."""
    plan = mix_plan(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    first = F.try_element_at("passes", F.lit(1))["time"]
    return plan.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"),
                       first.alias("first_time")).orderBy(F.asc_nulls_last("first_time"), F.xxhash64("doc_id"))
