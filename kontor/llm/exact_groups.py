"""Group documents of equal text by naming their blocks.

A digest first sets apart the documents that have no equal.  The texts of the others are cut
into blocks of fixed size.  All different blocks are sorted and numbered; then pairs of
neighbouring numbers are sorted and numbered, and so on, until one number names the whole text.
Equal names mean equal texts: no collision of digests can join two different ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.session import shared_dir

BLOCK_BYTES = 4096
BLANKS = r"[\x20\x09-\x0D]+"
#: Numbers of one level; levels count from multiples of it.
_LEVEL = 1 << 56


def normalised(text: Column | str) -> Column:
    """The text with every run of blanks as one space; a null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _numbered(parts: DataFrame, keys: list[str], level: int, folder: str) -> DataFrame:
    """Sort the different values of ``keys``, by hash first, and number them; returns parts with ``name``.

    The numbers are stored once, so every later read sees the same ones.
    """
    place = F.xxhash64(*keys)
    names = parts.select(*keys).distinct().repartitionByRange(place).sortWithinPartitions(place, *keys).withColumn("name", F.monotonically_increasing_id() + level * _LEVEL)
    names = _stored(names, f"{folder}/names-{level}")
    same = reduce(Column.__and__, (parts[k].eqNullSafe(names[k]) for k in keys))
    return parts.join(names, same).select("row", "place", "name")


def name_texts(texts: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One number per text (``row``, ``text``): equal for equal texts, else different.

    ``row`` must be unique.  Returns row and identity.  Works in as many rounds as the longest
    text has doublings of the block size; finished texts leave after each.
    """
    data = F.encode("text", "UTF-8")
    last = F.greatest(F.lit(0), F.floor((F.octet_length("text") - 1) / block_bytes)).cast("int")
    parts = texts.select("row", data.alias("data"), F.explode(F.sequence(F.lit(0), last)).alias("place"))
    parts = parts.select("row", "place", F.substring("data", F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block"))
    level, done = 0, []
    keys = ["block"]
    while True:
        named = _stored(_numbered(parts, keys, level, folder), f"{folder}/level-{level}")
        ends = named.groupBy("row").agg(F.max("place").alias("last"), F.max("name").alias("identity"))
        done.append(ends.where("last = 0").select("row", "identity"))
        going = named.join(ends.where("last > 0").select("row"), "row", "left_semi")
        if going.isEmpty():
            return reduce(DataFrame.unionAll, done)
        even = F.col("place") % 2 == 0
        parts = going.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("half")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"))
        parts, keys = parts.withColumnRenamed("half", "place"), ["left", "right"]
        level += 1


def exact_groups(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Find the documents (``doc_id``, ``text``) of equal text up to runs of blanks.

    Returns the columns in ``carry`` (by default all), then keep_id (smallest doc_id of the
    group), group_size, kept and text_sha256, which replace columns of these names.  Exactly one
    row of each group is kept: one with the smallest doc_id, null ids last.  A null text equals
    an empty one.
    """
    folder = shared_dir(docs.sparkSession, "exact-groups")
    carry = docs.columns if carry is None else carry
    carried = F.struct(*(F.col(f"`{c}`") for c in carry)).alias("carried")
    rows = docs.select(carried, F.col("doc_id").alias("id"), normalised("text").alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256)).withColumn("bytes", F.octet_length("text"))
    # joined on one column more than grouped: both sides are dealt anew, and a text with very
    # many copies is split over tasks
    repeated = rows.groupBy("text_sha256").agg(F.max("bytes").alias("bytes"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(repeated, ["text_sha256", "bytes"], "left")
    marked = _stored(marked.select("carried", "id", "text_sha256", F.when(F.col("n") > 1, F.col("text")).alias("text"),
                                   F.monotonically_increasing_id().alias("row")), f"{folder}/rows")
    single, several = marked.where("text is null"), marked.where("text is not null")
    named = several.select("row", "id", "text_sha256", "carried").join(name_texts(several.select("row", "text"), folder), "row")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    groups = named.groupBy("identity").agg(first, F.count("*").alias("group_size"), F.max("text_sha256").alias("text_sha256"))
    named = named.join(groups, ["identity", "text_sha256"]).select(
        "carried", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    single = single.select("carried", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    return single.unionAll(named).select(*(F.col("carried")[c].alias(c) for c in carry if c not in added), *added)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and kept row of every document."""
    return exact_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), ["doc_id"])
