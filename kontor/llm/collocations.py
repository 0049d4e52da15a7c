"""Phrases whose words keep together, per language.

The documents are dealt into a few shards.  Each shard is mined completely: a phrase that occurs
``support`` times in all occurs at least ``support / shards`` times in one of them, so only what is
that frequent in some shard can be a candidate.  Where the shards that report a phrase, and the most
that the others can hold unreported, do not make up the support, it is none.  All candidates are
then counted over all documents, by their text.

Every count is a Spark aggregation, and phrases are summed within a task before they are dealt out,
so neither a very common phrase nor a large shard meets in one task.  A phrase is mined only if
both phrases one word shorter may be frequent.  Tasks know that from a bitmap of hashes of fixed
size: where two phrases share a bit, one too many is counted, and never one too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.text_bytes import mix, segment_hashes, texts_in_slices
from kontor.session import shared_dir

#: Hashes of possibly frequent phrases are kept as one bit each of 2 ** BITS.
BITS = 27
#: Phrases that a task gathers before it sums them.
_GATHERED = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD, _BLANK, _END = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END


def _cut(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Copies of stretches of bytes, each followed by ``end``, and the offsets of the copies."""
    offsets = np.concatenate(([0], np.cumsum(lengths + len(end))))
    where = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths + len(end))
    out = text[np.minimum(where, max(len(text) - 1, 0))]
    if end:
        out[offsets[1:] - 1] = end[0]
    return out, offsets


class _Words:
    """The words of a run of texts in order, in lower case.

    ``follows`` tells of each word but the first whether it stands in the piece of the word before
    it; ``lang`` is the place of each word's language in ``langs``.
    """

    def __init__(self, text: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        kind = _KIND[text]
        solid = kind == _WORD
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        begins[first] = solid[first]
        ends[:-1] &= ~solid[1:]
        ends[first[1:] - 1] = solid[first[1:] - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        row, piece = np.searchsorted(offsets, starts, "right") - 1, np.cumsum(kind == _END)[starts]
        self.follows = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
        self.text, offsets = _cut(_LOWER[text], starts, stops - starts, b" ")
        self.starts, self.lengths = offsets[:-1], np.diff(offsets) - 1
        named = langs.dictionary_encode()
        self.langs, self.lang = named.dictionary.to_pylist(), np.asarray(named.indices)[row]

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each place on stand in one piece."""
        whole = np.ones(len(self.starts), bool)
        for k in range(1, size):
            whole = whole[:-1] & self.follows[k - 1:]
        return whole

    def hashes(self, size: int) -> np.ndarray:
        """A hash of the language and the ``size`` words from each place on."""
        seeds = np.array([int.from_bytes(x.encode()[:7], "big") * 31 + len(x) for x in self.langs], np.uint64)
        words = mix(segment_hashes(self.text, self.starts, self.lengths) ^ mix(seeds)[self.lang])
        found = words
        for k in range(1, size):
            found = mix(found[:-1] * np.uint64(3) + words[k:])
        return found

    def phrases(self, size: int, places: np.ndarray) -> Iterator[tuple[str, pa.Array, pa.Array]]:
        """The different phrases of ``size`` words at ``places`` and their numbers, by language."""
        for code in np.unique(self.lang[places]):
            at = places[self.lang[places] == code]
            ends = self.starts[at + size - 1] + self.lengths[at + size - 1]
            text, offsets = _cut(self.text, self.starts[at], ends - self.starts[at])
            phrases = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text))
            yield self.langs[code], *phrases.value_counts().flatten()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        for row, end, text, offsets in texts_in_slices(batch.column(1)):
            if len(text):
                yield _Words(text, offsets, batch.column(0)[row:end])


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bitmap(hashes: DataFrame) -> Broadcast:
    """The bits of all ``hash``, for every task; its size does not depend on their number."""
    rows = hashes.groupBy(F.shiftrightunsigned("hash", 64 - BITS + 6).alias("place")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << BITS - 6, np.uint64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def _hashes_of_words(counts: DataFrame) -> DataFrame:
    """The hash of each ``phrase`` of one word."""
    def hashed(batches):
        for batch in batches:
            for row, end, text, offsets in texts_in_slices(batch.column(1)):
                words = _Words(text, offsets, batch.column(0)[row:end])
                yield pa.RecordBatch.from_arrays([pa.array(words.hashes(1).view(np.int64))], ["hash"])

    return counts.select("lang", "phrase").mapInArrow(hashed, "hash long")


def _frequent_in_shards(docs: DataFrame, size: int, shorter: Broadcast, shards: int, support: int) -> DataFrame:
    """Hashes of the phrases of ``size`` words that may reach the support by what the shards report."""
    def mined(batches):
        shard = TaskContext.get().partitionId() % shards
        gathered, n = [], 0
        for words in _runs(batches):
            parts, whole = _marked(shorter.value, words.hashes(size - 1)), words.whole(size)
            gathered.append(words.hashes(size)[whole & parts[:-1] & parts[1:]])
            n += len(gathered[-1])
            if n >= _GATHERED:
                yield summed(shard, gathered)
                gathered, n = [], 0
        if n:
            yield summed(shard, gathered)

    def summed(shard, gathered):
        hashes, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), shard, np.int32)), pa.array(hashes.view(np.int64)), pa.array(n)], ["shard", "hash", "n"])

    # dealt out before it is summed: a task has few equal rows left to sum
    local = docs.mapInArrow(mined, "shard int, hash long, n long").repartition("hash").groupBy("hash", "shard").agg(F.sum("n").alias("n"))
    least = -(-support // shards)
    reported = local.where(F.col("n") >= least).groupBy("hash").agg(F.sum("n").alias("n"), F.count("*").alias("shards"))
    return reported.where(F.col("n") + (shards - F.col("shards")) * (least - 1) >= support).select("hash")


def _counts(docs: DataFrame, candidates: dict[int, Broadcast | None]) -> DataFrame:
    """Exact occurrences (lang, phrase, size, a) of the candidates of each size, all if None.

    With words, the empty phrase counts all words of a language.
    """
    def counted(batches):
        gathered, n = [], 0
        for words in _runs(batches):
            for size, bits in candidates.items():
                whole = words.whole(size)
                for lang, phrases, times in words.phrases(size, np.flatnonzero(whole if bits is None else whole & _marked(bits.value, words.hashes(size)))):
                    if size == 1:
                        phrases = pa.concat_arrays([phrases, pa.array([""], pa.large_string())])
                        times = pa.concat_arrays([times, pa.array([pc.sum(times).as_py()], pa.int64())])
                    gathered.append(pa.table([pa.array([lang] * len(times), pa.string()).dictionary_encode(), phrases, pa.array(np.full(len(times), size, np.int32)), times], ["lang", "phrase", "size", "a"]))
                    n += len(times)
            if n >= _GATHERED // 4:
                yield from summed(gathered)
                gathered, n = [], 0
        if gathered:
            yield from summed(gathered)

    def summed(gathered):
        table = pa.concat_tables(gathered).unify_dictionaries().combine_chunks()
        table = table.set_column(0, "lang", table["lang"].cast(pa.string())).group_by(["lang", "phrase", "size"]).aggregate([("a", "sum")])
        return table.select(["lang", "phrase", "size", "a_sum"]).rename_columns(["lang", "phrase", "size", "a"]).cast(
            pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("a", pa.int64())])).to_batches()

    return docs.mapInArrow(counted, "lang string, phrase string, size int, a long").groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))


def _score(a: str, l: str, r: str):
    """floor(1000000 * a * a / (l * r)), without rounding on the way."""
    exact = "decimal(16, 0)"
    top, bottom = F.lit(1_000_000) * F.col(a).cast(exact) * F.col(a).cast(exact), F.col(l).cast(exact) * F.col(r).cast(exact)
    return ((top - top % bottom) / bottom).cast("long")


def collocations(docs: DataFrame, support: int = 10, longest: int = 3, most: int = 2000, inside_percent: int = 50, shards: int = 2) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words of each language in ``docs`` (lang, text).

    Words are parted by spaces and tabs, and no phrase reaches over ``. , ; : ! ?`` or a line break;
    A-Z count as lower case.  A phrase needs ``support`` occurrences ``a``.  Cut in two parts with
    ``l`` and ``r`` occurrences it scores ``a * a / (l * r)`` millionths; its lowest-scoring cut
    counts.  A phrase is dropped if a longer one that reaches the support holds it in
    ``inside_percent`` of its occurrences or more.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.  A null text is
    empty, a null language is ``und``, repeated rows count each time, other columns are ignored.
    """
    folder = shared_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    _counts(docs, {1: None}).where((F.col("a") >= support) | (F.col("phrase") == "")).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    candidates = {1: _bitmap(_hashes_of_words(words.where("phrase != ''")))}
    for size in range(2, longest + 1):
        candidates[size] = _bitmap(_frequent_in_shards(docs, size, candidates[size - 1], shards, support))
    del candidates[1]
    _counts(docs, candidates).where(F.col("a") >= support).write.parquet(f"{folder}/phrases")
    phrases = docs.sparkSession.read.parquet(f"{folder}/phrases")
    return _best(words.unionByName(phrases), phrases, most, inside_percent)


def _best(counts: DataFrame, phrases: DataFrame, most: int, inside_percent: int) -> DataFrame:
    """Score the phrases, drop those inside longer ones and rank the others."""
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    longer = longer.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce("inside", F.lit(0)) * 100 < F.col("a") * inside_percent)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best two thousand phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text"))
