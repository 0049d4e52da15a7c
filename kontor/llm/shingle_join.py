"""Find near-duplicate texts: all links of a Jaccard similarity over word shingles.

Texts are compared as sets of shingles, and texts of equal sets count as one.  The work has two
parts.

**Families.**  Two similar sets differ in few shingles.  Cut the range of shingle hashes into
more parts than two sets of that size may differ in, and at least one part is the same in both.
Texts that share such a part are put in one family, so every link lies within a family.  A part
holds several shingles, so a passage that many texts share does not bring them together.

**Signature trees.**  In a family each text has a bitmap of its shingles.  A tree over the texts
keeps, in each node, the bitmaps combined by OR and the range of set sizes.  Two trees (or one
twice) are walked together; a pair of nodes is dropped when even their largest possible overlap
is too small, or when all their texts are connected already.  What remains is compared exactly.
A large family is first split by set sizes, into bands so wide that similar sets lie in the same or
in neighbouring ones.  Bands are split into groups of a fixed number of texts, and each task takes a
pair of groups from such bands; no text is sent to the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.text_bytes import SMALL_SLICE_BYTES, mix, release_memory, texts_in_slices, word_hashes
from kontor.operators.components import connected_components
from kontor.session import shared_dir

GROUP_TEXTS = 1024
#: Shingles of all texts per shard in which parts meet.
SHARD_SHINGLES = 1 << 21
FANOUT = 8
_FIRST_CLASS, _CLASS_GROWTH = 10, 1.25
#: Shingles found this often in a sample of so many texts are common.  The sample only decides
#: how well families are told apart, never which links are found.
COMMON_COUNT, SAMPLE_TEXTS = 4, 2000
#: Least share of uncommon shingles with which a text is told by these alone.
UNCOMMON_SHARE = 0.6


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, _, text, offsets in texts_in_slices(column, SMALL_SLICE_BYTES):
        if not len(text):
            yield from (np.zeros(0, np.uint64) for _ in offsets[1:])
            continue
        hashes, counts = word_hashes(text, offsets)
        joined = hashes.copy()
        for k in range(1, words):
            whole = max(0, len(hashes) - k)
            joined[:whole] = mix(joined[:whole]) + hashes[k:]
        joined = mix(joined)
        at = 0
        for n in counts.tolist():
            if 0 < n < words:
                short = np.uint64(n)
                for h in hashes[at:at + n]:
                    short = mix(short) + h
                yield mix(short).reshape(1)
            else:
                yield np.unique(joined[at:at + n - words + 1] if n else joined[:0])
            at += n
    release_memory()


def _set_name(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that name a set."""
    sums = np.add.reduce(mix(shingles)), np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return tuple(int(s.astype(np.int64)) for s in sums)


def _spare(differing: int) -> int:
    """Parts beyond the needed number, so that a text may leave out as many of its smallest ones."""
    return 2 + differing // 4


@lru_cache(maxsize=None)
def _edges(size_class: int, similarity: float) -> tuple[np.ndarray, int]:
    """Limits of the parts of the hash range for sets of up to the class's size, and spare parts."""
    differing = int(2 * _largest(size_class) * (1 - similarity) / (1 + similarity) + 1e-9)
    n = differing + 1 + _spare(differing)
    return np.array([(i << 64) // n for i in range(1, n)], np.uint64), _spare(differing)


def _largest(size_class: int) -> int:
    return int(_FIRST_CLASS * _CLASS_GROWTH ** size_class)


def part_keys(shingles: np.ndarray, similarity: float, common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """Keys of a set's parts; similar but unequal sets have one in common.

    Leaving the same ``common`` shingles (sorted) out of two sets never makes them differ in more,
    so a set with few common shingles is told by the others.  One with many is told by all.  The
    shares of common shingles in two similar sets differ by less than their similarity lacks to
    one, and sets in a band of that width are told both ways.

    Sets meet in the size class of the larger, so a set also takes part in the next class when a
    similar set may belong there.

    Parts of one or two shingles are equal by chance in many texts, the more the more texts there are,
    and would tie them all into one family.  Similar sets have one part more in common than there
    are spare ones, so each set leaves out its smallest parts, as many as are spare: the largest
    common one stays in both.
    """
    n, keys, own = len(shingles), [], 0
    rare = shingles
    if len(common) and n:
        rare = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]
    told = [(1, rare)] if len(rare) >= UNCOMMON_SHARE * n else []
    if len(rare) < (UNCOMMON_SHARE + 1 - similarity) * n + 1e-6:
        told.append((0, shingles))
    if int(n / similarity + 1e-9) == n and int(n * similarity - 1e-9) + 1 >= n:
        return np.zeros(0, np.int64)  # too small for any unequal set to be similar
    while _largest(own) < n:
        own += 1
    classes = [own]
    while _largest(classes[-1]) < n / similarity + 1e-9:
        classes.append(classes[-1] + 1)
    for c in classes:
        edges, spare = _edges(c, similarity)
        for kind, values in told:
            at = np.concatenate(([0], np.searchsorted(values, edges), [len(values)]))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values))))
            part = sums[at[1:]] - sums[at[:-1]]
            places = np.arange(len(part)).astype(np.uint64) + np.uint64(c << 40 | kind << 39)
            named = mix(part + mix(places))
            keys.append(named[np.lexsort((named, np.diff(at)))[spare:]])  # equal parts have the same rank in all sets
    return np.concatenate(keys).astype(np.int64)


class SignatureTree:
    """Texts under nodes with combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        maps = np.zeros((len(sets), bits), bool)
        for i, s in enumerate(sets):
            maps[i, (s >> np.uint64(3)) & np.uint64(bits - 1)] = True
        maps = np.packbits(maps, axis=1).view(np.uint64)
        extra = self.sizes - np.bitwise_count(maps).sum(1)
        self.levels = [(maps, self.sizes, self.sizes, extra)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, extra = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))


def _children(nodes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the parent's place in ``nodes`` and the child, for all children."""
    child = nodes[:, None] * FANOUT + np.arange(FANOUT)
    place = np.repeat(np.arange(len(nodes)), FANOUT).reshape(child.shape)
    real = child < n
    return place[real], child[real]


def _possible(a: SignatureTree, b: SignatureTree, level: tuple[int, int], x: np.ndarray, y: np.ndarray, similarity: float) -> np.ndarray:
    """Whether nodes may hold similar texts, by sizes and the largest possible overlap."""
    maps_a, low_a, high_a, extra_a = a.levels[level[0]]
    maps_b, low_b, high_b, extra_b = b.levels[level[1]]
    keep = (low_b[y] * similarity <= high_a[x] + 1e-9) & (low_a[x] * similarity <= high_b[y] + 1e-9)
    at = np.flatnonzero(keep)
    for start in range(0, len(at), 4096):
        i = at[start:start + 4096]
        common = np.bitwise_count(maps_a[x[i]] & maps_b[y[i]]).sum(1) + np.minimum(extra_a[x[i]], extra_b[y[i]])
        keep[i] = common * (1 + similarity) >= similarity * (low_a[x[i]] + low_b[y[i]]) - 1e-9
    return keep


class _Connected:
    """Which texts are connected so far."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: int, b: int) -> None:
        a, b = self.root[a], self.root[b]
        self.root[self.root == max(a, b)] = min(a, b)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def tree_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts which are connected by similarity, as pairs of places.

    Compares ``left`` with ``right``, or ``left`` with itself; places in ``right`` follow those
    in ``left``.  A pair is only compared while its texts are not connected yet.
    """
    similarity, n = percent / 100, len(left)
    middle = int(np.median([len(s) for s in left + (right or [])]))
    bits = 1 << max(8, min(16, (4 * middle).bit_length()))
    a = SignatureTree(left, bits)
    b = SignatureTree(right, bits) if right is not None else a
    shift = n if right is not None else 0
    known = _Connected(n + (len(right) if right is not None else 0))
    links = []
    top = max(len(a.levels), len(b.levels)) - 1
    x = y = np.zeros(1, np.int64)
    for level in range(top, -1, -1):
        la, lb = min(level, len(a.levels) - 1), min(level, len(b.levels) - 1)
        keep = _possible(a, b, (la, lb), x, y, similarity)
        if right is None:
            keep &= x <= y if level else x < y
        x, y = x[keep], y[keep]
        if level:
            if la == level:
                at, x = _children(x, len(a.levels[level - 1][0]))
                y = y[at]
            if lb == level:
                at, y = _children(y, len(b.levels[level - 1][0]))
                x = x[at]
    # near texts first: they connect most, and connected ones need no comparison
    order = np.argsort(np.abs(a.sizes[x] - b.sizes[y]), kind="stable")
    x, y = x[order], y[order] + shift
    sets = left + (right or [])
    while len(x):
        for i, j in zip(x[:256].tolist(), y[:256].tolist()):
            if known.root[i] != known.root[j] and similar(sets[i], sets[j], percent):
                known.link(i, j)
                links.append((i, j))
        x, y = x[256:], y[256:]
        apart = known.root[x] != known.root[y]
        x, y = x[apart], y[apart]
    return links


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by links of at least ``percent`` similarity.

    Words are separated by blanks and compared with A-Z in lower case.  Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links).  A text
    of fewer than ``words`` words is one shingle.  One without words, or a null, has none and is
    linked with nothing, as is a row without doc_id that has no equal; repeated rows stay.
    """
    spark, folder = docs.sparkSession, shared_dir(docs.sparkSession, "shingles")
    docs = docs.select("doc_id", "text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), *_set_name(s)) for s in shingle_sets(batch.column("text"), words)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*found))], ["doc_id", "n_shingles", "name", "name2"])

    docs.mapInArrow(name, "doc_id long, n_shingles long, name long, name2 long").write.parquet(f"{folder}/named")
    signed = spark.read.parquet(f"{folder}/named")
    # one text stands for all of equal sets; its doc_id is the node of the graph
    texts = signed.where("n_shingles > 0 and doc_id is not null").groupBy("name", "name2").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    nodes = texts.select(F.col("node").alias("doc_id"), "name", "name2", "n_shingles")
    shingles = texts.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    met = connected_components(_meetings(docs, words, percent / 100, 1 + shingles // SHARD_SHINGLES, _common(docs, words, texts.count())))
    families = met.withColumnRenamed("node", "name").join(nodes, "name").select(F.col("doc_id").alias("node"), "component", "n_shingles")
    links = _family_links(docs, families, nodes, words, percent, group_texts)
    links.write.parquet(f"{folder}/links")
    found = connected_components(spark.read.parquet(f"{folder}/links"))
    heads = texts.join(found, "node", "left").select("name", "name2", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    # joined on one column more than the sets are named by, so that a text with very many copies can be split
    return signed.join(heads, ["name", "name2", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _common(docs: DataFrame, words: int, texts: int) -> np.ndarray:
    """Shingles that several texts of a bounded sample have."""
    def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], ["shingle"])

    sample = docs.sample(min(1.0, SAMPLE_TEXTS / max(1, texts)), seed=1).select("text").distinct()
    counted = sample.mapInArrow(all_shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_COUNT)
    return np.sort(np.array([r.shingle for r in counted.select("shingle").collect()], np.int64).view(np.uint64))


def _meetings(docs: DataFrame, words: int, similarity: float, shards: int, common: np.ndarray) -> DataFrame:
    """Edges between the names of sets that have a part in common.

    Equal parts are first brought together within a batch, so a part that very many texts share
    reaches its shard as one entry per batch.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {}
            for s in shingle_sets(batch.column("text"), words):
                if (own := _set_name(s)[0]) not in parts:
                    parts[own] = part_keys(s, similarity, common)
            if not parts:
                continue
            names = np.repeat(np.fromiter(parts, np.int64, len(parts)), [len(k) for k in parts.values()])
            keys, names, pairs = _meet(np.concatenate(list(parts.values())), names)
            shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((names, shard))  # equal names side by side take little room
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = [(s, keys[order[a:b]].tobytes(), names[order[a:b]].tobytes(), b"") for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if len(pairs):
                rows.append((int(names[0] % shards), b"", b"", pairs.tobytes()))
            if rows:
                kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "parts", "names", "pairs"])

    def meet(table: pa.Table) -> pa.Table:
        parts, names, pairs = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("parts", "names", "pairs"))
        pairs = _forest(np.concatenate([pairs.reshape(-1, 2), _meet(parts, names)[2]]))
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = docs.mapInArrow(deal, "shard long, parts binary, names binary, pairs binary")
    return dealt.groupBy("shard").applyInArrow(meet, "a long, b long")


def _meet(keys: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys with the smallest name of each, and pairs that connect the names of each key."""
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    first = np.flatnonzero(new)
    head = np.repeat(names[first], np.diff(np.append(first, len(keys))))
    return keys[first], names[first], _forest(np.stack([names, head], 1)[names != head])


def _forest(pairs: np.ndarray) -> np.ndarray:
    """The fewest pairs that connect the same names: each name with the first of its group."""
    if not len(pairs):
        return pairs
    names, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, before = np.arange(len(names)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(before[a], before[b])
        for end in (a, b):
            np.minimum.at(root, before[end], low)
        root = root[root]
    return np.stack([names, names[root]], 1)[names != names[root]]


def _family_links(docs: DataFrame, families: DataFrame, nodes: DataFrame, words: int, percent: int, group_texts: int) -> DataFrame:
    """Links within families, found by walking signature trees in tasks of bounded size."""
    members = _grouped(families, percent / 100, group_texts)
    texts = docs.join(members, "doc_id").join(nodes.select("doc_id", "name"), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            # another text under the same doc_id is not the one that the family has
            right = [i for i, (s, name) in enumerate(zip(found, batch.column("name").to_pylist())) if _set_name(s)[0] == name]
            kept = batch.select(["doc_id", "family", "own", "pairs"]).take(pa.array(right, pa.int64()))
            data = pa.array([found[i].tobytes() for i in right], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns, data], [*kept.schema.names, "shingles"])

    texts = texts.mapInArrow(sets, "doc_id long, family long, own long, pairs array<long>, shingles binary")
    pairs = texts.select("doc_id", "family", "own", "shingles", F.explode("pairs").alias("other")).select(
        "doc_id", "family", "own", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def walk(table: pa.Table) -> pa.Table:
        if table["low"][0] != table["high"][0] and len(table["own"].unique()) == 1:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})  # the other group is empty
        table = table.sort_by([("own", "ascending"), ("doc_id", "ascending")])
        ids, own = table.column("doc_id").to_numpy(), table.column("own").to_numpy()
        once = np.concatenate(([True], ids[1:] != ids[:-1]))
        found = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        # texts of like size and like smallest shingle side by side make tight nodes
        order = sorted(np.flatnonzero(once).tolist(), key=lambda i: (own[i], len(found[i]) * 8 // (len(found[i]) + 8), int(found[i][0])))
        left = [i for i in order if own[i] == own[0]]
        right = [i for i in order if own[i] != own[0]]
        links = tree_links([found[i] for i in left], [found[i] for i in right] or None, percent)
        place = ids[np.array(left + right)]
        return pa.table({"a": pa.array([place[i] for i, _ in links], pa.int64()), "b": pa.array([place[j] for _, j in links], pa.int64())})

    return pairs.groupBy("family", "low", "high").applyInArrow(walk, "a long, b long")


def _grouped(families: DataFrame, similarity: float, group_texts: int) -> DataFrame:
    """The group of each text (``node``) and the groups that may hold similar ones.

    Returns doc_id, family, own and pairs.  A group's number is that of its band and its place in it.
    """
    # a little wider than needed, so that rounding never parts similar sets by two bands
    width = math.log(1.0001 / similarity)
    family = families.groupBy("component").agg((F.count("*") > group_texts).alias("large"))
    banded = families.join(family, "component").withColumn("band", F.when(F.col("large"), F.floor(F.log("n_shingles") / width)).otherwise(0).cast("long"))
    bands = banded.groupBy("component", "band").agg(F.ceil(F.count("*") / group_texts).cast("long").alias("groups"))
    along = Window.partitionBy("component").orderBy("band").rangeBetween(-1, 1)
    near = bands.withColumn("near", F.collect_list(F.struct("band", "groups")).over(along))
    number = lambda band, place: band * F.lit(1 << 32) + place
    pairs = F.flatten(F.transform("near", lambda b: F.transform(F.sequence(F.lit(0).cast("long"), b["groups"] - 1), lambda place: number(b["band"], place))))
    return banded.join(near, ["component", "band"]).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), number(F.col("band"), F.pmod(F.xxhash64("node"), "groups")).alias("own"), pairs.alias("pairs"))


def near_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all columns.

    Documents without words or without doc_id stay, as do rows that repeat a kept doc_id.
    """
    first = near_groups(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_anti")


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return near_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
