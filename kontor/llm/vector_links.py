"""Link all embeddings whose cosine reaches a threshold, exactly.

Vectors are scaled to length one, where the cosine fixes the distance.  They are dealt to blocks
around pivots, and a block with a far pivot is skipped when no member can be near enough.  For
each remaining pair of blocks one task builds a cover tree per block, whose levels halve the
radius, and walks both: node pairs too far apart for their radii are dropped, pairs that lie
near enough as a whole are linked without looking inside, and leaves are compared by a matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.components import connected_components
from kontor.session import shared_dir

BLOCK_VECTORS = 4096
MOST_PIVOTS = 1024
_LEAF, _CENTRES = 64, 24
_SLACK = 1e-9  # for the rounding of distances in bounds; links are decided by the cosine


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the usable rows, and their places.

    Unusable are nulls, vectors with null or non-finite components, and zero vectors.  Vectors
    of different length are padded with zeros.
    """
    rows, kept = [], []
    for i, values in enumerate(column.to_pylist()):
        if values and None not in values:
            v = np.array(values, np.float64)
            top = np.abs(v).max()
            if np.isfinite(top) and top > 0:
                v = v / top
                rows.append(v / np.sqrt(v @ v))
                kept.append(i)
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out, np.array(kept, np.int64)


class CoverNode:
    """Vectors within ``radius`` of ``centre``; children have at most half the radius."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        self.vectors, self.rows, self.centre = vectors, rows, centre
        away = np.sqrt(np.maximum(0, 2 - 2 * (vectors[rows] @ centre)))
        self.radius = float(away.max())
        self._children: list[CoverNode] | None = None

    @property
    def children(self) -> list[CoverNode]:
        """Empty for a leaf: few vectors, or too scattered for half the radius."""
        if self._children is None:
            self._children, left, parts = [], self.rows, []
            while len(self.rows) > _LEAF and len(left) and len(parts) < _CENTRES:
                centre = self.vectors[left[0]]
                near = self.vectors[left] @ centre >= 1 - self.radius ** 2 / 8
                near[0] = True
                parts.append((left[near], centre))
                left = left[~near]
            if parts and not len(left):
                self._children = [CoverNode(self.vectors, rows, centre) for rows, centre in parts]
        return self._children


def cover_links(a: np.ndarray, b: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row of ``a``, row of ``b``) with at least this cosine.

    Without ``b`` the pairs are those within ``a``, each once.
    """
    reach = np.sqrt(2 - 2 * cosine)
    top_a = CoverNode(a, np.arange(len(a)), a[0])
    top_b = top_a if b is None else CoverNode(b, np.arange(len(b)), b[0])
    found, waiting = [], [(top_a, top_b)]
    while waiting:
        x, y = waiting.pop()
        apart = np.sqrt(max(0.0, 2 - 2 * float(x.centre @ y.centre)))
        if apart - x.radius - y.radius > reach + _SLACK:
            continue
        if apart + x.radius + y.radius < reach - _SLACK:
            i, j = np.repeat(x.rows, len(y.rows)), np.tile(y.rows, len(x.rows))
        elif x is y and x.children:
            waiting += [(p, q) for k, p in enumerate(x.children) for q in x.children[k:]]
            continue
        elif x is not y and (x.children or y.children):
            if x.children and (x.radius >= y.radius or not y.children):
                waiting += [(p, y) for p in x.children]
            else:
                waiting += [(x, q) for q in y.children]
            continue
        else:
            i, j = np.nonzero(x.vectors[x.rows] @ y.vectors[y.rows].T >= cosine)
            i, j = x.rows[i], y.rows[j]
        if x is y:
            i, j = i[i < j], j[i < j]
        found.append((i, j))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *(f[k] for f in found)]) for k in (0, 1))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest connected place for each of ``n`` places."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def vector_groups(vectors: DataFrame, cosine: float = 0.9, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Links and groups of vectors (``vec_id``, ``embedding``) by cosine.

    Returns one row per vector: vec_id, n_links (other rows linked with it), component_id (the
    smallest vec_id reachable by links) and kept (whether that is its own).  Unusable vectors
    (see :func:`unit_rows`) link with nothing.  Repeated rows are vectors of their own.
    """
    spark, folder = vectors.sparkSession, shared_dir(vectors.sparkSession, "vectors")
    vectors.select("vec_id", "embedding", F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # pivots are the top of the cover tree: a bounded sample that only sets where vectors meet
    wanted = min(MOST_PIVOTS, max(1, rows.count() // block_vectors))
    sample = rows.orderBy(F.xxhash64("row")).limit(4 * wanted).select("embedding").toArrow()
    pivots = unit_rows(sample.column(0).combine_chunks())[0][:wanted] if sample.num_rows else np.zeros((0, 0))
    if not len(pivots):
        pivots = np.ones((1, 1))

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, kept = unit_rows(batch.column("embedding"))
            near = _dots(unit, pivots)
            home = near.argmax(1) if len(unit) else np.zeros(0, np.int64)
            away = np.sqrt(np.maximum(0, 2 - 2 * near[np.arange(len(unit)), home]))
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(kept)), pa.array(home, pa.int64()), pa.array(away)], ["row", "cell", "away"])

    cells = rows.mapInArrow(homes, "row long, cell long, away double").groupBy("cell").agg(F.max("away"), F.count("*")).collect()
    radius, blocks = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for cell, away, n in cells:  # at most one per pivot
        radius[cell], blocks[cell] = away, -(-n // block_vectors)
    first = np.cumsum(blocks) - blocks
    reach = np.sqrt(2 - 2 * cosine)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                unit, kept = unit_rows(part.column("embedding"))
                if not len(unit):
                    continue
                near = _dots(unit, pivots)
                home, names = near.argmax(1), part.column("row").to_numpy()[kept]
                own = first[home] + names % blocks[home]
                vector, cell = np.nonzero(np.sqrt(np.maximum(0, 2 - 2 * near)) <= radius + reach + _SLACK)
                times = blocks[cell]
                vector = np.repeat(vector, times)
                other = np.repeat(first[cell] - (np.cumsum(times) - times), times) + np.arange(len(vector))
                data = pa.array([v.tobytes() for v in unit], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[vector]), pa.array(own[vector]), pa.array(np.minimum(own[vector], other)), pa.array(np.maximum(own[vector], other)), data.take(pa.array(vector))],
                    ["row", "own", "low", "high", "vector"])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("own", "ascending"), ("row", "ascending")])
        names, own = table.column("row").to_numpy(), table.column("own").to_numpy()
        data = [np.frombuffer(v) for v in table.column("vector").to_pylist()]
        unit = np.zeros((len(data), max(map(len, data))))
        for k, v in enumerate(data):
            unit[k, :len(v)] = v
        n = int((own == own[0]).sum())
        within = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        if n == len(unit) and not within:
            i = j = np.zeros(0, np.int64)
        else:
            i, j = cover_links(unit[:n], None if within else unit[n:], cosine)
            j = j if within else j + n
        counts = np.bincount(np.concatenate((i, j)), minlength=len(unit))
        root, some = _roots(len(unit), i, j), counts > 0
        return pa.table({"row": names[some], "n": counts[some].astype(np.int64), "root": names[root[some]]})

    pairs = rows.mapInArrow(meet, "row long, own long, low long, high long, vector binary").groupBy("low", "high")
    pairs.applyInArrow(link, "row long, n long, root long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row")
    linked = rows.select("row", "vec_id").join(groups, "row")
    # joined on one column more than grouped, so that a very large group can be split
    heads = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"), F.lit(1).alias("one"))
    linked = linked.withColumn("one", F.lit(1)).join(heads, ["component", "one"]).select("row", "component_id")
    found = rows.select("row", "vec_id").join(counts, "row", "left").join(linked, "row", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _dots(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Cosines with all pivots; missing places count as zero."""
    width = min(unit.shape[1], pivots.shape[1])
    return unit[:, :width] @ pivots[:, :width].T


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
