"""Whitened embeddings: centred, turned to their main directions, each of variance one.

The covariance of two dimensions comes from variances alone: that of their sum less those of both
is twice the covariance.  So Spark sums squares, of every dimension and of every sum of two, on
whole numbers and thus exactly; the driver gets one number for each pair of dimensions, whatever
the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm.text_bytes import map_rows

#: An entry c becomes the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 1024, 100_000
#: Entries beyond this have no exact whole number and count as not finite.
_LARGEST = 2.0 ** 52 / STEPS

ADDED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Fit:
    """Number of vectors, each dimension's mean as ``middle + left / n``, and the components in rows with their variances."""

    n: int
    middle: list[int]
    left: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """n times each entry less the sum of its dimension: exact, in Python numbers where 64 bits are too few."""
        near = _wide(whole - np.array(self.middle), self.n)
        return near * self.n - np.array(self.left, near.dtype)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        """One column per component; null (NaN) where the vectors do not vary."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return (centred / self.n).astype(float) @ self.components.T / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)


def _wide(whole: np.ndarray, factor: int) -> np.ndarray:
    """The same numbers in a type that holds the squares of ``factor`` times them, summed over a row."""
    largest = (int(np.abs(whole).max(initial=0)) + 1) * 2 * factor
    return whole if largest * largest * max(whole.shape[1], 1) < 2 ** 63 else whole.astype(object)


def _whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows whose vector has only finite entries, their lengths, and all their entries as whole numbers."""
    column = column.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.fill_null(column.flatten(), float("nan")).to_numpy(zero_copy_only=False)
    bad = np.repeat(np.arange(len(lengths)), lengths)[~(np.abs(entries) <= _LARGEST)]
    good = np.asarray(column.is_valid()) & (lengths > 0)
    good[bad] = False
    return np.flatnonzero(good), lengths[good], (np.floor(entries[np.repeat(good, lengths)] * STEPS) + SHIFT).astype(np.int64)


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        _, lengths, entries = _whole_numbers(batch.column(0))
        at = np.repeat(lengths == width, lengths)
        if at.any():
            yield entries[at].reshape(-1, width)


def _summed(vectors: DataFrame, schema: str, keys: list[str], sums: Callable[[Iterator[pa.RecordBatch]], dict[tuple, int]]) -> list:
    """Add up what ``sums`` finds in each task, by its keys; totals may pass 64 bits."""
    names = [*keys, "total"]

    def rows(batches):
        found = sums(batches)
        columns = zip(*((*key, str(total)) for key, total in found.items()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if name == "total" else pa.int32()) for name, c in zip(names, columns)], names)

    return vectors.mapInArrow(rows, schema).groupBy(*keys).agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")).collect()


def fit(vectors: DataFrame, most: int) -> Fit | None:
    """Learn the components of the only column of ``vectors``; None if it holds no usable vector."""
    def first_sums(batches):
        found = {}
        for batch in batches:
            _, lengths, entries = _whole_numbers(batch.column(0))
            for width in np.unique(lengths).tolist():
                some = entries[np.repeat(lengths == width, lengths)].reshape(-1, width)
                sums = (some.astype(object) if np.abs(some).max() > 2 ** 40 else some).sum(0)
                for place, total in enumerate([len(some), *sums]):
                    found[width, place] = found.get((width, place), 0) + int(total)
        return found

    # by length and dimension; place 0 counts the vectors
    sums = {(x["width"], x["place"]): int(x["total"]) for x in _summed(vectors, "width int, place int, total string", ["width", "place"], first_sums)}
    if not sums:
        return None
    n, width = max((total, width) for (width, place), total in sums.items() if place == 0)
    sums = [sums[width, place] for place in range(1, width + 1)]
    middle = [round(s / n) for s in sums]

    def squares(batches):
        found = {}
        for some in _matrices(batches, width):
            some = _wide(some - np.array(middle), int(len(some) ** 0.5) + 1)
            for i in range(width):
                # a dimension with itself, then its sum with each later one
                pairs = np.concatenate([some[:, i:i + 1], some[:, i:i + 1] + some[:, i + 1:]], 1)
                for j, total in enumerate((pairs * pairs).sum(0).tolist(), i):
                    found[i, j] = found.get((i, j), 0) + total
        return found

    total = {(x["i"], x["j"]): int(x["total"]) for x in _summed(vectors, "i int, j int, total string", ["i", "j"], squares)}
    # the middle is a whole number next to the mean; what is left of the mean goes off here
    left = [s - n * m for s, m in zip(sums, middle)]
    variance = lambda i, j: n * total[i, j] - (left[i] + (left[j] if i != j else 0)) ** 2
    covariance = np.zeros((width, width))
    for i, j in total:
        twice = 2 * variance(i, i) if i == j else variance(i, j) - variance(i, i) - variance(j, j)
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:most], directions.T[::-1][:most]
    whole = float(np.trace(covariance))
    return Fit(n, middle, left, np.ascontiguousarray(directions), np.where(values > width * np.finfo(float).eps * whole, values, 0.0), whole)


def _identity_error(vectors: DataFrame, fitted: Fit) -> float | None:
    """Largest entry by which the whitened vectors' covariance, taken anew from them, differs from one."""
    varying = fitted.variances > 0

    def products(batches):
        total = np.zeros((len(varying), len(varying) + 1))
        for some in _matrices(batches, len(fitted.middle)):
            white = np.nan_to_num(fitted.whitened(fitted.centred(some)))
            total += white.T @ np.column_stack([white, np.ones(len(white))])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    rows = vectors.mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    total = np.array([x["total"] for x in rows]).reshape(len(varying), -1) / fitted.n
    error = np.abs(total[:, :-1] - np.outer(total[:, -1], total[:, -1]) - np.eye(len(varying)))[np.ix_(varying, varying)]
    return float(error.max()) if error.size else None


def whiten(table: DataFrame, column: str = "embedding", carry: list[str] | None = None, most: int = 8) -> DataFrame:
    """Whiten the vectors in ``column``, one row per vector and component up to ``most``.

    Returns the columns in ``carry`` (by default all others), then component (from 1, by falling
    variance), n (vectors used), deviation (sum over dimensions of the squared difference of n times
    the entry and the dimension's sum; null beyond 64 bits), whitened, explained (the component's
    share of all variance) and identity_error (the largest entry by which the whitened vectors'
    covariance differs from one).  These replace columns of their names.

    Rows are left out whose vector is null, empty, holds a null, a NaN or an infinite entry, or has
    another length than most.  Repeated rows count each time.  Where the vectors do not vary,
    whitened is null, and so is explained if they are all equal.
    """
    vectors = table.select(F.col(f"`{column}`").alias("vector"))
    added = T.StructType.fromDDL(ADDED)
    carry = [c for c in (table.columns if carry is None else carry) if c != column and c not in added.names]
    carried = table.select(*(F.col(f"`{c}`") for c in carry))
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in carried.schema), *added])
    fitted = fit(vectors, most)
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)
    error, k = _identity_error(vectors, fitted), len(fitted.variances)
    explained = fitted.variances / fitted.total if fitted.total else np.full(k, np.nan)

    def rows(batches):
        for batch in batches:
            at, lengths, entries = _whole_numbers(batch.column(0))
            right = lengths == len(fitted.middle)
            centred = fitted.centred(entries[np.repeat(right, lengths)].reshape(-1, len(fitted.middle)))
            deviation = [x if x < 2 ** 63 else None for x in (centred * centred).sum(1).tolist()]
            n, again = len(deviation), np.repeat(at[right], k)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).take(pa.array(again)) for i in range(1, batch.num_columns)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)), pa.array(np.full(n * k, fitted.n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(n), k))),
                pa.array(fitted.whitened(centred).ravel(), from_pandas=True), pa.array(np.tile(explained, n), from_pandas=True),
                pa.array([error] * (n * k), pa.float64())], [*carry, *added.names])

    return map_rows(table.select(F.col(f"`{column}`").alias("_vector"), *(F.col(f"`{c}`") for c in carry)), rows, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), carry=["vec_id"])
