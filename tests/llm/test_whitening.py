"""Whitening against exact fractions and numpy's covariance."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from kontor.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")


def test_covariance_is_exact_and_components_are_white(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 5
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), 8), (None, vectors[4].tolist(), None)]
    unusable = [(900, None, 1), (901, [], 1), (902, [None] + [1.0] * 5, 1), (903, [NAN] * 6, 1), (904, [INF] + [0.0] * 5, 1), (905, [1.0] * 5, 1), (906, [1e300] * 6, 1)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>, component int").repartition(4)
    got = whiten(table, most=4).toPandas()
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    assert len(got) == 4 * n and set(got.n) == {n}
    first = got[(got.vec_id == 17)].sort_values("component")
    assert set(first.deviation) == {sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[17], sums))}
    exact = [[Fraction(sum((n * int(a) - int(sums[i])) * (n * int(b) - int(sums[j])) for a, b in zip(x[:, i], x[:, j])), n ** 3) for j in range(6)] for i in range(6)]
    values, directions = np.linalg.eigh(np.array(exact, float))
    white = (x[17] - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(first.whitened), np.abs(white), atol=1e-9)
    assert np.allclose(first.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert 0 <= got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    wide = got[got.vec_id != 3].pivot_table(index="vec_id", columns="component", values="whitened")
    signs = np.sign(wide.loc[17].to_numpy()) * np.sign(white)
    assert np.allclose(wide.loc[20] * signs, (x[20] - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]), atol=1e-9)


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_large_entries_and_directions_without_variance(spark, scale):
    rows = [(i, [scale * (i % 3), scale, -2 * scale * (i % 3)], "x") for i in range(9)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, v array<double>, `a.b` string"), column="v").toPandas().set_index(["vec_id", "component"])
    assert len(got) == 27 and got.identity_error.max() < 1e-9
    assert np.allclose(got.whitened.xs(1, level=1).abs(), [abs((i % 3) - 1) / (2 / 3) ** 0.5 for i in range(9)])
    assert got.whitened.xs(3, level=1).isna().all() and np.allclose(got.explained.xs(1, level=1), 1)


def test_one_vector_equal_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    got = whiten(spark.createDataFrame([(1, [0.5, 0.25])] * 3, schema)).collect()
    assert len(got) == 6 and all(r.deviation == 0 and r.whitened is None and r.explained is None and r.identity_error is None for r in got)
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0
