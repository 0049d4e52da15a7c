"""Vector links against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from kontor.llm.vector_links import cover_links, vector_groups
from tests.llm.test_shingle_join import groups


@pytest.mark.parametrize("scatter", [0.01, 0.2, 2.0])
def test_cover_links_are_all_links(scatter):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 5))
    unit = centres[rng.integers(0, 12, 900)] + scatter * rng.normal(size=(900, 5))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    want = np.argwhere(unit @ unit.T >= 0.95)
    i, j = cover_links(unit, None, 0.95)
    assert sorted((min(p), max(p)) for p in zip(i.tolist(), j.tolist())) == [tuple(p) for p in want.tolist() if p[0] < p[1]]
    i, j = cover_links(unit[:300], unit[300:], 0.95)
    assert sorted(zip(i.tolist(), (j + 300).tolist())) == [tuple(p) for p in want.tolist() if p[0] < 300 <= p[1]]


@pytest.mark.parametrize("block", [4096, 50])
def test_groups_equal_all_pairs(spark, block):
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(300, 8))
    unit[100:200] = unit[:100] + 0.15 * rng.normal(size=(100, 8))
    unit[200:260] = unit[0] + 0.2 * rng.normal(size=(60, 8))
    unit[290] = unit[3] * 1e-200
    rows = [(i, v.tolist()) for i, v in enumerate(unit)]
    rows += [(400, None), (401, []), (402, [0.0] * 8), (403, [None] + [1.0] * 7), (404, [float("nan")] * 8), (405, [float("inf")] * 8), (1, rows[1][1]), (1, rows[1][1])]
    usable = [k for k, (i, _) in enumerate(rows) if i < 400]
    v = np.array([rows[k][1] for k in usable])
    v /= np.abs(v).max(1)[:, None]
    v /= np.linalg.norm(v, axis=1)[:, None]
    links = [(usable[i], usable[j]) for i, j in np.argwhere(v @ v.T >= 0.9) if i != j]
    root = groups(range(len(rows)), links)
    want = []
    for k, (i, _) in enumerate(rows):
        low = min(rows[m][0] for m in root if root[m] == root[k])
        want.append((i, sum(a == k for a, _ in links), low, i == low))
    got = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), block_vectors=block).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
