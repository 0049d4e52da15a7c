"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from kontor.llm.shingle_join import _forest, near_documents, near_groups, part_keys
from kontor.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text, words):
    found = WORD.findall((text or "").translate(LOWER))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def groups(nodes, pairs):
    root = {n: n for n in nodes}
    for a, b in pairs:
        a, b = root[a], root[b]
        root = {n: min(a, b) if r in (a, b) else r for n, r in root.items()}
    return root


def edited(rng, text, share):
    words = text.split(" ")
    for _ in range(rng.randint(0, max(1, int(share * len(words))))):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [rng.choice(words) + "x"] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent", "group"), [(3, 90, 1024), (5, 80, 16), (1, 80, 1024)])
def test_groups_equal_all_pairs(spark, odd_rows, words, percent, group):
    rng = random.Random(words)
    texts = [r[1] for r in odd_rows if r[0] is not None]
    texts += [edited(rng, t, 0.06) for t in texts[:60] for _ in range(6)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(14) for _ in range(4)]
    hub = texts[1]
    for _ in range(80):  # a chain of copies of copies
        hub = edited(rng, hub, 0.05)
        texts.append(hub)
    sets = [shingles(t, words) for t in texts]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)]
    want = groups(range(len(texts)), linked)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = near_groups(docs, words, percent, group).collect()
    assert len(rows) == len(texts) and len(linked) > 200
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in range(len(texts))}


def test_chance_brings_few_texts_together():
    rng = np.random.default_rng(1)
    shingles = np.unique(rng.integers(0, 1 << 64, 200000, np.uint64))
    sets = [np.sort(rng.choice(shingles, 120, replace=False)) for _ in range(1000)]
    keys, texts = np.unique(np.concatenate([np.unique(part_keys(s, 0.8)) for s in sets]), return_counts=True)
    assert (texts > 1).sum() < 200  # no two of the sets are similar
    for s in sets[:200]:
        near = np.sort(np.append(s[rng.permutation(120)[:108]], rng.integers(0, 1 << 64, 12, np.uint64)))
        assert np.intersect1d(part_keys(s, 0.8), part_keys(near, 0.8)).size


def test_very_short_texts_alone_in_a_batch(spark):
    docs = spark.createDataFrame([(0, "two words"), (1, "just three words")], "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert sorted(tuple(r) for r in near_groups(docs).collect()) == [(0, 1, 0), (1, 1, 1)]


def test_one_of_each_group_stays(odd_docs, odd_rows, no_docs):
    kept = near_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {200, 201, 202, None, 7} <= set(ids) and not {205, 206} & set(ids)
    assert near_documents(no_docs).count() == 0 and near_groups(no_docs).count() == 0


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(300, 500)] + [(7, rng.randrange(100)) for _ in range(90)] + [(rng.randrange(1000, 2000), rng.randrange(1000, 2000)) for _ in range(500)]
    want = groups({n for e in edges for n in e if e[0] != e[1]}, [e for e in edges if e[0] != e[1]])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_forest_connects_the_same_names_with_fewest_pairs():
    rng = np.random.default_rng(1)
    pairs = np.concatenate([rng.integers(-900, 900, (700, 2)), [[i, i + 1] for i in range(2000, 2400)]])
    found = _forest(pairs[pairs[:, 0] != pairs[:, 1]])
    nodes = set(pairs[pairs[:, 0] != pairs[:, 1]].ravel().tolist())
    want = groups(nodes, pairs.tolist())
    assert groups(nodes, found.tolist()) == want and len(found) == len(nodes) - len(set(want.values()))
    assert len(_forest(np.zeros((0, 2), np.int64))) == 0
