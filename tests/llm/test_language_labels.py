"""Language labels: the chain's arithmetic, mixed texts and held-out accuracy."""

from __future__ import annotations

import itertools
import os

import numpy as np

from kontor.llm.language_labels import fit, label_chances, label_languages, labelled_documents


def test_chances_equal_summing_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    want, total = np.zeros((4, 3)), 0.0
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, k in enumerate(path):
            want[t, k] += weight
    padded = np.concatenate([scores, rng.normal(size=(1, 2, 3))], 1)
    chance, expected = label_chances(padded, moves, np.array([[True] * 4 + [False] * 2]))
    assert np.allclose(chance[0, :4], want / total) and np.isclose(expected.sum(), 3)


def test_words_of_made_up_languages(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    make = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))
    model = fit([("xx", make("abcdé", 90)) for _ in range(40)] + [("yy", make("uvwxy", 90)) for _ in range(40)])
    texts = [make("abcdé", 30), make("uvwxy", 30), make("abcdé", 60) + " " + make("uvwxy", 30), None, "", "12 3.4 ++", "é"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(7)] == ["xx", "yy", "xx", "und", "und", "und", "xx"]
    assert rows[0].score > 0.99 and 0.6 < rows[2].score < 0.72 and rows[3].score == 0
    assert label_languages(odd_docs, model).count() == odd_docs.count() and label_languages(no_docs, model).count() == 0
    assert {r.lang_pred for r in label_languages(odd_docs, fit([])).collect()} == {"und"}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if r.lang}
    rows = [r for r in labelled_documents(spark, folder).collect() if r.held_out and r.doc_id in truth]
    right = sum(truth[r.doc_id] == r.lang_pred for r in rows)
    assert right >= 0.95 * len(rows)
