"""Collocations against counting every phrase of every document in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kontor.llm.collocations import collocations


def best_phrases(docs, support, longest, most, inside):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        rows = []
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        for p, a in frequent.items():
            if any(100 * b >= inside * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["New", "York", "city", "the", "of", "é", "ñandú", "a b", "x" * 90, "-"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choices(words, range(10, 0, -1))[0] + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    return rows + [("en", None), (None, None), ("fr", ""), ("fr", " .\t,"), ("en", "new york city " * 5000), ("it", "once only here")]


@pytest.mark.parametrize("support, longest, most", [(10, 3, 2000), (3, 4, 7), (1, 2, 50)])
def test_equals_counting_all_phrases(spark, texts, support, longest, most):
    docs = spark.createDataFrame([(lang, text, "clash") for lang, text in texts], "lang string, text string, phrase string").repartition(5)
    got = collocations(docs, support, longest, most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == best_phrases(texts, support, longest, most, 50)


def test_scores_past_64_bits_are_exact(spark):
    from kontor.llm.collocations import _score
    rows = [(3_000_000_001, 3_000_000_007, 4_000_000_009), (7, 7, 7), (10, 3_000_000_000_000, 11)]
    got = [x.s for x in spark.createDataFrame(rows, "a long, l long, r long").select(_score("a", "l", "r").alias("s")).collect()]
    assert got == [1_000_000 * a * a // (l * r) for a, l, r in rows]


def test_no_documents(spark, no_docs):
    assert collocations(no_docs).count() == 0
