"""The word-pair model against a direct computation, and as a probability distribution."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from kontor.llm import word_model
from kontor.llm.word_model import score, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
END = None


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), END]


def direct(texts, model):
    """Probability of a word after another, by the textbook formula."""
    pairs, words = Counter(), Counter()
    for t in texts:
        pairs.update(zip([END, *tokens(t)], tokens(t)))
        words.update(tokens(t))
    follows, by_first = Counter(w for _, w in pairs), defaultdict(dict)
    for (v, w), n in pairs.items():
        by_first[v][w] = n
    cut, lower = (0, *model.discounts), (0, *model.lower_discounts)
    spread = sum(lower[min(3, n)] for n in follows.values()) / len(pairs) / (len(words) + 1)

    def chance(v, w):
        alone = (follows[w] - lower[min(3, follows[w])]) / len(pairs) + spread
        own = by_first.get(v)
        if not own:
            return alone
        n = own.get(w, 0)
        return (n - cut[min(3, n)] + sum(cut[min(3, k)] for k in own.values()) * alone) / sum(own.values())

    return chance, words


@pytest.mark.parametrize("shard", [1 << 23, 500])
def test_scores_equal_the_formula(spark, odd_docs, odd_rows, scratch, monkeypatch, shard):
    monkeypatch.setattr(word_model, "SHARD_TOKENS", shard)
    training = [r[1] for r in odd_rows if (r[0] or 0) % 3]
    model = train(odd_docs.where("coalesce(doc_id, 0) % 3 != 0"), scratch)
    chance, words = direct(training, model)
    assert sum(chance("aa", w) for w in words) + chance("aa", "never seen") == pytest.approx(1)
    first = next(iter(words))
    assert sum(chance(first, w) for w in words) + chance(first, "never seen") == pytest.approx(1)
    want = []
    for doc_id, text, *_ in odd_rows:
        own = tokens(text)
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in own)
        want.append((doc_id or -1, len(own), sum(words[w] > 0 for w in own), words.total(), base, sum(math.log10(chance(v, w)) for v, w in zip([END, *own], own))))
    got = sorted(((r[0] or -1), *r[1:]) for r in score(odd_docs, model).collect())
    for a, b in zip(got, sorted(want), strict=True):
        assert a == pytest.approx(b, rel=1e-9)


def test_no_texts(odd_docs, no_docs, scratch):
    assert score(odd_docs, train(no_docs, scratch + "/a")).count() == odd_docs.count()
    assert score(no_docs, train(odd_docs, scratch + "/b")).count() == 0
