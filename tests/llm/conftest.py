"""Small made-up documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéfghij", k=rng.randint(1, 9))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 120))) + rng.choice(["", ".", "\n", "  x"]) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows and repeated ids."""
    texts = made_up_texts(120)
    rows = [(i, t, "en", f"s{i % 5}", len(t)) for i, t in enumerate(texts)]
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, " \t\n ", None, "s1", 4), (None, "no id here", "en", None, 10),
             (203, "long words " * 30_000, "en", "s0", 330_000), (204, "x" * 70_000, "en", "s0", 70_000)]
    rows += [rows[3], rows[3], (4, "the id of another row", "en", "s2", 21), (205, texts[7], "en", "s9", 1), (206, texts[7].replace(" ", "\t "), "en", "s9", 1)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
