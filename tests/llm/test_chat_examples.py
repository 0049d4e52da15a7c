"""Chat examples against the turns they were made from.  All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from kontor.llm.chat_examples import CLOSE, chat_examples, format_turns, plain, read_back, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, head string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    bits = ["### ", "</turn>", "\\", "\n", "assistant", "é😀", " ", "###", CLOSE, "$1"]
    texts = lambda: "".join(rng.choices(bits, k=rng.randint(0, 12)))
    out = [(c, t, rng.choice(["user", "assistant", "system"]), texts(), "clash") for c in range(60) for t in range(rng.randint(1, 9))]
    out += [(100, t, ["user", "assistant"][t % 2], f"turn {t}", None) for t in range(300)]
    return out + [(101, None, None, None, None), (102, 0, "### odd\nrole\\n</turn>", "x" * 200_000, None), (102, 1, "assistant", "", None), (None, 1, "assistant", "no id", None),
                  (103, 0, "user", "only asked", None), (104, 0, "assistant", "twice", None), (104, 0, "assistant", "twice", None)]


def by_conversation(rows):
    found = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def test_each_assistant_turn_is_an_example_after_all_turns_before_it(spark, rows):
    got = {}
    for r in chat_examples(format_turns(spark.createDataFrame(rows, SCHEMA).repartition(6))).collect():
        got.setdefault(r.conv_id, []).append(r)
    want = by_conversation(rows)
    assert got.keys() == want.keys()
    for conv_id, turns in want.items():
        ends = [i + 1 for i, (role, _) in enumerate(turns) if role == "assistant"]
        rest = [len(turns)] if turns[-1][0] != "assistant" else []
        assert [r.example for r in got[conv_id]] == list(range(1, len(ends + rest) + 1))
        for r, end in zip(got[conv_id], ends + rest):
            assert list(read_turns(r.text)) == turns[:end]
            trained = None if r.loss_start is None else plain(r.text[r.loss_start:r.loss_start + r.loss_chars])
            assert trained == (turns[end - 1][1] if end in ends else None)


def test_read_back(spark, rows):
    examples = chat_examples(format_turns(spark.createDataFrame(rows, SCHEMA)))
    got = {r.conv_id: r for r in read_back(examples).collect()}
    want = by_conversation(rows)
    assert got.keys() == want.keys()
    for conv_id, turns in want.items():
        r, loss = got[conv_id], "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.formatted_chars >= sum(len(text) for _, text in turns)


def test_no_conversations(spark):
    examples = chat_examples(format_turns(spark.createDataFrame([], SCHEMA)))
    assert examples.count() == 0 and read_back(examples).count() == 0
