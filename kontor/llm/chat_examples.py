"""Training examples from conversations: every assistant turn once, after all turns before it.

An example is the whole conversation up to one assistant turn, and only that turn's text is
trainable.  Stored, a conversation takes no more room than its turns: each turn is formatted once,
and examples are put together while they are read, one at a time.

The template marks a turn as ``### role``, a line break, the text and ``</turn>`` on a line of its
own.  Where a text holds one of these marks itself, a backslash before it tells it apart; reading
takes off exactly that backslash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "### ", "\n</turn>\n"
TRAINED = "assistant"
_MARK = "(### |</turn>)"
#: Characters of examples that a task hands on at once.
_BATCH_CHARS = 1 << 22


def escaped(text: Column | str) -> Column:
    """The text with a backslash before every mark of the template."""
    return F.regexp_replace(text, _MARK, r"\\$1")


def plain(text: str) -> str:
    """The text as it was before :func:`escaped`."""
    return re.sub(r"\\" + _MARK, r"\1", text)


def format_turns(conversations: DataFrame) -> DataFrame:
    """Format each turn (conv_id, turn, role, text) by the template, in any order.

    Returns conv_id, turn, ``head`` (the role's line), ``body`` (the escaped text) and ``trained``.
    A null role or text is empty; other columns are left out.  A line break in a role is written
    as ``\\n``.
    """
    role = F.regexp_replace(F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), r"\\", r"\\\\"), "\n", r"\\n")
    return conversations.select("conv_id", "turn", F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"),
                                escaped(F.coalesce("text", F.lit(""))).alias("body"), F.coalesce(F.col("role") == TRAINED, F.lit(False)).alias("trained"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    for turn in text.split(CLOSE)[:-1]:
        role, body = turn[len(OPEN):].split("\n", 1)
        yield plain(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), plain(body)


def chat_examples(turns: DataFrame) -> DataFrame:
    """Put together the examples of formatted turns.

    Returns conv_id, example (from 1), text, loss_start and loss_chars: the trainable characters of
    the text.  Turns after the last assistant turn make one more example without a loss_start, so
    that nothing is lost.  The examples of a conversation follow each other in one partition.
    Turns come by number, those without one last; equal numbers by role and text.

    A task holds one example at a time, not a conversation's examples together.
    """
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("example int, text string, loss_start long, loss_chars long")])

    def batches_of_examples(batches):
        for first in batches:
            types = [first.schema.field(0).type, pa.int32(), pa.string(), pa.int64(), pa.int64()]
            packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], schema.names)
            rows, chars = [], 0
            for row in _examples(chain([first], batches)):
                rows.append(row)
                chars += len(row[2])
                if chars >= _BATCH_CHARS:
                    yield packed(rows)
                    rows, chars = [], 0
            if rows:
                yield packed(rows)

    ordered = turns.select("conv_id", "head", "body", "trained", "turn").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "head", "body")
    return ordered.drop("turn").mapInArrow(batches_of_examples, schema)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    conversation, example, text, unread = object(), 0, "", False
    for batch in batches:
        for conv_id, head, body, trained in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conversation:
                if unread:
                    yield conversation, example + 1, text, None, 0
                conversation, example, text = conv_id, 0, ""
            start = len(text) + len(head)
            text += head + body + CLOSE
            if trained:
                example += 1
                yield conversation, example, text, start, len(body)
            unread = not trained
    if unread:
        yield conversation, example + 1, text, None, 0


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of :func:`chat_examples` hold, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars and loss_sha256 (the trainable texts one after the other) and formatted_chars (of
    all examples).  Digests are lowercase hex.
    """
    schema = T.StructType([examples.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def digests(batches):
        seen = None
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                conv_id, example, text, start, chars = (column[i].as_py() for column in batch.columns)
                if example == 1:
                    done += [seen] if seen else []
                    seen = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    known = 0
                for role, body in read_turns(text[known:]):
                    seen[1] += 1
                    seen[2].update(f"{role}\n{body}\n".encode())
                if start is not None:
                    loss = plain(text[start:start + chars])
                    seen[3] += len(loss)
                    seen[4].update(loss.encode())
                known = len(text)
                seen[5] += known
            if done:
                yield packed(done, batch.schema.field(0).type)
        if seen:
            yield packed([seen], batch.schema.field(0).type)

    def packed(rows, conv_arrow):
        ids, turns, texts, chars, losses, formatted = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, conv_arrow), pa.array(turns), pa.array([x.hexdigest() for x in texts]),
                                           pa.array(chars), pa.array([x.hexdigest() for x in losses]), pa.array(formatted)], schema.names)

    return examples.mapInArrow(digests, schema)
