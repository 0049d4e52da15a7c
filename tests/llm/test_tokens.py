"""Token ids, their files and packed sequences against the tokenizer called on whole texts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kontor.llm.packing import OpenSequences, pack, token_pieces
from kontor.llm.token_ids import TokenIds, tokenizer_file
from kontor.llm.token_store import decode_block, encode_block, stored_token_counts, write_token_files

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def whole(name):
    model = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_of_pieces_are_ids_of_the_text(name):
    rng = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "'", "'s", "'ll", ".", "5", " ", "̸", "=", "\x1c", "漢", "́", "\r\n", " ", "😀", "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + [None, "", "word " * 5000]
    want = whole(name)
    for row, end, ids, offsets in TokenIds(tokenizer_file(name)).encode(pa.array(texts)):
        for i in range(end - row):
            assert ids[offsets[i]:offsets[i + 1]].tolist() == want(texts[row + i]), texts[row + i]


def test_new_pieces_reach_the_tokenizer_in_bounded_runs():
    encoder, sizes = TokenIds(tokenizer_file(FILES[1])), []
    model = encoder._model

    class Noting:
        def encode_batch_fast(self, pieces, **options):
            sizes.append(len(pieces))
            return model.encode_batch_fast(pieces, **options)

    encoder._model = Noting()
    text = " ".join(f"w{i}" for i in range(30_000))
    (_, _, ids, _), = encoder.encode(pa.array([text]))
    assert ids.tolist() == whole(FILES[1])(text)
    assert sum(sizes) > 30_000 and max(sizes) < 10_000


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for top in (1, 2, 50_000, 2**32, 2**60, 2**63):
        for n in (0, 1, 59, 60, 61, 5000):
            ids = rng.integers(0, top, n, dtype=np.uint64)
            ids[rng.random(n) < 0.3] = 0
            words, escapes = encode_block(ids)
            assert (decode_block(words, escapes, n) == ids).all()


def test_files_hold_all_documents(odd_docs, odd_rows, no_docs, scratch):
    rows = stored_token_counts(write_token_files(odd_docs, f"{scratch}/a", tokenizer_file(FILES[0]))).collect()
    want = whole(FILES[0])
    counted = sorted((r[0] is not None, r[0] or 0, len(want(r[1])) + 1, zlib.crc32(np.array([*want(r[1]), 0], "<u4").tobytes())) for r in odd_rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in rows) == counted
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id if r.doc_id is not None else -1 for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(ids)
    assert stored_token_counts(write_token_files(no_docs, f"{scratch}/b", tokenizer_file(FILES[0]))).count() == 0


def test_packed_sequences_hold_every_token_once(odd_docs, odd_rows, no_docs):
    pieces = pack(token_pieces(odd_docs.withColumn("offset", F.lit("clash")), tokenizer_file(FILES[1]), 256), 256).collect()
    want = whole(FILES[1])
    tokens = sum(len(want(r[1])) + 1 for r in odd_rows)
    by_sequence = defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(p.length for p in pieces) == tokens
    long = sorted((p.piece, p.start, p.length) for p in pieces if p.doc_id == 203)
    assert all(n == 256 for _, _, n in long[:-1]) and [s for _, s, _ in long] == [256 * i for i in range(len(long))]
    assert pack(token_pieces(no_docs, tokenizer_file(FILES[1]))).count() == 0


def test_few_sequences_are_needed():
    rng = random.Random(3)
    sizes = [rng.randint(1, 2048) for _ in range(50_000)]
    bins = OpenSequences(2048, 4096)
    used = 1 + max(bins.place(n)[0] for n in sizes)
    assert used <= 1.02 * sum(sizes) / 2048
    few = OpenSequences(10, 1)  # the fuller one closes
    assert [few.place(n) for n in (6, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (2, 4)]
