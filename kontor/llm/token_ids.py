"""Token ids of whole texts by a public tokenizer file, fast enough for a corpus.

Words repeat, so each worker remembers the ids of text pieces it has seen.  Texts are cut only
where the tokenizers' own split patterns always cut (between a letter and a blank, for
example), so the ids of the pieces, put together, are the ids of the text.  A special token of
the file that a text spells out, such as an end marker, is one piece and gets its one id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from kontor.llm.text_bytes import SMALL_SLICE_BYTES, release_memory, segment_hashes, texts_in_slices

#: Places in a worker's memory of pieces; a newer piece takes the place of an older one.
MEMORY_SLOTS = 1 << 21
#: Ids held for remembered pieces before the memory starts afresh.
MEMORY_IDS = 1 << 24
#: New pieces encoded at once.  The tokenizer's answer takes about a kilobyte for each.
NEW_PIECES = 1 << 13

_LETTER, _DIGIT, _MARK, _QUOTE, _SPACE, _BREAK, _OTHER = range(7)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _MARK
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[39] = _QUOTE
_KIND[32] = _SPACE
_KIND[9:14] = _BREAK
_CUT = np.zeros((7, 7), bool)
for _a, _b in [(_LETTER, _DIGIT), (_LETTER, _MARK), (_LETTER, _QUOTE), (_DIGIT, _LETTER), (_DIGIT, _MARK),
               (_DIGIT, _QUOTE), (_MARK, _LETTER), (_MARK, _DIGIT)]:
    _CUT[_a, _b] = True
_CUT[[_LETTER, _DIGIT, _MARK, _QUOTE], _SPACE] = True
_CUT[[_LETTER, _DIGIT, _MARK, _QUOTE], _BREAK] = True


class TokenIds:
    """Encodes text columns with one tokenizer file, with the ids that its library gives by default."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one Spark task has one core
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(path)
        added = self._model.get_added_tokens_decoder().values()
        if any(t.normalized or t.single_word or t.lstrip or t.rstrip for t in added):
            raise ValueError(f"{path} has added tokens that are not found by their exact text alone")
        self._added = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self._any_added = re.compile(b"|".join(map(re.escape, self._added)))
        self._forget()

    def _forget(self) -> None:
        self._hash = np.zeros(MEMORY_SLOTS, np.uint64)
        self._place = np.zeros(MEMORY_SLOTS, np.uint32)
        self._length = np.zeros(MEMORY_SLOTS, np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _keep(self, ids: np.ndarray) -> None:
        if self._used + len(ids) > len(self._ids):
            grown = np.zeros(2 * (self._used + len(ids)), np.uint32)
            grown[:self._used] = self._ids[:self._used]
            self._ids = grown
        self._ids[self._used:self._used + len(ids)] = ids
        self._used += len(ids)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Gives (first row, end row, ids of these rows, offsets of each row into the ids)."""
        for row, end, _, _ in texts_in_slices(column):
            found = []
            for _, _, text, offsets in texts_in_slices(column.slice(row, end - row), SMALL_SLICE_BYTES):
                if self._used > MEMORY_IDS:
                    self._forget()
                found.append(self._encode(text, offsets))
            ids, counts = (np.concatenate(part) for part in zip(*found))
            yield row, end, ids, np.concatenate(([0], np.cumsum(counts)))

    def rest(self) -> None:
        """Forget all pieces at the end of a task and give their memory back."""
        self._forget()
        release_memory()

    def _added_tokens(self, raw: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places of added tokens; one that begins in a text and ends in the next is none."""
        if not any(token in raw for token in self._added):
            return
        at = 0
        while found := self._any_added.search(raw, at):
            start, at = found.span()
            if offsets[np.searchsorted(offsets, start, "right")] < at:
                at = start + 1
            else:
                yield start, at

    def _encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(text):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        kind = _KIND[text]
        cut = np.ones(len(text), bool)
        cut[1:] = _CUT[kind[:-1], kind[1:]]
        # after a letter outside ASCII, a space begins a piece if plain text follows it
        plain = kind <= _QUOTE
        cut[1:-1] |= (kind[:-2] == _OTHER) & (kind[1:-1] == _SPACE) & plain[2:]
        # a line break on its own ends a piece
        cut[2:] |= plain[:-2] & (kind[1:-1] == _BREAK) & plain[2:]
        cut[offsets[:-1][offsets[:-1] < len(text)]] = True
        raw = text.tobytes()
        for start, end in self._added_tokens(raw, offsets):
            cut[start:end] = False
            cut[start] = cut[end:end + 1] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(text)))
        keys = segment_hashes(text, starts, lengths)
        slots = (keys & np.uint64(MEMORY_SLOTS - 1)).astype(np.int64)
        known = self._hash[slots] == keys
        place, length = self._place[slots].astype(np.int64), self._length[slots].astype(np.int64)
        missing = np.flatnonzero(~known)
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            places, sizes = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for k in range(0, len(at), NEW_PIECES):
                own = at[k:k + NEW_PIECES]
                pieces = [raw[s:s + n].decode("utf-8", "replace") for s, n in zip(starts[own].tolist(), lengths[own].tolist())]
                coded = [e.ids for e in self._model.encode_batch_fast(pieces, add_special_tokens=False)]
                counts = np.fromiter(map(len, coded), np.int64, len(coded))
                places[k:k + NEW_PIECES], sizes[k:k + NEW_PIECES] = self._used + np.cumsum(counts) - counts, counts
                self._keep(np.fromiter((i for ids in coded for i in ids), np.uint32, int(counts.sum())))
            to = slots[at]
            self._hash[to], self._place[to], self._length[to] = new, places, sizes
            place[missing], length[missing] = places[back], sizes[back]
        before = np.cumsum(length) - length
        ids = self._ids[np.repeat(place - before, length) + np.arange(int(length.sum()))]
        reached = np.append(before, len(ids))[np.searchsorted(starts, offsets)]
        return ids, np.diff(reached)


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of this Python worker, loaded once."""
    return TokenIds(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
