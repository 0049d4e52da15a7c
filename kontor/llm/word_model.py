"""An interpolated modified Kneser-Ney model of word pairs, counted in Spark.

Tokens are blank-separated words, A-Z in lower case, and one end per text, which is also what
comes before the first word.  The model lies in the shared folder as sorted arrays of hashes and
numbers, which workers map into memory instead of loading:

* ``words-*``: hash and count of every word; a word's place in this order is its number,
* ``pairs-*``: pairs of numbers and their counts, dealt to shards,
* ``followers-*``: per word, how often it comes before another, how many of its followers were
  seen once, twice and more often, and how many different words it follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.shared_files import mapped, write_arrays
from kontor.llm.text_bytes import mix, texts_in_slices, word_hashes
from kontor.session import shared_dir

#: Hash of the end of a text; words' hashes are as likely to equal it as one another.
END = np.int64(0x2545F4914F6CDD1D)
#: Training tokens per shard of pairs, and words per range of followers.
SHARD_TOKENS, RANGE_WORDS = 1 << 23, 1 << 20
_HELD_PAIRS = 1 << 22


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all tokens with an end after each text, and tokens per text."""
    for _, _, text, offsets in texts_in_slices(column):
        words, counts = word_hashes(text, offsets) if len(text) else (np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64))
        ends = np.cumsum(counts + 1) - 1
        out = np.empty(len(words) + len(counts), np.int64)
        out[ends] = END
        inner = np.ones(len(out), bool)
        inner[ends] = False
        out[inner] = words.view(np.int64)
        yield out, counts + 1


def _before(tokens: np.ndarray, counts: np.ndarray, end) -> np.ndarray:
    """The token before each; before a text's first one comes an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(counts) - counts] = end
    return before


@dataclass(frozen=True)
class WordModel:
    """Where a model lies and its totals."""

    folder: str
    tokens: int
    words: tuple[tuple[int, int], ...]  # file number and distinct words of each file, in order
    shards: int
    discounts: tuple[float, ...]  # of pairs seen once, twice and more often
    lower_discounts: tuple[float, ...]  # the same of words by the different words they follow
    follows: int  # different pairs


class _Words:
    """Word numbers by hash, from mapped arrays."""

    def __init__(self, folder: str, files: tuple[tuple[int, int], ...]):
        self.hashes = [mapped(folder, f"words-{i:06d}", "hash") for i, _ in files]
        self.counts = [mapped(folder, f"words-{i:06d}", "count") for i, _ in files]
        self.first = np.array([h[0] for h in self.hashes], np.int64)
        self.start = np.cumsum([0, *(n for _, n in files)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of sorted hashes."""
        number, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        cuts = np.append(np.searchsorted(hashes, self.first), len(hashes))  # a file holds a range of hashes
        for k, known in enumerate(self.hashes):
            own = hashes[cuts[k]:cuts[k + 1]]
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = known[at] == own
            number[cuts[k]:cuts[k + 1]][hit] = at[hit] + self.start[k]
            count[cuts[k]:cuts[k + 1]][hit] = self.counts[k][at[hit]]
        return number, count


@lru_cache(maxsize=1)
def _words(folder: str, files: tuple[tuple[int, int], ...]) -> _Words:
    return _Words(folder, files)


def _numbered(tokens: np.ndarray, words: _Words) -> tuple[np.ndarray, np.ndarray]:
    unique, back = np.unique(tokens, return_inverse=True)
    number, count = words.find(unique)
    return number[back], count[back]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    """Shard of a pair.  It depends on both words, so a frequent word's pairs are spread."""
    return (mix(pairs) % np.uint64(shards)).astype(np.int64)


def _discounts(seen: dict[int, int]) -> tuple[float, ...]:
    """Discounts for counts of one, two and more from the numbers of items seen 1 to 4 times."""
    n = [max(1, seen.get(k, 0)) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(k - 0.05, max(0.05, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))


def train(texts: DataFrame, folder: str) -> WordModel:
    """Count words and pairs of all texts (``text``; null is empty) and store the model.

    Counts are summed in each task before they are dealt out.  No texts give an empty model.
    """
    spark, texts = texts.sparkSession, texts.select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _tokens(batch.column("text")):
                word, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    counted = texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{folder}/counted")

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches), pa.schema([("word", pa.int64()), ("n", pa.int64())]))
        if table.num_rows:
            part, n = TaskContext.get().partitionId(), table.column("n").to_numpy()
            write_arrays(folder, f"words-{part:06d}", hash=table.column("word").to_numpy(), count=n)
            yield pa.RecordBatch.from_pydict({"part": [part], "words": [len(n)], "tokens": [int(n.sum())]})

    ordered = spark.read.parquet(f"{folder}/counted").orderBy("word")
    ordered.mapInArrow(store_words, "part long, words long, tokens long").write.parquet(f"{folder}/words")
    parts = sorted(spark.read.parquet(f"{folder}/words").collect())  # one row per file
    files, tokens = tuple((p.part, p.words) for p in parts), sum(p.tokens for p in parts)
    if sum(n for _, n in files) >= 1 << 32:
        raise ValueError("more than 2**32 different words: word numbers would not fit a pair")
    shards = max(1, tokens // SHARD_TOKENS)
    _store_pairs(texts, folder, files, shards)
    stored = spark.read.parquet(f"{folder}/pairs")
    seen = {r.seen: r.n for r in stored.where("seen is not null").groupBy("seen").agg(F.sum("n").alias("n")).collect()}  # four rows
    follows = {r.seen: r.n for r in _store_followers(stored, folder, sum(n for _, n in files)).groupBy("seen").agg(F.sum("n").alias("n")).collect()}
    return WordModel(folder, tokens, files, shards, _discounts(seen), _discounts(follows), follows.get(0, 0))


def _store_pairs(texts: DataFrame, folder: str, files: tuple, shards: int) -> None:
    """Count pairs into shard files and note per range of words what the pairs say of them."""
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = _words(folder, files), [], 0

        def dealt() -> Iterator[pa.RecordBatch]:
            keys, counts = _summed(*(np.concatenate(c) for c in zip(*held)))
            shard = _shard(keys, shards)
            for s in np.unique(shard).tolist():
                own = shard == s
                yield pa.RecordBatch.from_pydict({"shard": [s], "pairs": [keys[own].tobytes()], "counts": [counts[own].astype(np.uint32).tobytes()]})

        for batch in batches:
            for tokens, counts in _tokens(batch.column("text")):
                end = words.find(np.array([END]))[0][0]
                number = _numbered(tokens, words)[0]
                pairs = (_before(number, counts, end).astype(np.uint64) << np.uint64(32)) | number.astype(np.uint64)
                held.append(np.unique(pairs, return_counts=True))
                size += len(held[-1][0])
                if size > _HELD_PAIRS:
                    yield from dealt()
                    held, size = [], 0
        if held:
            yield from dealt()

    def store_shard(table: pa.Table) -> pa.Table:
        name = f"pairs-{table.column('shard')[0].as_py():06d}"
        keys = np.concatenate([np.frombuffer(b, np.uint64) for b in table.column("pairs").to_pylist()])
        counts = np.concatenate([np.frombuffer(b, np.uint32) for b in table.column("counts").to_pylist()])
        keys, counts = _summed(keys, counts.astype(np.int64))
        write_arrays(folder, name, pair=keys, count=counts.astype(np.uint32))
        first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows = [(None, k, int((counts == k).sum()), None, None) for k in (1, 2, 3, 4)]
        at = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        before = np.stack([np.add.reduceat(v.astype(np.int64), at) for v in (counts, counts == 1, counts == 2, counts > 2)], 1)
        word, follows = np.unique(second, return_counts=True)
        for kind, names, values in (("before", first[at], before), ("after", word, follows[:, None])):
            ranges = names // RANGE_WORDS
            cuts = np.append(np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])), len(names))
            for a, b in zip(cuts, cuts[1:]):
                rows.append((int(ranges[a]), None, None, kind, names[a:b].astype(np.uint32).tobytes() + values[a:b].astype(np.uint32).tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["words", "seen", "n", "kind", "facts"])

    counted = texts.mapInArrow(count_pairs, "shard long, pairs binary, counts binary")
    counted.groupBy("shard").applyInArrow(store_shard, "words long, seen long, n long, kind string, facts binary").write.parquet(f"{folder}/pairs")


def _store_followers(stored: DataFrame, folder: str, vocabulary: int) -> DataFrame:
    """Write the facts of each range of words.

    Returns how many words follow 1, 2, 3 and 4 different words, and under 0 the different pairs.
    """
    def store_range(table: pa.Table) -> pa.Table:
        start = table.column("words")[0].as_py() * RANGE_WORDS
        facts = np.zeros((5, min(RANGE_WORDS, vocabulary - start)), np.int64)
        for kind, data in zip(table.column("kind").to_pylist(), table.column("facts").to_pylist()):
            width = 4 if kind == "before" else 1
            values = np.frombuffer(data, np.uint32)
            n = len(values) // (width + 1)
            rows = slice(0, 4) if kind == "before" else slice(4, 5)
            facts[rows, values[:n] - start] += values[n:].reshape(n, width).T
        write_arrays(folder, f"followers-{start // RANGE_WORDS:06d}", facts=facts)
        seen = [int(facts[4].sum()), *(int((facts[4] == k).sum()) for k in (1, 2, 3, 4))]
        return pa.table({"seen": pa.array(range(5), pa.int64()), "n": pa.array(seen, pa.int64())})

    ranges = stored.where("words is not null").groupBy("words").applyInArrow(store_range, "seen long, n long")
    ranges.write.parquet(f"{folder}/followers")
    return stored.sparkSession.read.parquet(f"{folder}/followers")


class _Scorer:
    """Probabilities of tokens from a model's mapped arrays."""

    def __init__(self, model: WordModel):
        self.model, folder = model, model.folder
        self.words = _Words(folder, model.words)
        self.vocabulary = int(self.words.start[-1])
        self.pairs = [(mapped(folder, f"pairs-{s:06d}", "pair"), mapped(folder, f"pairs-{s:06d}", "count")) for s in range(model.shards)] if model.tokens else []
        self.facts = [mapped(folder, f"followers-{r:06d}", "facts") for r in range(-(-self.vocabulary // RANGE_WORDS))]
        self.end = int(self.words.find(np.array([END]))[0][0]) if model.tokens else -1
        lower = np.array((0.0, *model.lower_discounts))
        taken = sum(float(lower[np.minimum(f[4], 3)].sum()) for f in self.facts)
        self.lower, self.spread = lower, taken / max(1, model.follows) / (self.vocabulary + 1)

    def _facts(self, number: np.ndarray) -> np.ndarray:
        out = np.zeros((5, len(number)), np.int64)
        for r, facts in enumerate(self.facts):
            own = np.flatnonzero((number >= 0) & (number // RANGE_WORDS == r))
            out[:, own] = facts[:, number[own] - r * RANGE_WORDS]
        return out

    def _pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        count = np.zeros(len(pairs), np.int64)
        shard = _shard(pairs, max(1, len(self.pairs)))
        for s, (known, counts) in enumerate(self.pairs):
            own = np.flatnonzero(shard == s)
            at = np.minimum(np.searchsorted(known, pairs[own]), len(known) - 1)
            count[own] = np.where(known[at] == pairs[own], counts[at], 0)
        return count

    def score(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Base-10 logarithm of each token's probability after the one before, and its count."""
        model = self.model
        unique, back = np.unique(tokens, return_inverse=True)
        number, seen = self.words.find(unique)
        facts = self._facts(number)
        # a word alone: by how many different words it follows; a part is spread over all words
        alone = self.spread + (facts[4] - self.lower[np.minimum(facts[4], 3)]) / max(1, model.follows) if model.follows else np.full(len(unique), 1.0)
        before = _before(number[back], counts, self.end)
        pairs = (before.astype(np.uint64) << np.uint64(32)) | (number[back] & 0xFFFFFFFF).astype(np.uint64)
        known = (before >= 0) & (number[back] >= 0)
        different, place = np.unique(pairs, return_inverse=True)
        count = np.where(known, self._pair_counts(different)[place], 0)
        place_before = np.where(before == self.end, len(unique), _before(back, counts, len(unique)))
        own = np.concatenate([facts, self._facts(np.array([self.end]))], 1)[:, place_before]
        discounts = np.array((0.0, *model.discounts))
        rest = discounts[1] * own[1] + discounts[2] * own[2] + discounts[3] * own[3]
        total = np.maximum(1, own[0])
        chance = np.where(own[0] > 0, (count - discounts[np.minimum(count, 3)] + rest * alone[back]) / total, alone[back])
        return np.log10(chance), seen[back]


@lru_cache(maxsize=1)
def _scorer(model: WordModel) -> _Scorer:
    return _Scorer(model)


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score texts (``doc_id``, ``text``; null is empty, which has its end only).

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (by
    word counts alone, one added to each) and score, both base-10 logarithms of the text's
    probability.  An empty model scores every token as the only one there is.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for tokens, counts in _tokens(batch.column("text")):
                logs, seen = scorer.score(tokens, counts)
                base = np.log10((seen + 1) / (model.tokens + scorer.vocabulary + 1))
                at = np.cumsum(counts) - counts
                for out, values in zip(columns, (counts, np.add.reduceat((seen > 0).astype(np.int64), at), np.add.reduceat(base, at), np.add.reduceat(logs, at))):
                    out.append(values)
            if columns[0]:
                n, known, base, logs = (pa.array(np.concatenate(c)) for c in columns)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, known, pa.array(np.full(len(n), model.tokens)), base, logs],
                                                 ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def fold(doc_id: Column | str, folds: int) -> Column:
    """Part from 0 to ``folds - 1`` to which a document belongs; null ids belong to part 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(fold("doc_id", 7) != 2), shared_dir(spark, "word-model"))
    scores = score(docs, model)
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *scores.columns[1:])
