"""Tell the language of texts word by word with a linear-chain conditional random field.

A word's features are its letter groups of two to four, with marks at its ends so that endings
and beginnings count as such, and the word itself, which makes a lexicon.  Learned transitions
link neighbouring words, and forward-backward gives each word's chance of each language.  Texts
that switch languages are thus labelled in their parts; a text's language is the one with the
largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm.text_bytes import SMALL_SLICE_BYTES, map_rows, mix, segment_hashes, texts_in_slices, word_spans
from kontor.llm.word_model import fold

UNKNOWN = "und"
#: The model is fitted on at most so many labelled documents of each language, and of each on a
#: run of so many words.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 500, 96
CHAIN_WORDS = 64
_FEATURES = 1 << 17
_GROUPS = (2, 3, 4)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # by feature and language
    transitions: np.ndarray  # from language, to language


def word_features(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, those of one word together, and where each word's begin."""
    sizes = lengths + 2  # with a mark at each end
    ends = np.cumsum(sizes)
    begins = ends - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
    last = np.repeat(sizes - 1, sizes)
    inside = (place > 0) & (place < last)
    letters = np.ones(len(place), np.uint64)
    letters[inside] = text[(np.repeat(starts, sizes) + place - 1)[inside]]
    word = np.repeat(np.arange(len(starts)), sizes)
    keys, owners = [], []
    group = letters.copy()
    for n in range(2, max(_GROUPS) + 1):
        group = (group[:-1] << np.uint64(8)) | letters[n - 1:]
        whole = place[:len(group)] + n - 1 <= last[:len(group)]
        keys.append(group[whole] + np.uint64(n << 40))
        owners.append(word[:len(group)][whole])
    whole = np.add.reduceat(mix(letters + (place.astype(np.uint64) << np.uint64(8))), begins) if len(begins) else np.zeros(0, np.uint64)
    keys.append(whole)
    owners.append(np.arange(len(starts)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    features = (mix(np.concatenate(keys)) & np.uint64(_FEATURES - 1)).astype(np.int64)[order]
    return features, np.searchsorted(owner[order], np.arange(len(starts)))


def label_chances(scores: np.ndarray, transitions: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: scores (chain, word, language), real (chain, word).

    Returns each word's chance of each language, and the expected transitions of all chains.
    Padding words, which come last, carry the state on and count for nothing.
    """
    chains, n, languages = scores.shape
    seen = np.exp(scores - scores.max(2, keepdims=True)) * real[..., None] + ~real[..., None]
    step = np.exp(transitions)
    ahead, back = np.empty_like(seen), np.empty_like(seen)
    ahead[:, 0] = seen[:, 0] / seen[:, 0].sum(1, keepdims=True)
    for t in range(1, n):
        a = np.where(real[:, t, None], (ahead[:, t - 1] @ step) * seen[:, t], ahead[:, t - 1])
        ahead[:, t] = a / a.sum(1, keepdims=True)
    back[:, -1] = 1.0 / languages
    moves = np.zeros((languages, languages))
    for t in range(n - 2, -1, -1):
        later = seen[:, t + 1] * back[:, t + 1]
        b = np.where(real[:, t + 1, None], later @ step.T, back[:, t + 1])
        pair = ahead[:, t, :, None] * step * later[:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        moves += pair[real[:, t + 1]].sum(0)
        back[:, t] = b / b.sum(1, keepdims=True)
    chance = ahead * back
    return chance / chance.sum(2, keepdims=True), moves


def fit(runs: list[tuple[str, str]], rounds: int = 8, batch: int = 64) -> LanguageModel:
    """Learn from (language, words) runs, whose pieces are joined to chains that switch language.

    The order of the pieces is random but fixed, so equal runs give an equal model.
    """
    languages = tuple(sorted({lang for lang, _ in runs}))
    weights, transitions = np.zeros((_FEATURES, len(languages))), np.zeros((len(languages),) * 2)
    rng = np.random.default_rng(0)
    pieces = []
    for lang, words in sorted(runs):
        words = words.split(" ")
        for at in range(0, len(words), 16):
            pieces.append([(w, languages.index(lang)) for w in words[at:at + 16] if w])
    labelled = [pair for k in rng.permutation(len(pieces)) for pair in pieces[k]]
    labelled = labelled[:max(1, len(labelled) // CHAIN_WORDS) * CHAIN_WORDS]
    if len(languages) < 2 or len(labelled) < CHAIN_WORDS:
        return LanguageModel(languages, weights, transitions)
    labels = np.array([k for _, k in labelled]).reshape(-1, CHAIN_WORDS)
    steps = [np.zeros_like(weights), np.zeros_like(transitions)]
    for turn in range(rounds):
        for own in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            words = [labelled[c * CHAIN_WORDS + t][0] for c in own for t in range(CHAIN_WORDS)]
            (_, _, text, offsets), = texts_in_slices(pa.array([" ".join(words)]), 1 << 40)
            text, starts, lengths, _ = word_spans(text, offsets)
            features, begins = word_features(text, starts, lengths)
            scores = np.add.reduceat(weights[features], begins).reshape(len(own), CHAIN_WORDS, -1)
            chance, moves = label_chances(scores, transitions, np.ones(scores.shape[:2], bool))
            truth = np.eye(len(languages))[labels[own]]
            error = np.repeat((truth - chance).reshape(-1, len(languages)), np.diff(np.append(begins, len(features))), axis=0)
            slope = np.stack([np.bincount(features, error[:, k], _FEATURES) for k in range(len(languages))], 1) - 1e-3 * weights
            true_moves = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])
            for values, gradient, sums in ((weights, slope, steps[0]), (transitions, true_moves - moves, steps[1])):
                sums += gradient ** 2
                values += 0.2 * gradient / np.sqrt(sums + 1e-6)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of documents with ``text`` and ``lang``.

    Of each language those with the smallest hashes are taken, and a run of words from a place in
    them that the hash fixes.  Rows without text or language teach nothing.  Hashes are first
    counted by their number of binary digits; few rows of a language have so few digits that they
    can be among the smallest, and only these meet in one task.
    """
    key = F.xxhash64("doc_id", "lang").bitwiseAND(F.lit((1 << 63) - 1))
    digits = F.length(F.bin("key"))
    known = docs.where("lang is not null and text is not null").select("lang", "text", key.alias("key"))
    sizes = known.groupBy("lang", digits.alias("digits")).agg(F.approx_count_distinct("key").alias("n"))
    below = F.sum("n").over(Window.partitionBy("lang").orderBy("digits"))
    enough = F.when(F.col("below") >= 2 * SAMPLE_DOCUMENTS, F.col("digits"))  # twice, as the counts are estimates
    bounds = sizes.withColumn("below", below).groupBy("lang").agg(F.coalesce(F.min(enough), F.lit(63)).alias("most"))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.pmod("key", F.greatest(F.lit(1), F.size("words") - SAMPLE_WORDS)).cast("int") + 1
    near = known.join(F.broadcast(bounds), "lang").where(digits <= F.col("most")).select("lang", "key", words.alias("words"))
    runs = near.select("lang", "key", F.concat_ws(" ", F.slice("words", start, SAMPLE_WORDS)).alias("run")).distinct()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("key", "run"))
    sample = runs.withColumn("turn", turn).where(F.col("turn") <= SAMPLE_DOCUMENTS)
    return fit([(r.lang, r.run) for r in sample.select("lang", "run").toLocalIterator()])


def _languages(column: pa.Array, model: LanguageModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Best language and its share of the words for each text; -1 without letters."""
    for _, _, text, offsets in texts_in_slices(column, SMALL_SLICE_BYTES):
        best, share = np.full(len(offsets) - 1, -1), np.zeros(len(offsets) - 1)
        if len(text) and model.languages:
            text, starts, lengths, counts = word_spans(text, offsets)
            letter = np.concatenate(([0], np.cumsum((text >= 97) & (text <= 122) | (text >= 128))))
            spelled = letter[starts + lengths] > letter[starts]
            row = np.repeat(np.arange(len(counts)), counts)[spelled]
            starts, lengths = starts[spelled], lengths[spelled]
            counts = np.bincount(row, minlength=len(counts))
            if len(row):
                _, first, back = np.unique(segment_hashes(text, starts, lengths), return_index=True, return_inverse=True)
                features, begins = word_features(text, starts[first], lengths[first])  # each word once
                scores = np.add.reduceat(model.weights[features], begins)[back]
                at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                chains = -(-counts // CHAIN_WORDS)
                chain = np.repeat(np.cumsum(chains) - chains, counts) + at // CHAIN_WORDS
                padded = np.zeros((int(chains.sum()), CHAIN_WORDS, scores.shape[1]))
                real = np.zeros(padded.shape[:2], bool)
                padded[chain, at % CHAIN_WORDS], real[chain, at % CHAIN_WORDS] = scores, True
                chance = label_chances(padded, model.transitions, real)[0][chain, at % CHAIN_WORDS]
                total = np.stack([np.bincount(row, chance[:, k], len(counts)) for k in range(chance.shape[1])], 1)
                some = counts > 0
                best[some] = total[some].argmax(1)
                share[some] = np.clip(total[some].max(1) / counts[some], 0, 1)
        yield best, share


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to documents with a ``text``, replacing columns of these names.

    ``score`` is the language's share of the words, by their chances.  A text that is null or has
    no letter gets ``und`` and 0, as does every text if the model has learned no language.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    names = np.array([*model.languages, UNKNOWN], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_languages(batch.column("text"), model))
            if found:
                best, share = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(share)], schema.names)

    labelled = map_rows(docs, label, schema)
    spelled = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return labelled.withColumns({"lang_pred": F.when(spelled, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(spelled, F.col("score")).otherwise(0.0)})


def labelled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents by a model that has seen two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where(fold("doc_id", 3) != 1))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
