"""Word-based language identification with character n-gram backoff for unknown words.

Implements HeLI (Jauhiainen, Linden and Jauhiainen, VarDial 2016). A word in any language's
vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is scored by
its longest known n-grams. A text's score is the mean over all its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, struct

from waylake.llm import arrays
from waylake.llm.frames import (
    map_texts,
    most_frequent,
    checkpoint_and_release_shuffle,
    broadcast_with_code,
)
from waylake.llm.words import LETTERS, count_words, folding_table, split_words
from waylake.operators.salting import lookup_join

UNDETERMINED = "und"
# A feature's order is its n-gram length, or this sentinel for a whole word.
_WORD_ORDER = 0


class _Frequencies(NamedTuple):
    """Features of one order, sorted by hash, with one entry per observed (feature, language) pair.

    A gain is the log frequency minus the baseline assumed for a language that lacks the feature.
    """

    order: int
    hashes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages`` and their frequency tables in backoff order."""

    languages: list[str]
    backoff: list[_Frequencies]

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for table in self.backoff:
            hashes, word_indices = _extract_features(words.take(unscored), table.order)
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            starts = np.searchsorted(table.hashes, unique_hashes)[inverse]
            n_entries = (
                np.searchsorted(table.hashes, unique_hashes, "right")[inverse] - starts
            )
            n_known = np.bincount(word_indices[n_entries > 0], minlength=len(unscored))
            entries = arrays.concat_ranges(starts, n_entries)
            word_indices = np.repeat(word_indices, n_entries)
            flat_indices = (
                table.languages[entries] * len(words) + unscored[word_indices]
            )
            np.add.at(
                scores.ravel(),
                flat_indices,
                table.gains[entries] / n_known[word_indices],
            )
            unscored = unscored[n_known == 0]
        return scores

    def identify(self, fold_table: np.ndarray, texts: pa.Array) -> pa.StructArray:
        """Return the ``lang_pred`` and ``score`` of each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidences = np.zeros(len(texts))
        is_scorable = (
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
        )
        words = split_words(texts, fold_table)
        n_words = pc.list_value_length(words).fill_null(0).to_numpy()
        is_scorable = is_scorable & (n_words > 0)
        if self.languages and is_scorable.any():
            encoded = words.flatten().dictionary_encode()
            text_indices = arrays.parent_indices(n_words)
            word_scores = self.score_words(encoded.dictionary)
            word_ids = encoded.indices.to_numpy()
            totals = np.array(
                [
                    np.bincount(text_indices, row[word_ids], len(texts))
                    for row in word_scores
                ]
            )
            means = totals[:, is_scorable] / n_words[is_scorable]
            predictions[is_scorable] = np.array(self.languages, object)[
                means.argmax(axis=0)
            ]
            confidences[is_scorable] = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        fields = [pa.array(predictions, pa.string()), confidences]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_model(
    labelled_docs: DataFrame, max_ngram_length: int = 4, max_features: int = 400_000
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of every ``text`` that has a ``lang``.

    The model is broadcast to executors and keeps the ``max_features`` (feature, language) pairs
    with the highest relative frequency. Rarer words back off to their n-grams. Rows are not
    deduplicated. If there are no labelled words, the model has no languages.
    """
    orders = [_WORD_ORDER, *range(max_ngram_length, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in orders:
                hashes, word_indices = _extract_features(batch["word"], order)
                features = pa.table(batch.select(["label", "count"]).take(word_indices))
                features = features.append_column("hash", [hashes]).group_by(
                    ["label", "hash"], False
                )
                features = features.aggregate([("count", "sum")])
                yield from features.append_column(
                    "order", [np.full(len(features), order)]
                ).to_batches()

    word_counts = count_words(labelled_docs.select(col("lang").alias("label"), "text"))
    counts = checkpoint_and_release_shuffle(
        word_counts.mapInArrow(
            count_features, "label string, hash long, count_sum long, order long"
        )
        .groupBy("label", "order", "hash")
        .agg(F.sum("count_sum").alias("n"))
    )
    totals = checkpoint_and_release_shuffle(
        counts.groupBy("label", "order").agg(F.sum("n").alias("total"))
    )
    per_trillion = ceil(col("n") / col("total") * 1e12).alias("count")
    with_totals = lookup_join(counts, totals, ["label", "order"], "hash")
    top_features = most_frequent(
        with_totals.select("label", "order", "hash", per_trillion), max_features
    )
    top_features = top_features.toArrow().sort_by("hash")

    languages = sorted(top_features["label"].unique().to_pylist())
    backoff = []
    for order in orders:
        table = top_features.filter(pc.equal(top_features["order"], order))
        lang_ids = pc.index_in(
            table["label"], pa.array(languages, pa.string())
        ).to_numpy()
        log_freqs = np.log(table["count"].to_numpy())
        gains = log_freqs - log_freqs.min(initial=np.inf) + 1
        backoff.append(
            _Frequencies(order, table["hash"].to_numpy(), lang_ids.astype(int), gains)
        )
    return LanguageModel(languages, backoff)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, predicted from each row's full ``text``.

    The score is the top language's softmax probability over the mean word log-likelihoods: near 1
    for unambiguous text, and 1 / (number of languages) when all score equally. Ties go to the first
    language by name. Null texts and texts without letters get ``und`` with score 0, as does every
    text if the model has no languages. Rows are scored independently, ignoring other columns.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumn("lang_pred", prediction).withColumns(
        {"score": col("lang_pred.score"), "lang_pred": col("lang_pred.lang_pred")}
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter to rows that :func:`with_language` identifies with at least ``min_score``."""
    scored = docs.select(
        struct("*").alias("row"), _predict_language(docs, model).alias("found")
    )
    score = col("found.score")
    return scored.filter((score > 0) & (score >= min_score)).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    get_model = broadcast_with_code(docs.sparkSession, model)
    return map_texts(
        "text",
        lambda: partial(get_model().identify, folding_table(LETTERS)),
        "lang_pred string, score double",
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each feature and the index of the word it came from.

    For n-grams of two or more characters, words are padded with a space at both ends.
    """
    padded = pc.binary_join_element_wise("", words, "", " ") if order > 1 else words
    data, offsets = arrays.flatten_bytes(padded)
    if order == _WORD_ORDER:
        starts = offsets[:-1]
        ends = offsets[1:]
        word_indices = np.arange(len(words))
    else:
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = np.searchsorted(char_offsets, offsets)
        ngram_counts = (np.diff(bounds) - order + 1).clip(0)
        char_indices = arrays.concat_ranges(bounds[:-1], ngram_counts)
        word_indices = arrays.parent_indices(ngram_counts)
        starts = char_offsets[char_indices]
        ends = char_offsets[char_indices + order]
    return arrays.hash_slices(data, starts, ends - starts).view(np.int64), word_indices
