"""Word-based language identification with character n-gram backoff.

A word found in any language profile is scored by its log relative frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known n-grams, backing off as far as
single characters (the HeLI method: Jauhiainen, Lindén and Jauhiainen, 2016). Each text is
assigned the language with the highest total score over its words.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10

from leadmill.functions.columns import ColumnOrName
from leadmill.llm.batches import map_text_batches, share, slice_text_batches
from leadmill.llm.words import split_on_non_letters, lengths_to_offsets, expand_ranges
from leadmill.operators.evaluation import spread
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

UNDETERMINED = "und"

# A feature's ``kind`` is its n-gram length. This value is reserved for whole words.
_WHOLE_WORD = 0
_MAX_ENTRIES = 20_000_000
_NGRAM_BATCH_SIZE = 1 << 18


class LanguageIdentifier:
    """A fitted language identification model. Applying it to a column requires no shuffle."""

    def __init__(self, profiles: Broadcast) -> None:
        self._profiles = profiles

    @classmethod
    def fit(
        cls, documents: DataFrame, max_ngram_size: int = 5, least_share: float = 5e-6
    ) -> "LanguageIdentifier":
        """Fit on word and n-gram counts from the ``text`` of documents with a non-null ``lang``.

        Each language profile keeps the features whose relative frequency within their kind is at
        least ``least_share``. This caps the model at ``1 / least_share`` features per kind and
        language, regardless of corpus size. Features missing from a profile are assigned a tenth
        of that frequency. Duplicate rows are all counted, and other columns are ignored.
        """
        labelled_df = documents.select(
            col("lang").cast("string"), col("text").cast("string")
        )
        counts_df = _count_features(spread(labelled_df.dropna()), max_ngram_size)
        totals_df = counts_df.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
        freq_df = lookup_join(
            counts_df, materialize(totals_df, "language-totals"), ["lang", "kind"]
        )
        freq_df = freq_df.withColumn("share", col("count") / col("total"))
        gain = log10(col("share") / (least_share / 10)).alias("gain")
        features_df = freq_df.filter(col("share") >= least_share).select(
            "kind", "feature", "lang", gain
        )
        if features_df.count() > _MAX_ENTRIES:
            raise ValueError("The model is too large to broadcast. Raise least_share.")
        return cls(
            share(
                documents.sparkSession,
                _LanguageProfiles(features_df.toArrow(), max_ngram_size),
            )
        )

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct with the whole text's ``lang`` and a confidence ``score`` from 0 to 1.

        The score is the language's probability among the trained languages, multiplied by the
        fraction of words containing a letter from any profile. Text in an unseen script scores 0.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model is
        empty. Ties are broken by language name in ascending order.
        """
        profiles = self._profiles
        result_type = "struct<lang: string, score: double>"
        return map_text_batches(
            lambda texts: profiles.value.identify(texts), text, result_type
        )


def _count_features(labelled_df: DataFrame, max_ngram_size: int) -> DataFrame:
    """Return the ``count`` of each ``feature``, grouped by ``lang`` and ``kind``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for lang in batch["lang"].unique():
                words = split_on_non_letters(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                counts = np.bincount(words.codes)
                columns = [pa.repeat(lang, len(counts)), words.vocabulary, counts]
                yield pa.record_batch(columns, ["lang", "feature", "count"])

    def sum_counts(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("lang", "kind", "feature").agg(
            F.sum("count").alias("count")
        )
        return materialize(counts_df, "language-counts")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["feature"].to_pylist()
            for size in range(1, max_ngram_size + 1):
                for word_indices, ngrams in _iter_ngram_batches(words, size):
                    occurrences = pa.table(
                        batch.select(["lang", "count"]).take(word_indices)
                    )
                    grouped = occurrences.append_column("feature", ngrams).group_by(
                        ["lang", "feature"], use_threads=False
                    )
                    counts = grouped.aggregate([("count", "sum")])
                    counts = counts.rename_columns({"count_sum": "count"})
                    yield from counts.append_column(
                        "kind", pa.repeat(size, len(counts))
                    ).to_batches()

    schema = "lang string, feature string, count long"
    partial_counts_df = labelled_df.mapInArrow(count_words, schema)
    words_df = sum_counts(
        partial_counts_df.withColumn("kind", lit(_WHOLE_WORD).cast("long"))
    )
    return words_df.union(
        sum_counts(words_df.mapInArrow(count_ngrams, f"{schema}, kind long"))
    )


def _iter_ngram_batches(
    words: list[str], size: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield bounded ``(word_indices, ngrams)`` batches. Words are space-padded if ``size > 1``."""
    padded = words if size == 1 else [f" {word} " for word in words]
    counts = np.array([max(len(word) - size + 1, 0) for word in padded], np.int64)
    word_indices = np.repeat(np.arange(len(words)), counts)
    ngrams = (
        word[i : i + size] for word in padded for i in range(len(word) - size + 1)
    )
    for start in range(0, len(word_indices), _NGRAM_BATCH_SIZE):
        batch_indices = word_indices[start : start + _NGRAM_BATCH_SIZE]
        yield batch_indices, pa.array(ngrams, pa.string(), size=len(batch_indices))


class _GainTable:
    """Sparse lookup table of per-language gains (log10 frequency ratios) for one feature kind."""

    def __init__(self, entries: pa.Table, languages: pa.Array) -> None:
        entries = entries.sort_by("feature")
        encoded = entries["feature"].combine_chunks().dictionary_encode()
        self._features = encoded.dictionary
        self._offsets = lengths_to_offsets(np.bincount(encoded.indices.to_numpy()))
        self._languages = pc.index_in(entries["lang"], languages).to_numpy()
        self._gains = entries["gain"].to_numpy()

    def add(
        self, features: pa.Array, word_indices: np.ndarray, gains: np.ndarray
    ) -> np.ndarray:
        """Add each known feature's gains to its word's column and return the matched word indices."""
        feature_ids = pc.index_in(features, self._features).fill_null(-1).to_numpy()
        word_indices = word_indices[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        counts = self._offsets[feature_ids + 1] - self._offsets[feature_ids]
        entry_indices = expand_ranges(self._offsets[feature_ids], counts)
        target_indices = self._languages[entry_indices], np.repeat(word_indices, counts)
        np.add.at(gains, target_indices, self._gains[entry_indices])
        return word_indices


class _LanguageProfiles:
    def __init__(self, entries: pa.Table, max_ngram_size: int) -> None:
        self._languages = entries["lang"].unique().sort()
        self._tables = [
            _GainTable(entries.filter(pc.equal(entries["kind"], kind)), self._languages)
            for kind in range(max_ngram_size + 1)
        ]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        langs = pa.repeat(UNDETERMINED, len(texts))
        scores = np.zeros(len(texts))
        if len(self._languages):
            words = split_on_non_letters(texts)
            gains = self._word_gains(words.vocabulary)
            totals = np.array(
                [words.sums(lang_gains[words.codes]) for lang_gains in gains]
            )
            word_counts = np.maximum(words.lengths, 1)
            coverage = words.sums(gains.any(axis=0)[words.codes]) / word_counts
            # Words aren't independent, so confidence grows with the square root of the word count.
            logits = (totals - totals.max(axis=0)) / np.sqrt(word_counts)
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            langs = pc.if_else(
                has_letter, self._languages.take(totals.argmax(axis=0)), langs
            )
            scores = np.where(
                has_letter, coverage / np.exp(math.log(10) * logits).sum(axis=0), 0.0
            )
        return pa.StructArray.from_arrays([langs, pa.array(scores)], ["lang", "score"])

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a gain matrix with one row per language and one column per word."""
        gains = np.zeros((len(self._languages), len(words)))
        match_counts = np.zeros(len(words), np.int64)
        match_counts[
            self._tables[_WHOLE_WORD].add(words, np.arange(len(words)), gains)
        ] = 1
        for size in reversed(range(1, len(self._tables))):
            unmatched = np.flatnonzero(match_counts == 0)
            for word_indices, ngrams in _iter_ngram_batches(
                words.take(unmatched).to_pylist(), size
            ):
                np.add.at(
                    match_counts,
                    self._tables[size].add(ngrams, unmatched[word_indices], gains),
                    1,
                )
        return gains / np.maximum(match_counts, 1)
