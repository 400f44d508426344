"""Score texts with a neural language model trained on the same corpus.

A token's probability is factored into P(class | context), from a log-bilinear model, and
P(token | class), from corpus counts (Goodman, 2001). The most frequent tokens each get their own
class, and the rest are grouped by suffix. The softmax therefore covers only a few hundred classes,
while every token in the corpus still has its own probability.

The vocabulary stays in a Spark table. A bounded number of the most frequent tokens are broadcast,
and counts for rarer tokens are joined. Each task trains on its own partition, and the resulting
models are averaged after each training round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    right,
    size,
    xxhash64,
)

from leadmill.functions.columns import coalesce_zero
from leadmill.llm.batches import select_id_and_text, share, slice_text_batches
from leadmill.llm.log_bilinear import LogBilinear, ModelShape, Trainer
from leadmill.llm.words import Words, lengths_to_offsets, split_on_whitespace
from leadmill.operators.evaluation import spread
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_SUFFIX_LENGTH = 2
# Weights are summed as fixed-point integers so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 2.0**40


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters and execution settings for ``LanguageModel``.

    The model predicts ``word_classes`` frequent tokens and ``ending_classes`` suffix classes from
    the previous ``context`` tokens, using embeddings of size ``dimensions``. Texts are split across
    ``turns`` training rounds, so all are used; a small corpus is repeated up to ``least_events``
    tokens. ``smoothing`` is added to every count. ``broadcast_tokens`` caps the number of token
    counts that are broadcast, which affects the query plan but not the results.
    """

    word_classes: int = 256
    ending_classes: int = 256
    context: int = 2
    dimensions: int = 16
    turns: int = 3
    learning_rate: float = 0.01
    least_events: int = 500_000
    smoothing: float = 0.1
    broadcast_tokens: int = 1 << 19


class LanguageModel:
    """A language model trained on the ``text`` column of the given documents.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token. Null text is
    treated as empty and produces only the end token. Duplicate rows are all counted, frequency
    ties are broken lexicographically, and other columns are ignored. With an empty corpus, every
    token is unknown and the class distribution is roughly uniform.
    """

    def __init__(
        self, documents: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> None:
        self._settings = settings
        texts_df = documents.select(col("text").cast("string"))
        self._counts = _count_tokens(spread(texts_df))
        self.tokens, self.distinct_tokens = self._counts.agg(
            coalesce_zero(F.sum("count")), count("*")
        ).first()
        self._classes = _fit_token_classes(self._counts, settings)
        self._network = self._train(texts_df)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row of scores per document, including duplicates and null ``doc_id`` values.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is its smoothed
        unigram baseline. ``n_known`` counts how many of the ``n_tokens`` were seen in training.
        Smoothing reserves probability mass in each class for unknown tokens. Empty input returns
        no rows.
        """
        smoothing = self._settings.smoothing
        classes = self._classes
        network = self._network
        broadcast_counts = self._head()

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_tokens, top_counts = broadcast_counts.value
            for batch in slice_text_batches(batches):
                tokens = _tokenize(batch["text"])
                events = classes.events(tokens, network.shape.context)
                context_scores = network.log_probabilities(events) / math.log(10)
                context_scores -= np.log10(classes.masses)[events[:, -1]]
                vocab_indices = (
                    pc.index_in(top_tokens, tokens.vocabulary).fill_null(-1).to_numpy()
                )
                counts = np.zeros(len(tokens.vocabulary))
                counts[vocab_indices[vocab_indices >= 0]] = top_counts[
                    vocab_indices >= 0
                ]
                is_rare = (counts == 0)[tokens.codes]
                log_counts = np.where(counts > 0, np.log10(counts + smoothing), 0)[
                    tokens.codes
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": tokens.lengths,
                        "in_context": tokens.sums(context_scores),
                        "log_counts": tokens.sums(log_counts),
                        "rare": pa.ListArray.from_arrays(
                            lengths_to_offsets(is_rare)[tokens.offsets],
                            tokens.vocabulary.take(tokens.codes[is_rare]),
                        ),
                    }
                )

        scored_df = spread(select_id_and_text(documents)).mapInArrow(
            score_texts,
            "doc_id long, n_tokens long, in_context double, log_counts double, rare array<string>",
        )
        scored_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_tokens_df = scored_df.select("row", explode("rare").alias("token"))
        rare_stats = lookup_join(
            rare_tokens_df, self._counts, ["token"], "inner"
        ).groupBy("row")
        decimal_log = log10(col("count") + smoothing).cast("decimal(28, 15)")
        rare_stats = rare_stats.agg(
            count("*").alias("found"), F.sum(decimal_log).cast("double").alias("logs")
        )

        n_unknown = size("rare") - coalesce_zero("found")
        log_counts = (
            col("log_counts")
            + coalesce_zero("logs")
            + n_unknown * math.log10(smoothing)
        )
        log_mass = math.log10(self.tokens + smoothing * (self.distinct_tokens + 1))
        return scored_df.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - n_unknown).alias("n_known"),
            (log_counts - col("n_tokens") * log_mass).alias("base_score"),
            (log_counts + col("in_context")).alias("score"),
        )

    def _head(self) -> Broadcast:
        """Broadcast token counts above the lowest cutoff that keeps at most ``broadcast_tokens``."""
        # Safe to collect: there are at most about sqrt(2 * tokens) distinct counts.
        histogram = (
            self._counts.groupBy("count").agg(count("*").alias("tokens")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        exceeds_limit = (
            np.cumsum(histogram["tokens"].to_numpy()) > self._settings.broadcast_tokens
        )
        cutoff = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
        top_tokens = self._counts.filter(col("count") > cutoff).toArrow()
        payload = top_tokens["token"].combine_chunks(), top_tokens["count"].to_numpy()
        return share(self._counts.sparkSession, payload)

    def _train(self, texts_df: DataFrame) -> LogBilinear:
        settings, classes = self._settings, self._classes
        noise_probs = classes.masses / classes.masses.sum()
        shape = ModelShape(len(noise_probs), settings.context, settings.dimensions)
        network = LogBilinear.untrained(shape, noise_probs)
        for round_index in range(settings.turns):
            shard_df = texts_df.filter(
                pmod(xxhash64("text"), lit(settings.turns)) == round_index
            )
            network = self._averaged(shard_df, network, noise_probs, round_index)
        return network

    def _averaged(
        self,
        texts_df: DataFrame,
        initial_model: LogBilinear,
        noise_probs: np.ndarray,
        round_index: int,
    ) -> LogBilinear:
        """Train a copy of ``initial_model`` per partition and return the token-weighted average."""
        settings = self._settings
        classes = self._classes
        total_tokens = max(self.tokens, 1)
        n_epochs = min(math.ceil(settings.least_events / total_tokens), 30)

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seed = [round_index, TaskContext.get().partitionId()]
            n_events = 0
            trainer = Trainer(
                initial_model,
                noise_probs,
                settings.learning_rate / (1 + round_index) ** 1.5,
                seed,
            )
            for batch in slice_text_batches(batches):
                events = classes.events(_tokenize(batch["text"]), settings.context)
                n_events += len(events)
                for _ in range(n_epochs):
                    trainer.train(
                        events, batch_size=min(max(len(events) // 256, 256), 2048)
                    )
            if n_events:
                # Prepend 1 so that index 0 sums to the total weight across partitions.
                weighted = (
                    np.append(1.0, trainer.model.weights)
                    * _FIXED_POINT_SCALE
                    * n_events
                    / total_tokens
                )
                yield pa.record_batch(
                    {"at": np.arange(len(weighted)), "sum": np.int64(weighted)}
                )

        weights_df = texts_df.mapInArrow(train_partition, "at long, sum long")
        sums = (
            weights_df.groupBy("at")
            .agg(F.sum("sum").alias("sum"))
            .toArrow()
            .sort_by("at")
        )
        sums = sums["sum"].to_numpy()
        return (
            LogBilinear(initial_model.shape, sums[1:] / sums[0])
            if len(sums)
            else initial_model
        )


def _tokenize(texts: pa.Array) -> Words:
    words = split_on_whitespace(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(texts) + 1))


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = _tokenize(batch["text"])
            yield pa.record_batch(
                {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )

    partial_counts_df = texts_df.mapInArrow(count_tokens, "token string, count long")
    return materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


@dataclass(frozen=True)
class _TokenClasses:
    """Token classes in ID order: frequent ``words``, suffixes (``endings``), then a catch-all.

    A class's mass is the sum of its tokens' smoothed counts, including a pseudocount for an
    unknown token.
    """

    words: pa.Array
    endings: pa.Array
    masses: np.ndarray

    def events(self, tokens: Words, context_size: int) -> np.ndarray:
        """Return context and target class IDs per token, left-padding each text with end tokens."""
        suffixes = pc.utf8_slice_codeunits(tokens.vocabulary, -_SUFFIX_LENGTH)
        suffix_ids = (
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)).to_numpy()
        )
        word_ids = tokens.places_in(self.words)
        class_ids = np.where(word_ids >= 0, word_ids, len(self.words) + suffix_ids)[
            tokens.codes
        ]
        events = np.zeros((len(class_ids), context_size + 1), np.int32)
        events[:, context_size] = class_ids
        for position in reversed(range(context_size)):
            events[1:, position] = events[:-1, position + 1]
            events[tokens.offsets[:-1], position] = 0
        return events


def _fit_token_classes(counts_df: DataFrame, settings: ModelSettings) -> _TokenClasses:
    smoothing = settings.smoothing
    ranked_df = counts_df.orderBy(col("token") != _END_TOKEN, desc("count"), "token")
    top_words = {_END_TOKEN: 0} | dict(ranked_df.limit(settings.word_classes).collect())
    by_suffix = counts_df.filter(~col("token").isin(list(top_words))).groupBy(
        right("token", lit(_SUFFIX_LENGTH)).alias("ending")
    )
    by_suffix = by_suffix.agg((F.sum("count") + smoothing * count("*")).alias("mass"))
    by_suffix = materialize(by_suffix, "endings")
    top_suffixes = by_suffix.orderBy(desc("mass"), "ending").limit(
        settings.ending_classes - 1
    )
    top_suffixes = dict(top_suffixes.collect())
    other_suffixes_df = by_suffix.filter(~col("ending").isin(list(top_suffixes)))
    (other_mass,) = other_suffixes_df.agg(
        coalesce_zero(F.round(F.sum("mass"), 6))
    ).first()
    masses = (
        np.array([*top_words.values(), *top_suffixes.values(), other_mass]) + smoothing
    )
    label_arrays = (
        pa.array(list(labels), pa.string()) for labels in (top_words, top_suffixes)
    )
    return _TokenClasses(*label_arrays, masses)
