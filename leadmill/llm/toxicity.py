"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples as evidence.

Texts are TF-IDF vectors. Abusive words are only a few percent of a text, so with a full vocabulary
the neighbours would merely share a topic. Features are therefore selected by association with the
toxic label (Yang and Pedersen, 1997), and all other words map to one out-of-vocabulary term that
preserves text length. The exact nearest neighbours vote with inverse-distance weights, and Platt
scaling fitted on leave-one-out votes calibrates the toxic fraction to a probability (Platt, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from leadmill.functions.columns import ColumnOrName
from leadmill.llm.batches import (
    select_id_and_text,
    map_text_batches,
    share,
    slice_text_batches,
)
from leadmill.llm.block_max import BlockMaxIndex, SparseVector
from leadmill.llm.words import Words, split_on_non_letters, lengths_to_offsets
from leadmill.operators.evaluation import spread
from leadmill.storage.scratch import materialize

_STEM_LENGTH = 5
# Added to every distance so that a single exact match can't dominate the vote.
_DISTANCE_SMOOTHING = 0.05
# Non-toxic prior, weighted like one close neighbour, so distant neighbours alone can't flag a text.
_NON_TOXIC_PRIOR_WEIGHT = 50.0
_EXAMPLE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_EXAMPLE_TYPE)}
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters of the toxicity model.

    Training uses at most ``most_examples`` labelled texts, sampled by a hash of their ids.

    A term qualifies if its log-likelihood ratio against the label is at least ``least_evidence``
    (by default, significant at 0.1%) and it is at least ``least_lift`` times as frequent in toxic
    examples as in the rest. Only the top ``most_terms`` are kept. ``neighbours`` distinct example
    vectors vote, and the nearest ``shown`` are returned as evidence.
    """

    most_examples: int = 100_000
    most_terms: int = 20_000
    least_evidence: float = 10.83
    least_lift: float = 8.0
    neighbours: int = 15
    shown: int = 3


class ToxicityScorer:
    """A fitted toxicity model. Scoring a column requires no shuffle."""

    def __init__(self, broadcast_model: Broadcast) -> None:
        self._voters = broadcast_model

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityScorer":
        """Fit the model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Document frequencies are computed over all documents. Other label values, labels with no
        matching document and extra columns are ignored. A text labelled several times is
        deduplicated to one example, which is toxic if any of its labels is.
        """
        documents = spread(select_id_and_text(documents))
        examples = _sample_labelled_examples(documents, labels, settings.most_examples)
        terms = _select_toxic_terms(examples, settings)
        term_counts = map_text_batches(
            lambda texts: _count_terms(texts, terms), "text", "array<bigint>"
        )
        vectors = examples.groupBy(term_counts.alias("counts")).agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("toxic").alias("toxic"),
            F.count("*").alias("all"),
        )
        model = _LabelledVectors(
            vectors.toArrow(), terms, _compute_idf(documents, terms), settings
        )
        return cls(share(documents.sparkSession, model))

    def judge(self, text: ColumnOrName) -> Column:
        """Return a struct of the whole text's toxicity probability (``score``) and ``evidence``.

        The evidence lists the nearest examples' ``doc_id``, ``cosine`` and ``toxic`` label.
        Examples with identical vectors are listed once, with their minimum id and mean label.
        Ties are broken by the index's content-based order. A text that is null or has no words
        scores 0 with empty evidence, as does every text if the model has no examples.
        """
        broadcast_model = self._voters
        return map_text_batches(
            lambda texts: broadcast_model.value.judge(texts),
            text,
            from_arrow_type(_PREDICTION_TYPE),
        )


def _sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts as ``doc_id``, ``text`` and ``toxic`` rows."""
    typed_labels = labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
    distinct_texts = (
        documents.select("doc_id", xxhash64("text").alias("content"))
        .join(typed_labels.where(col("toxic").isin(0, 1)).distinct(), "doc_id")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    sample = materialize(distinct_texts.select("doc_id", "toxic"), "labelled-texts")
    if (num_labelled := sample.count()) > max_examples:
        # Pre-filter so that the single task applying the limit doesn't process every label.
        sample_key = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
        candidates = sample.where(sample_key < (2 * max_examples + 100) / num_labelled)
        sample = materialize(
            candidates.orderBy(sample_key, "doc_id").limit(max_examples),
            "toxicity-examples",
        )
    return documents.join(broadcast(sample), "doc_id")


def _stem_words(words: pa.Array) -> pa.Array:
    """Truncate each word to a prefix stem that also matches its inflections and compounds."""
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "", "*"
    )


def _select_toxic_terms(examples: DataFrame, settings: ToxicitySettings) -> pa.Array:
    """Return the sorted words and stems associated with the toxic label."""

    def count_term_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_on_non_letters(batch["text"])
            labels = batch["toxic"].to_numpy()
            stems = _stem_words(words.vocabulary).dictionary_encode()
            stemmed = Words(
                stems.dictionary, stems.indices.to_numpy()[words.codes], words.offsets
            )
            for terms in (words, stemmed):
                text_indices, codes, _ = _count_text_term_pairs(
                    terms.owners, terms.codes, len(terms.vocabulary)
                )
                doc_counts = np.bincount(codes, labels[text_indices]).astype(
                    np.int64
                ), np.bincount(codes)
                yield pa.record_batch(
                    [terms.vocabulary, *doc_counts], ["term", "toxic", "all"]
                )
            # The empty term is a sentinel counted for every example, so it gives the class sizes.
            yield pa.record_batch(
                {"term": [""], "toxic": [int(labels.sum())], "all": [len(labels)]}
            )

    term_stats = examples.mapInArrow(
        count_term_frequencies, "term string, toxic long, all long"
    ).groupBy("term")
    term_stats = term_stats.agg(
        F.sum("toxic").alias("toxic"), (F.sum("all") - F.sum("toxic")).alias("clean")
    )
    term_stats = materialize(term_stats.where(col("toxic") > 0), "toxicity-terms")
    _, total_toxic, total_clean = term_stats.where(col("term") == "").first() or (
        "",
        0,
        0,
    )

    def entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(
            when(count > 0, count * log(total / count)).otherwise(0) for count in counts
        )

    toxic, clean = col("toxic"), col("clean")
    conditional_entropy = entropy(toxic, clean) + entropy(
        total_toxic - toxic, total_clean - clean
    )
    log_likelihood_ratio = 2 * (
        entropy(lit(total_toxic), lit(total_clean)) - conditional_entropy
    )
    meets_min_lift = toxic * total_clean >= settings.least_lift * clean * total_toxic
    significant_terms = term_stats.where(
        meets_min_lift
        & (log_likelihood_ratio >= settings.least_evidence)
        & (col("term") != "")
    )
    top_terms = significant_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        settings.most_terms
    )
    return pa.array(
        sorted(row.term for row in top_terms.select("term").collect()), pa.string()
    )


def _count_text_term_pairs(
    text_indices: np.ndarray, term_ids: np.ndarray, num_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term id and count of each distinct (text, term) pair, sorted."""
    pairs, counts = np.unique(text_indices * num_terms + term_ids, return_counts=True)
    return *np.divmod(pairs, max(num_terms, 1)), counts


def _count_terms(texts: pa.Array, terms: pa.Array) -> pa.ListArray:
    """Return each text's flattened (term id, count) pairs. Unmatched words share the last id."""
    words = split_on_non_letters(texts)
    oov_id = len(terms)
    word_term_ids = words.places_in(terms)
    stem_term_ids = (
        pc.index_in(_stem_words(words.vocabulary), terms).fill_null(-1).to_numpy()
    )
    match_positions = np.flatnonzero(
        ((word_term_ids >= 0) | (stem_term_ids >= 0))[words.codes]
    )
    text_indices = np.searchsorted(words.offsets, match_positions, "right") - 1
    codes = words.codes[match_positions]
    oov_counts = words.lengths - np.bincount(text_indices, minlength=len(texts))

    text_indices = np.tile(text_indices, 2)
    term_ids = np.concatenate([word_term_ids[codes], stem_term_ids[codes]])
    text_indices, term_ids, counts = _count_text_term_pairs(
        text_indices[term_ids >= 0], term_ids[term_ids >= 0], oov_id
    )
    texts_with_oov = np.flatnonzero(oov_counts)
    text_indices = np.concatenate([text_indices, texts_with_oov])
    term_ids = np.concatenate([term_ids, np.full(len(texts_with_oov), oov_id)])
    entries = np.column_stack(
        [term_ids, np.concatenate([counts, oov_counts[texts_with_oov]])]
    )
    offsets = 2 * lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, entries[np.argsort(text_indices, kind="stable")].ravel()
    )


def _compute_idf(documents: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term id over all documents."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(
                counts, _count_terms(batch["text"], terms).values.to_numpy()[::2], 1
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_documents, "term long, count long"
    )
    frequencies = np.zeros(len(terms) + 1)
    for term, count in partial_counts.groupBy("term").sum("count").collect():
        frequencies[term] = count
    return 1 + np.log((1 + documents.count()) / (1 + frequencies))


def _to_hashable_keys(counts: pa.ListArray) -> list[bytes]:
    """Serialise each list of term counts to bytes for use as a sort or dictionary key."""
    values = counts.values.to_numpy()
    offsets = counts.offsets.to_numpy()
    return [values[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])]


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the maximum-likelihood logistic slope and intercept, kept finite by label smoothing."""
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        coefficients += step / max(1, np.abs(step).max() / 2)
    return coefficients


class _LabelledVectors:
    """A k-NN model over deduplicated example vectors, each with its toxic and total text counts."""

    def __init__(
        self,
        examples: pa.Table,
        terms: pa.Array,
        idf: np.ndarray,
        settings: ToxicitySettings,
    ) -> None:
        self._terms = terms
        self._idf = idf
        self._settings = settings
        keys = _to_hashable_keys(examples["counts"].combine_chunks())
        vectors = {i: self._vector(key) for i, key in enumerate(keys) if key}

        def top_term_sort_key(i: int) -> tuple:
            term_ids, weights = vectors[i]
            return (
                term_ids[weights.argmax()],
                len(term_ids) > 1,
                term_ids[0],
                weights.max(),
                keys[i],
            )

        order = np.array(sorted(vectors, key=top_term_sort_key), np.int64)
        ids, toxic_counts, text_counts = (
            examples[key].to_numpy()[order] for key in ("doc_id", "toxic", "all")
        )
        # Single-term texts normalise to one vector for any count. Sorting makes them adjacent.
        vector_bytes = [b"".join(part.tobytes() for part in vectors[i]) for i in order]
        group_starts = [
            i
            for i in range(len(order))
            if not i or vector_bytes[i] != vector_bytes[i - 1]
        ]
        vectors = [vectors[i] for i in order[group_starts]]
        self._index = BlockMaxIndex(vectors, len(idf)) if vectors else None
        if self._index:
            self._ids = np.minimum.reduceat(ids, group_starts)
            self._toxic = np.add.reduceat(toxic_counts, group_starts)
            self._texts = np.add.reduceat(text_counts, group_starts)
            self._curve = _fit_platt_scaling(
                *np.array(list(self._left_out_votes(vectors))).T
            )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        key_to_index: dict[bytes, int] = {}
        keys = _to_hashable_keys(_count_terms(texts, self._terms))
        indices = [key_to_index.setdefault(key, len(key_to_index)) for key in keys]
        return pa.array(
            [self._judgement(key) for key in key_to_index], _PREDICTION_TYPE
        ).take(indices)

    def _vector(self, key: bytes) -> SparseVector:
        term_ids, counts = np.frombuffer(key, np.int64).reshape(-1, 2).T
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return SparseVector(term_ids, weights / np.sqrt(weights @ weights))

    def _judgement(self, key: bytes) -> tuple[float, list[tuple]]:
        if not key or not self._index:
            return 0.0, []
        neighbours, cosines = self._index.nearest(
            self._vector(key), self._settings.neighbours
        )
        toxic_counts = self._toxic[neighbours]
        text_counts = self._texts[neighbours]
        slope, intercept = self._curve
        score = 1 / (
            1
            + np.exp(
                -slope * _weighted_toxic_fraction(cosines, toxic_counts, text_counts)
                - intercept
            )
        )
        evidence_slice = slice(self._settings.shown)
        return score, list(
            zip(
                self._ids[neighbours[evidence_slice]],
                cosines[evidence_slice],
                (toxic_counts / text_counts)[evidence_slice],
            )
        )

    def _left_out_votes(
        self, vectors: list[SparseVector]
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (leave-one-out vote, label, example count) for each distinct vector and label."""
        for i, vector in enumerate(vectors):
            neighbours, cosines = self._index.nearest(
                vector, self._settings.neighbours + 1
            )
            text_counts = self._texts[neighbours] - (neighbours == i)
            top_k = np.flatnonzero(text_counts)[: self._settings.neighbours]
            for label, label_count in enumerate(
                [self._texts[i] - self._toxic[i], self._toxic[i]]
            ):
                if label_count:
                    toxic_counts = self._toxic[neighbours] - label * (neighbours == i)
                    yield _weighted_toxic_fraction(
                        cosines[top_k], toxic_counts[top_k], text_counts[top_k]
                    ), label, label_count


def _weighted_toxic_fraction(
    cosines: np.ndarray, toxic_counts: np.ndarray, text_counts: np.ndarray
) -> float:
    """Return the toxic fraction of the vote, weighting each vector by inverse squared distance."""
    weights = (1 - cosines + _DISTANCE_SMOOTHING) ** -2 * (1 + np.log(text_counts))
    return (
        weights
        @ (toxic_counts / text_counts)
        / (weights.sum() + _NON_TOXIC_PRIOR_WEIGHT)
    )
