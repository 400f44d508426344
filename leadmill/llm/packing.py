"""Vector bin packing of training examples into sequences.

A sequence has three simultaneous limits: tokens, segments (which size the attention mask) and loss
tokens (which size the logits). Sequences are filled one at a time using the dot-product heuristic
(Panigrahy, Talwar, Uyeda and Wieder, 2011): the next piece is the one whose demand vector has the
largest weighted dot product with the remaining capacity.

Each task tokenizes and packs its own partition in bounded pools, so no shuffle is needed.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from leadmill.functions.columns import ColumnOrName, as_column
from leadmill.llm.batches import iter_bounded_slices, byte_lengths, share
from leadmill.llm.words import lengths_to_offsets, split_on_whitespace
from leadmill.operators.evaluation import estimate_size_bytes

_PIECES_PER_POOL = 2048
_MIN_TASK_BYTES = 2 << 20
_MAX_CACHED_WORDS = 1 << 20
_PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "loss_tokens": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def make_turn(text: ColumnOrName, trained: Column | bool = True) -> Column:
    """Build one turn of an example. If ``trained`` (e.g. a reply), it contributes to the loss."""
    return struct(
        as_column(text).cast("string").alias("text"), lit(trained).alias("trained")
    )


def pack_sequences(
    examples: DataFrame,
    turns: Column,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize and pack examples into sequences. Returns one row per piece, in sequence order.

    ``turns`` is an array of ``make_turn`` structs. An example's token ids are those of its turns
    followed by ``eos_token_id``, which contributes to the loss. An example is split into multiple
    pieces only if it exceeds a limit on its own.

    A piece covers ``length`` tokens from position ``start`` of example ``doc_id``, which has
    ``doc_tokens`` in total, and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores
    the token ids as little-endian 32-bit integers. ``loss_mask`` stores one bit per token, most
    significant bit first, and ``loss_tokens`` is the number of set bits.

    Null turns and texts are treated as empty, and an empty example contains only ``eos_token_id``.
    A null ``trained`` is treated as false. Every row is packed, including duplicates and rows with
    a null id. Ties between pieces go to the smallest id. Other columns are ignored, and empty input
    produces empty output. Results are deterministic for a given partitioning. Sequence ids are
    unique but not consecutive.
    """
    encoder = share(
        examples.sparkSession, _CachingEncoder(Path(tokenizer_path).read_text("utf-8"))
    )
    capacity = np.array(astuple(limits))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = chain.from_iterable(
            _tokenize(batch, encoder.value, eos_token_id) for batch in batches
        )
        pieces = chain.from_iterable(
            _split_example(*example, limits) for example in tokenized
        )
        placements = _placed(
            _pack_pieces(pieces, capacity), TaskContext.get().partitionId() << 32
        )
        while batch := list(islice(placements, _PIECES_PER_POOL)):
            yield pa.record_batch(
                list(map(list, zip(*batch))), schema=_PLACEMENT_SCHEMA
            )

    # Each partition ends with a partially filled sequence, so coalesce small partitions. Sorting
    # keeps packing deterministic across task retries, regardless of input row order.
    num_partitions = min(
        max(1, estimate_size_bytes(examples) // _MIN_TASK_BYTES), 1 << 30
    )
    df = examples.select(col("doc_id").cast("long"), turns.alias("turns")).coalesce(
        num_partitions
    )
    sorted_df = df.sortWithinPartitions("doc_id", "turns")
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA))


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield each bin's item indices. ``demands`` has one row per resource and one column per item.

    Demand and remaining capacity are normalized by the total capacity. Each resource is weighted by
    its mean demand across all items, so the scarcest resource dominates.
    """
    normalized_demands = demands / capacity[:, None]
    weights = normalized_demands.mean(axis=1) / capacity**2
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining_capacity = capacity.copy()
        bin_items = []
        candidates = np.flatnonzero(unassigned)
        while candidates.size:
            candidate_demands = demands.take(candidates, axis=1)
            best = int(((weights * remaining_capacity) @ candidate_demands).argmax())
            bin_items.append(int(candidates[best]))
            remaining_capacity -= candidate_demands[:, best]
            still_fits = (candidate_demands <= remaining_capacity[:, None]).all(axis=0)
            still_fits[best] = False
            candidates = candidates[still_fits]
        unassigned[bin_items] = False
        yield bin_items


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        probe = " It's 42,  really.\n\n(Año\tnuevo) \r\n"
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False)
            for word in probe.split()
        )
        per_word_ids = [token for encoding in encodings for token in encoding.ids]
        self._by_word = (
            per_word_ids == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = split_on_whitespace(texts)
            id_lists = self._remembered(words.vocabulary).take(words.codes)
            bounds = words.offsets
        else:
            id_lists = self._encode_each(texts.fill_null(""))
            bounds = slice(None)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return id_lists.flatten().to_numpy(), offsets[bounds]

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._word_ids, self._encode_each(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:_MAX_CACHED_WORDS]
        self._word_ids = ids[:_MAX_CACHED_WORDS]
        return ids.take(cache_indices)

    def _encode_each(self, strings: pa.Array, batch_size: int = 4096) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded_batches = [self._word_ids[:0]]
        for start in range(0, len(strings), batch_size):
            batch = strings[start : start + batch_size].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
        return pa.concat_arrays(encoded_batches)


def _tokenize(
    batch: pa.RecordBatch, encoder: _CachingEncoder, eos_token_id: int
) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Yield each example's ``doc_id``, token ids and loss mask."""
    turns = batch["turns"].flatten()
    texts = pc.struct_field(turns, "text")
    trained = pc.struct_field(turns, "trained")
    turn_offsets = lengths_to_offsets(
        pc.list_value_length(batch["turns"]).fill_null(0).to_numpy()
    )
    eos = np.array([eos_token_id], "<u4")
    for row_slice in iter_bounded_slices(
        np.diff(lengths_to_offsets(byte_lengths(texts))[turn_offsets])
    ):
        turn_bounds = turn_offsets[row_slice.start : row_slice.stop + 1]
        turn_slice = slice(turn_bounds[0], turn_bounds[-1])
        ids, offsets = encoder.encode(texts[turn_slice])
        loss_mask = np.repeat(
            np.asarray(trained[turn_slice].fill_null(False)), np.diff(offsets)
        )
        token_bounds = offsets[turn_bounds - turn_bounds[0]]
        for doc_id, start, stop in zip(
            batch["doc_id"][row_slice].to_pylist(), token_bounds, token_bounds[1:]
        ):
            yield doc_id, np.concatenate([ids[start:stop], eos]), np.append(
                loss_mask[start:stop], True
            )


def _split_example(
    doc_id: int | None, ids: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Split an example into the longest pieces that fit in an empty sequence."""
    start = 0
    while start < len(ids):
        mask = loss_mask[start : start + limits.tokens]
        if np.count_nonzero(mask) > limits.loss_tokens:
            mask = mask[: np.flatnonzero(mask)[limits.loss_tokens]]
        payload = ids[start : start + len(mask)].tobytes(), np.packbits(mask).tobytes()
        yield _Piece(
            doc_id, start, len(mask), int(np.count_nonzero(mask)), len(ids), *payload
        )
        start += len(mask)


def _pack_pieces(
    pieces: Iterator[_Piece], capacity: np.ndarray
) -> Iterator[list[_Piece]]:
    """Pack pieces in pools. A pool's last sequence is rarely full, so it is carried over."""
    carryover: list[_Piece] = []
    while new_pieces := list(islice(pieces, _PIECES_PER_POOL)):
        pool = carryover + new_pieces
        demands = np.array(
            [(piece.length, 1, piece.loss_tokens) for piece in pool]
        ).T.copy()
        *completed, carryover = (
            [pool[i] for i in bin_items]
            for bin_items in pack_bins_by_dot_product(demands, capacity)
        )
        yield from completed
    if carryover:
        yield carryover


def _placed(sequences: Iterable[list[_Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length
