"""Exact nearest neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into ``m`` segments, with one hash table per segment. If two codes differ in at
most ``m * r + j`` bits, they differ in at most ``r`` bits in one of the first ``j + 1`` segments,
or in fewer than ``r`` in a later one. The tables are therefore probed in turn at increasing radii.
Each probe extends the Hamming distance covered by one bit, and the search stops once ``k`` verified
codes lie within that distance (Norouzi, Punjani and Fleet, 2012).
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    forall,
    isnan,
    lit,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

from leadmill.functions.columns import ColumnOrName, as_column
from leadmill.llm.tiles import kth_smallest, tiled_knn_join
from leadmill.llm.words import lengths_to_offsets, expand_ranges

_WORD_BITS = 64


def binarize_by_sign(vector: ColumnOrName) -> Column:
    """Pack a vector into an array of 64-bit words, with one bit per component, set if positive.

    Returns null if the vector is null or empty, or contains a null or NaN.
    """
    vector = as_column(vector)

    def pack_word(word_index: Column) -> Column:
        return aggregate(
            F.slice(vector, word_index * _WORD_BITS + 1, _WORD_BITS),
            lit(0).cast("long"),
            lambda acc, x: shiftleft(acc, 1).bitwiseOR((x > 0).cast("long")),
        )

    is_valid = (size(vector) > 0) & forall(vector, lambda x: x.isNotNull() & ~isnan(x))
    last_word_index = ((size(vector) - 1) / _WORD_BITS).cast("int")
    return when(is_valid, transform(sequence(lit(0), last_word_index), pack_word))


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 1 << 18,
    block_rows: int = 1 << 14,
) -> DataFrame:
    """Return the ``k`` nearest codes by Hamming distance for each query.

    Both inputs need ``vec_id`` and ``code`` (an array of 64-bit words); other columns are ignored.
    The result has ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    Only codes of the same length are compared. A query never matches its own id, and matches all
    other codes if there are fewer than ``k``. Ties are broken by the smaller id. Rows are dropped
    if the id is null, or the code is null, empty, or contains a null. Rows are deduplicated by id,
    keeping the code that sorts first. The result is empty if either input is empty.
    """

    def select_valid_points(df: DataFrame) -> DataFrame:
        valid = df.filter(
            (size("code") > 0) & forall("code", lambda word: word.isNotNull())
        )
        return valid.select(
            col("vec_id").cast("long"), col("code").cast("array<long>").alias("point")
        )

    matches = tiled_knn_join(
        select_valid_points(codes),
        select_valid_points(queries),
        k,
        MultiIndex,
        shard_rows,
        block_rows,
    )
    return matches.withColumn("distance", col("distance").cast("int"))


class MultiIndex:
    """Per-segment hash tables over distinct codes, sized for about one code per bucket."""

    def __init__(self, codes: np.ndarray, k: int) -> None:
        self._codes = np.ascontiguousarray(codes).view(np.uint64)
        self._wanted = min(k, len(codes))
        n_bits = _WORD_BITS * codes.shape[1]
        self._segments = math.ceil(n_bits / max(4, len(codes).bit_length()))
        self._width = math.ceil(n_bits / self._segments)
        masks = np.arange(1 << self._width)
        self._rings = [
            masks[np.bitwise_count(masks) == r] for r in range(self._width + 1)
        ]
        self._tables = []
        for keys in self._keys(self._codes).T:
            bucket_sizes = np.bincount(keys, minlength=len(masks))
            self._tables.append(
                (np.argsort(keys), lengths_to_offsets(bucket_sizes), bucket_sizes)
            )

    def search_all(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return map(self.search, queries)

    def search(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query = np.ascontiguousarray(query).view(np.uint64)
        (keys,) = self._keys(query[None])
        seen = np.zeros(len(self._codes), bool)
        ids = distances = np.empty(0, np.int64)
        probes = product(self._rings, zip(keys, self._tables))
        for search_radius, (masks, (key, (code_ids, starts, sizes))) in enumerate(
            probes
        ):
            buckets = key ^ masks
            new_ids = code_ids[expand_ranges(starts[buckets], sizes[buckets])]
            new_ids = new_ids[~seen[new_ids]]
            seen[new_ids] = True
            new_dists = np.bitwise_count(self._codes[new_ids] ^ query).sum(
                axis=1, dtype=np.int64
            )
            ids = np.append(ids, new_ids)
            distances = np.append(distances, new_dists)
            if len(ids) >= self._wanted:
                cutoff = kth_smallest(distances, self._wanted)
                ids = ids[distances <= cutoff]
                distances = distances[distances <= cutoff]
                if cutoff <= search_radius:
                    break
        return ids, distances

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's segment keys, assigning bits round-robin to spread out unused bits."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        keys = np.zeros((len(codes), self._segments), np.int32)
        for position in range(self._width):
            key_bits = bits[
                :, position * self._segments : (position + 1) * self._segments
            ]
            keys[:, : key_bits.shape[1]] |= key_bits.astype(np.int32) << position
        return keys
