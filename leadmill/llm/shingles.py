"""Build word shingle sets and prune them for a similarity join.

A shingle that occurs in only one text can't contribute to an overlap. Most texts have so many
unique shingles that exact corpus-wide frequencies rule them out as candidates. To keep counting
cheap, the deduplicated texts are hash-partitioned into chunks. Each chunk pre-aggregates its counts
and shuffles them as packed arrays to buckets, which sum them and return totals for shared shingles
only. Even a shingle that occurs in a third of all texts therefore costs one entry per chunk.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    lit,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from leadmill.llm.batches import select_id_and_text
from leadmill.llm.words import lengths_to_offsets, expand_ranges, split_on_whitespace
from leadmill.session import get_shuffle_partitions
from leadmill.storage.scratch import materialize

_MAX_HEAVY_GROUPS = 1 << 18
_BYTES_PER_ROW = 64
_CHUNKS_PER_TASK = 4
_PACKET_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int16()),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "typicality": pa.float64(),
    }
)


@dataclass(frozen=True)
class ShingledCorpus:
    """``members`` maps each ``doc_id`` to its ``text_id``, the smallest id with identical text.

    ``sets`` holds the shingle set ``size`` for each ``text_id``. Candidates for the similarity join
    also have their ``shared`` shingles in ascending order; a ``prefix`` of those, rarest first,
    that any similar text must overlap; and ``typicality``, the mean log shingle frequency.
    """

    members: DataFrame
    sets: DataFrame


def shingle_corpus(
    documents: DataFrame, width: int, threshold: Fraction, chunk_bytes: int
) -> ShingledCorpus:
    """Shingle the documents with a non-null id, in chunks of about ``chunk_bytes`` of text."""
    hashed = (
        select_id_and_text(documents)
        .dropna(subset="doc_id")
        .withColumn("digest", _hash_text("text"))
    )
    row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
    digests = materialize(
        hashed.select("doc_id", "digest", row_bytes.alias("bytes")), "text-digests"
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"),
        F.max("bytes").alias("bytes"),
        F.count("*").alias("copies"),
    )
    groups = materialize(groups, "distinct-texts")
    group_bytes = col("copies") * col("bytes")
    distinct_bytes, total_bytes = groups.agg(F.sum("bytes"), F.sum(group_bytes)).first()
    num_chunks = math.ceil((distinct_bytes or 1) / chunk_bytes)

    # Deduplicate large duplicate groups before the shuffle, and all other groups after it.
    heavy_threshold = max(chunk_bytes // 16, (total_bytes or 0) // _MAX_HEAVY_GROUPS)
    heavy_groups = groups.where(group_bytes - col("bytes") > heavy_threshold).select(
        "digest", "text_id"
    )
    num_partitions = max(
        min(get_shuffle_partitions(hashed.sparkSession), 2 * num_chunks),
        num_chunks // _CHUNKS_PER_TASK,
    )
    texts_by_chunk = (
        hashed.join(broadcast(heavy_groups), "digest", "left")
        .where(col("doc_id") == coalesce("text_id", "doc_id"))
        .select(
            pmod(xxhash64("digest"), lit(num_chunks)).alias("chunk"), *hashed.columns
        )
        .repartition(num_partitions, "chunk")
        .groupBy("chunk", "digest")
        .agg(F.min("doc_id").alias("text_id"), first("text").alias("text"))
        .drop("digest")
        .groupBy("chunk")
    )
    counter = _ShingleCounter(width, threshold, buckets=num_chunks)
    partial_counts = texts_by_chunk.applyInArrow(
        lambda chunk: counter.count(chunk), from_arrow_schema(_PACKET_SCHEMA)
    )
    buckets = partial_counts.repartition(num_partitions, "bucket").groupBy("bucket")
    global_counts = buckets.applyInArrow(
        _aggregate_counts, from_arrow_schema(_PACKET_SCHEMA)
    )
    sets = texts_by_chunk.cogroup(
        global_counts.repartition(num_partitions, "chunk").groupBy("chunk")
    ).applyInArrow(
        lambda chunk, totals: counter.describe(chunk, totals),
        from_arrow_schema(_SHINGLE_SET_SCHEMA),
    )
    members = digests.join(groups.select("digest", "text_id"), "digest").select(
        "doc_id", "text_id"
    )
    return ShingledCorpus(members, materialize(sets, "shingle-sets"))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, flattened, and the count per text.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words forms one shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Pad each text with trailing zeros so that a short text still fills one shingle.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded_hashes = np.zeros(
        len(words.codes) + (width - 1) * (len(texts) + 1), np.uint64
    )
    padded_hashes[expand_ranges(starts, words.lengths)] = word_hashes[words.codes]
    window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for i in range(width):
        window_hashes += padded_hashes[i : i + len(window_hashes)]
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes ^= window_hashes >> np.uint64(32)
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    shingles = window_hashes[expand_ranges(starts, counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _hash_text(text_col: str) -> Column:
    return unhex(substring(sha2(coalesce(text_col, lit("")), 256), 1, 32))


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten packets into parallel arrays of packet indices, keys and counts."""
    keys = packets["keys"].combine_chunks()
    counts = packets["counts"].combine_chunks()
    packet_indices = pc.list_parent_indices(keys).to_numpy()
    return packet_indices, keys.flatten().to_numpy(), counts.flatten().to_numpy()


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    """Clip counts to int16. They only order the shingles, and any consistent order is correct."""
    return np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16)


def _aggregate_counts(packets: pa.Table) -> pa.Table:
    """Sum a bucket's counts by key and return, for each chunk, its keys with a total above 1."""
    packet_indices, keys, counts = _unpack_packets(packets)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    is_shared = totals > 1
    matched_packets, lengths = np.unique(packet_indices[is_shared], return_counts=True)
    entries = _to_list_array(keys[is_shared], lengths), _to_list_array(
        _clip_counts(totals[is_shared]), lengths
    )
    return pa.table(
        [*packets.select(["chunk", "bucket"]).take(matched_packets), *entries],
        schema=_PACKET_SCHEMA,
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Per-chunk processing before and after the global count aggregation.

    Shingles are counted by bucket and 32 bits of their hash. The rare collisions only overestimate
    frequencies, which can add a candidate but never drop one.
    """

    width: int
    threshold: Fraction
    buckets: int

    def count(self, chunk: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(chunk["text"].combine_chunks(), self.width)
        slots, counts = np.unique(self._slots(shingles), return_counts=True)
        buckets, lengths = np.unique(slots >> 32, return_counts=True)
        entries = _to_list_array(slots.astype(np.int32), lengths), _to_list_array(
            _clip_counts(counts), lengths
        )
        chunk_ids = pa.repeat(chunk["chunk"][0], len(buckets))
        return pa.table([chunk_ids, buckets, *entries], schema=_PACKET_SCHEMA)

    def describe(self, chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, sizes = shingle_sets(chunk["text"].combine_chunks(), self.width)
        packet_indices, keys, totals = _unpack_packets(global_counts)
        shared_slots = global_counts["bucket"].to_numpy()[
            packet_indices
        ] << 32 | keys.view(np.uint32)
        slot_indices = (
            pc.index_in(self._slots(shingles), pa.array(shared_slots))
            .fill_null(-1)
            .to_numpy()
        )
        text_indices = np.repeat(np.arange(len(sizes)), sizes)

        # Prefix filtering: a similar text shares at least min_overlap = ceil(threshold * size)
        # shingles, so one must still match after the last min_overlap - 1 are dropped.
        shared_counts = np.bincount(
            text_indices[slot_indices >= 0], minlength=len(sizes)
        )
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        prefix_lengths = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
        shared_counts[prefix_lengths == 0] = 0
        is_candidate = (slot_indices >= 0) & (prefix_lengths > 0)[text_indices]
        shingles = shingles[is_candidate]
        text_indices = text_indices[is_candidate]
        frequencies = totals[slot_indices[is_candidate]]
        frequency_order = np.argsort(text_indices << 16 | frequencies, kind="stable")
        prefixes = shingles[
            frequency_order[
                expand_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
            ]
        ]
        mean_log_frequency = np.bincount(
            text_indices, np.log(frequencies), len(sizes)
        ) / np.maximum(sizes, 1)
        columns = (
            sizes,
            _to_list_array(shingles, shared_counts),
            _to_list_array(prefixes, prefix_lengths),
            mean_log_frequency,
        )
        return pa.table([chunk["text_id"], *columns], schema=_SHINGLE_SET_SCHEMA)

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket into the high 32 bits and its key into the low 32 bits."""
        return (shingles >> 32) % self.buckets << 32 | shingles & 0xFFFFFFFF
