"""Join helpers: salting for skewed keys and Bloom filtering for selective joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from leadmill.functions.columns import array_literal
from leadmill.operators.evaluation import compute_once, fits_broadcast
from leadmill.session import get_shuffle_partitions

_BUCKETS_PER_SALT = 32
_MAX_BUCKETS = 1 << 16
_SALTS_PER_PARTITION = 4

# A key's hash selects one of the Bloom filter's 2^20 words, and three of that word's 64 bits.
_BLOOM_WORD_INDEX = f"pmod(shiftright(_hash, 18), {1 << 20})"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or a small bounded number, per key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise the keys in ``df`` are
    counted, hot keys are salted, and only their lookup rows are replicated for each salt value.
    Adaptive query execution can't handle this skew, because it doesn't split a join whose other
    side comes directly from an aggregation. Identical rows get the same salt, so exact
    duplicates should be removed first.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``df`` is expensive to
    compute, pass a cheaper ``key_source`` with a similar key distribution to count instead.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join can't be of type {how!r}")
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    # The merge hint stops Spark from broadcasting a side whose size it underestimates.
    hinted_lookup = lookup.hint("merge")
    if fits_broadcast(df):
        return (broadcast(df) if how == "inner" else df).join(hinted_lookup, on, how)
    salt_count = _compute_salt_counts(key_source or df, _hash_join_key(df, lookup, on))
    if salt_count is None:
        return df.join(hinted_lookup, on, how)
    # The salt is deterministic, so a retried task sends each row to the same partition.
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), salt_count))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def apply_bloom_filter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep all rows whose key is in ``keys`` (null-safe), plus some false positives.

    ``df`` is not shuffled, so applying this before a join keeps most of a large table out of the
    shuffle. The Bloom filter is capped at 2^20 words, giving a false positive rate of about 0.05%
    for one million keys and 5% for ten million. Beyond that it is no longer worthwhile, so use it
    for key sets that are small relative to ``df``, such as requests or exceptions.
    """
    key_hash = _hash_join_key(df, keys, on)
    word_index = expr(_BLOOM_WORD_INDEX)
    mask = expr(_BLOOM_BIT_MASK)
    bloom_filter = (
        keys.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    hashed = compute_once(df, _hash=key_hash)
    return hashed.join(broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_hash"
    )


def _hash_join_key(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, widening to common types so equal keys hash the same on both sides."""
    common_schema = left.select(*on).union(right.select(*on)).schema
    return xxhash64(*[col(field.name).cast(field.dataType) for field in common_schema])


def _compute_salt_counts(df: DataFrame, key_hash: Column) -> Column | None:
    """Return a column with the number of salt values for each key, or None if no key is hot.

    Keys are counted by hash bucket, which keeps the shuffle small and the result size bounded.
    """
    target_splits = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_buckets = min(_BUCKETS_PER_SALT * target_splits, _MAX_BUCKETS)
    bucket = pmod(key_hash, lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(
        1, sum(bucket_sizes.values()) / min(target_splits, num_buckets // 2)
    )
    salt_counts = {
        key: math.ceil(size / rows_per_salt)
        for key, size in bucket_sizes.items()
        if size > rows_per_salt
    }
    if not salt_counts:
        return None
    salt_count_map = map_from_arrays(
        array_literal(list(salt_counts), "array<bigint>"),
        array_literal(list(salt_counts.values()), "array<int>"),
    )
    return coalesce(salt_count_map[bucket], lit(1))
