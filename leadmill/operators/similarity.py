"""Find names with high trigram Jaccard similarity without comparing all pairs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    count,
    explode,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from leadmill.functions.columns import array_literal
from leadmill.functions.text import trigrams
from leadmill.operators.evaluation import compute_once
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

# Probability that a pair exactly at the threshold collides in a given band, and in no band.
_BAND_HIT_RATE = 0.16
_MISS_RATE = 0.003
_LARGEST_SMALL_BUCKET = 32
_NAMES_PER_TILE = 1000
_FREQUENCY_SLOTS = 1 << 15
_MASK_WORDS = 2
_EPSILON = 1e-9


def find_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Return similar pairs of distinct ``name`` values: ``name_a``, ``name_b``, exact ``similarity``.

    MinHash LSH puts likely pairs in the same bucket. Its false negative rate is about 0.3% at
    the threshold and far lower above it. Later steps add no false negatives: buckets skewed by
    a common phrase are split by their names' rarest trigrams, and bitmasks prune most of the
    remaining candidates before their trigrams are compared.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}")
    signatures = materialize(
        _compute_minhash_signatures(names, threshold), "name-signatures"
    )
    members = signatures.select(explode("bands").alias("bucket"), "entry")
    bucket_sizes = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
    )
    is_small = col("count") <= _LARGEST_SMALL_BUCKET

    cells = _filter_by_buckets(members, bucket_sizes.filter(is_small)).select(
        col("bucket").alias("cell"), "entry", col("entry.size").alias("rest")
    )
    if not (large_buckets := bucket_sizes.filter(~is_small)).isEmpty():
        cells = cells.union(
            _split_by_rare_trigrams(signatures, large_buckets, threshold)
        )
    return _verify_candidate_pairs(
        _generate_candidate_pairs(materialize(cells, "name-cells"), threshold),
        threshold,
    )


def _compute_minhash_signatures(names: DataFrame, threshold: float) -> DataFrame:
    """Compute each name's trigram ``hashes``, LSH ``bands`` and bucket ``entry`` struct."""

    def build_mask(word_index: int) -> Column:
        def set_bit(acc: Column, hash_value: Column) -> Column:
            in_word = (
                pmod(shiftright(hash_value, 6), lit(_MASK_WORDS)) == word_index
            ).cast("long")
            return acc.bitwiseOR(call_function("shiftleft", in_word, hash_value))

        return aggregate("hashes", lit(0).cast("long"), set_bit).alias(
            f"mask_{word_index}"
        )

    entry = struct(
        "name", F.size("hashes").alias("size"), *map(build_mask, range(_MASK_WORDS))
    )
    distinct_names = names.select("name").filter(length("name") >= 3).distinct()
    hashed = compute_once(
        distinct_names,
        hashes=transform(trigrams("name"), lambda trigram: F.hash(trigram)),
    )
    return hashed.select(
        entry.alias("entry"), "hashes", _band_keys(threshold).alias("bands")
    )


def _filter_by_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    return lookup_join(members, buckets.select("bucket"), ["bucket"], "left_semi")


def _split_by_rare_trigrams(
    signatures: DataFrame, large_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Split large buckets into cells by each name's rarest trigrams (prefix filtering).

    Similar names must share a prefix trigram (Xiao, Wang, Lin and Yu, 2008). ``rest`` counts the
    trigrams from that position onward. The ordering only has to be consistent across names, so
    frequencies are approximated per hash slot.
    """

    def get_slot(hash_value: Column) -> Column:
        return pmod(hash_value, lit(_FREQUENCY_SLOTS))

    tokens = signatures.select(explode("hashes").alias("hash"))
    counts_by_slot = dict(tokens.groupBy(get_slot(col("hash"))).count().collect())
    capped_counts = [
        min(counts_by_slot.get(slot, 0), 2**30) for slot in range(_FREQUENCY_SLOTS)
    ]
    frequencies = array_literal(capped_counts, "array<bigint>")
    rarest_first = sort_array(
        transform(
            "hashes",
            lambda hash_value: shiftleft(frequencies[get_slot(hash_value)], 32)
            + hash_value,
        )
    )
    size = col("entry.size")
    prefix = F.slice(
        rarest_first, 1, (size * (1 - threshold) + _EPSILON).cast("int") + 1
    )
    members = signatures.withColumn("prefix", prefix).withColumn(
        "bucket", explode("bands")
    )
    return (
        _filter_by_buckets(members.select("bucket", "entry", "prefix"), large_buckets)
        .select("bucket", "entry", posexplode("prefix").alias("at", "trigram"))
        .select(xxhash64("bucket", "trigram"), "entry", size - col("at"))
    )


def _generate_candidate_pairs(cells: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs within each cell that pass the size, positional and bitmask filters."""
    # Salt cells that are still large to spread their pairs across tiles.
    large_cells = cells.groupBy("cell").agg(
        ceil(count("*") / _NAMES_PER_TILE).alias("tiles")
    )
    large_cells = materialize(large_cells.filter("tiles > 1"), "large-cells")
    tiled = lookup_join(cells, large_cells, ["cell"]).fillna({"tiles": 1})

    def build_join_side(alias: str, tile: Column) -> DataFrame:
        remaining_trigrams = col("rest").alias(f"rest_{alias}")
        return tiled.select(
            "cell", tile.alias("tile"), col("entry").alias(alias), remaining_trigrams
        )

    salted = build_join_side("a", pmod(xxhash64("entry.name"), col("tiles")))
    replicated = build_join_side("b", explode(sequence(lit(0), col("tiles") - 1)))
    total_size = col("a.size") + col("b.size")
    min_overlap = total_size * (threshold / (1 + threshold)) - _EPSILON
    # Each bit that differs between the masks implies a trigram that only one name has.
    hamming_distance = sum(
        bit_count(col(f"a.mask_{word_index}").bitwiseXOR(col(f"b.mask_{word_index}")))
        for word_index in range(_MASK_WORDS)
    )
    return (
        salted.join(replicated.hint("merge"), ["cell", "tile"])
        .filter(
            least("rest_a", "rest_b", (total_size - hamming_distance) / 2)
            >= min_overlap
        )
        .filter(col("a.name") < col("b.name"))
        .select(col("a.name").alias("name_a"), col("b.name").alias("name_b"))
        .distinct()
    )


def _verify_candidate_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    overlap = F.size(array_intersect("set_a", "set_b"))
    similarity = overlap / (F.size("set_a") + F.size("set_b") - overlap)
    trigram_sets = candidates.withColumns(
        {f"set_{side}": trigrams(f"name_{side}") for side in "ab"}
    )
    scored = compute_once(trigram_sets, similarity=similarity).select(
        *candidates.columns, "similarity"
    )
    return scored.filter(col("similarity") >= threshold)


def _band_keys(threshold: float) -> Column:
    """Return one key per band of the MinHash signature of ``hashes``, sizing bands by ``threshold``."""
    rows_per_band = max(1, math.floor(math.log(_BAND_HIT_RATE, threshold)))
    num_bands = math.ceil(math.log(_MISS_RATE, 1 - threshold**rows_per_band))
    multipliers = (
        np.random.default_rng(0).integers(
            0, 1 << 32, (num_bands, rows_per_band), np.uint32
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_band_keys(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint32)
        offsets = hash_sets.offsets.to_numpy()
        keys = np.zeros((num_bands, len(hash_sets)), dtype=np.uint64)
        for key, band_multipliers in zip(keys, multipliers, strict=True):
            for multiplier in band_multipliers:
                key *= np.uint64(0x9E3779B97F4A7C15)
                key += np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1] - offsets[0]
                )
        output_offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(output_offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys("hashes")
