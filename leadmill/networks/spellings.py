"""Generate the name variants needed for fuzzy matching within a block (a building or contact).

A name has one variant for each letter that could be a typo, but few of them are shared with
another name in the same block. Unshared variants all match only the name's own rows, so keeping
one representative is enough to preserve every group of similar names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leadmill.functions.columns import ColumnOrName
from leadmill.functions.matching import build_fuzzy_name_keys
from leadmill.operators.evaluation import compute_once
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

# Largest block, in rows, whose names are collected into one array. Does not affect the result.
_MOST_GATHERED = 20_000


def with_name_variants(df: DataFrame, block_columns: Sequence[str]) -> DataFrame:
    """Emit each row once per ``spelling`` that its ``name`` shares with another name in its block.

    If the name has unshared variants, one extra row represents all of them.
    The input is scanned several times, so it should be materialized.
    """
    df = df.withColumn("_place", xxhash64(*block_columns))
    shared_variants = _find_shared_variants(df.select("_place", "name"))
    variants_by_name = shared_variants.groupBy("_entry").agg(
        collect_set("spelling").alias("_shared")
    )
    df = lookup_join(
        df.withColumn("_entry", _entry("name")).drop("_place"),
        materialize(variants_by_name, "shared-spellings"),
        ["_entry"],
    )
    first_unshared = F.slice(
        array_except(build_fuzzy_name_keys("name"), "_shared"), 1, 1
    )
    variants = when(col("_shared").isNotNull(), concat("_shared", first_unshared))
    variant = explode(variants.otherwise(array(xxhash64("name"))))
    return df.withColumn("spelling", variant).drop("_entry", "_shared")


def _entry(name: ColumnOrName) -> Column:
    """Return a hash key for the (block, name) pair."""
    return xxhash64("_place", name).alias("_entry")


def _find_shared_variants(names: DataFrame) -> DataFrame:
    """Find variants shared by multiple names in a block, with one row per variant and name."""
    large_blocks = names.groupBy("_place").count().filter(col("count") > _MOST_GATHERED)
    large_blocks = materialize(large_blocks.select("_place"), "crowded-places")
    return _find_shared_variants_by_location(
        lookup_join(names, large_blocks, ["_place"], "left_anti")
    ).unionByName(
        _find_shared_variants_by_spelling(
            lookup_join(names, large_blocks, ["_place"], "left_semi")
        )
    )


def _find_shared_variants_by_location(names: DataFrame) -> DataFrame:
    """Find duplicates in a sorted array of each block's variants, shuffling only the names."""

    def build_variants(name: Column) -> Column:
        return transform(
            build_fuzzy_name_keys(name),
            lambda key: struct(key.alias("spelling"), _entry(name)),
        )

    def is_duplicate(item: Column, index: Column) -> Column:
        return item.spelling.isin(
            *(get("spelt", index + offset).spelling for offset in (-1, 1))
        )

    blocks = names.groupBy("_place").agg(collect_set("name").alias("names"))
    sorted_variants = sort_array(flatten(transform("names", build_variants)))
    blocks = compute_once(blocks.filter(size("names") > 1), spelt=sorted_variants)
    return blocks.select(inline(F.filter("spelt", is_duplicate)))


def _find_shared_variants_by_spelling(names: DataFrame) -> DataFrame:
    """Split blocks across tasks by variant. Each matches at most one longer name per insertion."""
    variant = explode(build_fuzzy_name_keys("name")).alias("spelling")
    return (
        names.distinct()
        .select("_place", variant, _entry("name"))
        .groupBy("_place", "spelling")
        .agg(collect_list("_entry").alias("entries"))
        .filter(size("entries") > 1)
        .select("spelling", explode("entries").alias("_entry"))
    )
