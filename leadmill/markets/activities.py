"""Indexing and co-occurrence analysis of establishments' principal and secondary activities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    posexplode,
    size,
    sort_array,
    split,
    trim,
)

from leadmill.functions.columns import max_aggregates
from leadmill.functions.fields import parse_activity_code
from leadmill.operators.joins import lookup_join
from leadmill.operators.records import filter_active, filter_complete_identifiers
from leadmill.storage.scratch import materialize


def get_declared_activities(establishments: DataFrame) -> DataFrame:
    """Return one row per active ``cnpj`` and valid declared ``cnae``, with ``is_principal``."""
    secondary_codes = coalesce(split("cnae_fiscal_secundaria", ","), array())
    codes = array_prepend(secondary_codes, col("cnae_fiscal_principal"))
    return (
        filter_complete_identifiers(filter_active(establishments))
        .select("cnpj", posexplode(codes).alias("at", "code"))
        .withColumn("cnae", trim("code"))
        .filter(parse_activity_code("cnae").isNotNull())
        .groupBy("cnpj", "cnae")
        .agg((F.min("at") == 0).alias("is_principal"))
    )


def build_search_index(establishments: DataFrame) -> DataFrame:
    """Build an inverted index from activity to active establishments and their locations."""
    locations = (
        filter_complete_identifiers(filter_active(establishments))
        .groupBy("cnpj")
        .agg(*max_aggregates("uf", "municipio"))
    )
    entries = get_declared_activities(establishments).join(locations, "cnpj")
    return entries.select("cnae", "cnpj", "is_principal", "uf", "municipio")


def collect_activity_sets(activities: DataFrame) -> DataFrame:
    """Collect sorted ``codes`` per ``cnpj``. The number of distinct codes bounds the array size."""
    return activities.groupBy("cnpj").agg(
        sort_array(collect_list("cnae")).alias("codes")
    )


def count_activity_pairs(activity_set_counts: DataFrame) -> DataFrame:
    """Count the establishments declaring each pair ``cnae_a`` < ``cnae_b``, as ``together``.

    Each distinct set of codes is exploded once, however many establishments share it. Map-side
    aggregation means that each task shuffles only one row per pair of codes.
    """
    later_codes = F.slice("codes", col("at") + 2, size("codes"))
    return (
        activity_set_counts.select(
            "codes", "count", posexplode("codes").alias("at", "cnae_a")
        )
        .select("cnae_a", explode(later_codes).alias("cnae_b"), "count")
        .groupBy("cnae_a", "cnae_b")
        .agg(F.sum("count").alias("together"))
    )


def find_related_activities(
    establishments: DataFrame, min_support: int = 3
) -> DataFrame:
    """Return co-occurring activity pairs with their ``lift`` relative to independence.

    A pair can't be more frequent than either of its codes, so codes below ``min_support`` are
    pruned first. A long list of bogus codes therefore generates no pairs.
    """
    activities = materialize(
        get_declared_activities(establishments).drop("is_principal"), "declared"
    )
    frequent_codes = (
        activities.groupBy("cnae").count().filter(col("count") >= min_support)
    )
    frequent_codes = materialize(frequent_codes, "common-activities")
    activity_sets = collect_activity_sets(
        lookup_join(activities, frequent_codes, ["cnae"], "left_semi")
    )
    pairs = count_activity_pairs(activity_sets.groupBy("codes").count()).filter(
        col("together") >= min_support
    )
    for side in "ab":
        pairs = pairs.join(
            frequent_codes.toDF(f"cnae_{side}", f"count_{side}"), f"cnae_{side}"
        )
    total_establishments = activities.select(count_distinct("cnpj")).scalar()
    count_product = col("count_a").cast("double") * col("count_b")
    lift = col("together").cast("double") * total_establishments / count_product
    return pairs.select(
        "cnae_a", "cnae_b", "together", "count_a", "count_b", lift.alias("lift")
    )
