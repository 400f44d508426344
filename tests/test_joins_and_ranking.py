import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from leadmill.operators.joins import lookup_join, apply_bloom_filter
from leadmill.operators.ranking import top_n_per_group, with_row_number
from tests.support import to_multiset, create_df, get_physical_plan, setting


def get_max_partition_share(spark, build_df):
    """Return the fraction of rows in the largest partition, using 64 shuffle partitions."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "64"),
    ):
        partition_sizes = (
            build_df().rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
        )
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") < num_rows / 3, 0).when(col("id") >= num_rows / 2, col("id"))
    return spark.range(num_rows).withColumn("key", key)


def create_even_keys_df(spark, end):
    return spark.range(0, end, 2).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcast, how):
    df = create_skewed_df(spark, 3000)
    lookup_df = create_even_keys_df(spark, 3000)
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_hashed_keys_match_across_integer_widths(spark, no_broadcast):
    df = create_skewed_df(spark, 3000).withColumn("key", col("key").cast("int"))
    lookup_df = create_even_keys_df(spark, 3000)
    assert to_multiset(lookup_join(df, lookup_df, ["key"])) == to_multiset(
        df.join(lookup_df, "key", "left")
    )
    assert (
        apply_bloom_filter(df, lookup_df, ["key"]).count()
        >= df.join(lookup_df, "key").count()
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, no_broadcast):
    df = create_skewed_df(spark, 30_000)
    lookup_df = create_even_keys_df(spark, 30_000)
    assert (
        get_max_partition_share(spark, lambda: df.join(lookup_df, "key", "left")) > 0.33
    )
    assert (
        get_max_partition_share(spark, lambda: lookup_join(df, lookup_df, ["key"]))
        < 0.05
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = create_skewed_df(spark, 3_000_000)
    assert "Broadcast" in get_physical_plan(
        lookup_join(df, create_even_keys_df(spark, 100), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, create_even_keys_df(spark, 10**9), ["key"])
    )


def test_exploded_table_is_not_broadcast(spark):
    exploded_df = spark.range(10).select(
        explode(sequence("id", lit(1000))).alias("key")
    )
    df = create_skewed_df(spark, 3_000_000)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, exploded_df.distinct(), ["key"])
    )
    large_df = create_even_keys_df(spark, 10**9)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(exploded_df, large_df, ["key"], "inner")
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = create_df(
        spark, "key long", [(None,), *[(key,) for key in range(150_000, 160_000)]]
    )
    filtered_df = apply_bloom_filter(create_skewed_df(spark, 300_000), keys_df, ["key"])
    assert (
        filtered_df.filter("key IS NULL OR key BETWEEN 150000 AND 159999").count()
        == 60_000
    )
    assert filtered_df.count() < 60_050


@pytest.mark.parametrize("up_to", [None, 1, 700])
@pytest.mark.parametrize("group", [[], ["team"]])
def test_row_number_matches_sort_order_within_each_group(spark, group, up_to):
    choice = random.Random(1).choice
    rows = [
        (choice(["a", "a", "b", None]), choice([0.1, 1e-30]), f"é{n}")
        for n in range(2000)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        groups[row[0] if group else 0].append(row)
    expected = [
        (*row, rank)
        for group_rows in groups.values()
        for rank, row in enumerate(group_rows[:up_to], 1)
    ]

    players_df = create_df(spark, "team string, score double, name string", rows)
    actual_df = with_row_number(
        players_df, group, [-col("score"), "name"], "at", up_to and lit(up_to)
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_row_number_spreads_large_group_across_partitions(spark):
    df = create_skewed_df(spark, 30_000)
    assert (
        get_max_partition_share(
            spark, lambda: with_row_number(df, ["key"], ["id"], "at")
        )
        < 0.08
    )
    assert (
        get_max_partition_share(spark, lambda: with_row_number(df, [], ["id"], "at"))
        < 0.08
    )


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), [], ["id"], "at").collect() == []


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(create_skewed_df(spark, 30), ["key"], ["id"], 2, "rank")
    assert "Partial" in get_physical_plan(top_df)
    assert to_multiset(top_df.filter("key = 0")) == to_multiset([(0, 0, 1), (1, 0, 2)])
