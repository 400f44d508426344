"""Cluster municipalities by their activity distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from leadmill.functions.columns import coalesce_zero
from leadmill.functions.fields import parse_activity_code, extract_division
from leadmill.markets.segments import PLACE_COLUMNS
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

NUM_CLUSTERS = 6
MIN_LEADS = 5

# Division codes have two digits.
_NUM_DIVISIONS = 100
_MOST_ITERATIONS = 500
_MOST_STARTS = 20


def cluster_municipalities(
    leads: DataFrame, num_clusters: int = NUM_CLUSTERS, min_leads: int = MIN_LEADS
) -> DataFrame:
    """Cluster municipalities with k-means on their share of leads in each activity division.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are fewer distinct
    activity profiles.
    """
    assigned = _assign_clusters(
        materialize(_profiles(leads, min_leads), "activity-profiles"), num_clusters
    )
    centroids = (
        assigned.select("cluster_id", posexplode("profile").alias("division", "share"))
        .groupBy("cluster_id", "division")
        .agg(avg("share").alias("share"))
        .groupBy("cluster_id")
        .agg(
            sort_array(collect_list(struct("division", "share")))["share"].alias(
                "centre"
            )
        )
    )
    distance = _euclidean_distance(col("profile"), col("centre"))
    return lookup_join(assigned, centroids, ["cluster_id"]).select(
        *PLACE_COLUMNS, "lead_count", "cluster_id", distance.alias("centre_distance")
    )


def _profiles(leads: DataFrame, min_leads: int) -> DataFrame:
    shares = transform(
        sequence(lit(0), lit(_NUM_DIVISIONS - 1)),
        lambda division: coalesce_zero(col("counts")[division]) / col("lead_count"),
    )
    return (
        leads.select(
            *PLACE_COLUMNS,
            extract_division(parse_activity_code("cnae")).cast("int").alias("division"),
        )
        .dropna()
        .groupBy(*PLACE_COLUMNS, "division")
        .count()
        .groupBy(PLACE_COLUMNS)
        .agg(
            F.sum("count").alias("lead_count"),
            map_from_entries(collect_list(struct("division", "count"))).alias("counts"),
        )
        .filter(col("lead_count") >= min_leads)
        .select(*PLACE_COLUMNS, "lead_count", shares.alias("profile"))
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` from the first k-means run that converges with no empty clusters."""
    distinct_profiles = profiles.select("profile").distinct()
    if distinct_profiles.count() <= num_clusters:
        indexed_profiles = posexplode(sort_array(collect_list("profile")))
        cluster_lookup = distinct_profiles.select(
            indexed_profiles.alias("cluster_id", "profile")
        )
        return lookup_join(profiles, cluster_lookup, ["profile"])
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster_id", tol=0, maxIter=_MOST_ITERATIONS
    )
    for seed in range(_MOST_STARTS):
        model = kmeans.setSeed(seed).fit(features_df)
        if model.summary.numIter < _MOST_ITERATIONS and all(model.summary.clusterSizes):
            return materialize(
                model.transform(features_df).drop("features"), "clusters"
            )
    raise RuntimeError(
        f"None of {_MOST_STARTS} starts converged to {num_clusters} filled clusters"
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
