"""Suggest likely undeclared activities for establishments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from leadmill.functions.columns import coalesce_zero
from leadmill.markets.activities import get_declared_activities
from leadmill.operators.joins import lookup_join
from leadmill.operators.ranking import top_n_per_group
from leadmill.storage.scratch import materialize

NUM_SUGGESTIONS = 5


def suggest_with_holdout(
    establishments: DataFrame, num_suggestions: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Suggest activities for each active establishment, with a ``hidden_cnae`` for evaluation.

    For establishments with two or more secondary-only codes, one is selected by hash and held out
    of both the training data and that establishment's input.
    """
    holdout_hash = when(~col("is_principal"), sha2(concat("cnpj", "cnae"), 256))
    holdout_code = when(count("lot") >= 2, min_by("cnae", "lot"))
    known_activities = (
        get_declared_activities(establishments)
        .withColumn("lot", holdout_hash)
        .groupBy("cnpj")
        .agg(
            F.max(when(col("is_principal"), col("cnae"))).alias("principal"),
            collect_list("cnae").alias("codes"),
            holdout_code.alias("hidden_cnae"),
        )
        .withColumn("codes", array_except("codes", array("hidden_cnae")))
    )
    suggestions = suggest_activities(
        materialize(known_activities, "known-activities"), num_suggestions
    )
    return suggestions.select(
        "cnpj", "suggestion_rank", "suggested_cnae", "hidden_cnae"
    )


def suggest_activities(
    known_activities: DataFrame, num_suggestions: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the most likely activities missing from each row's ``codes`` as ``suggested_cnae``.

    Codes that co-occur most often with the row's ``principal`` activity rank first, followed by
    the most frequent codes overall. Excluding declared codes removes at most ``size(codes)``
    entries, so each ranking is truncated to ``size(codes) + num_suggestions`` entries before it
    is collected into an array.
    """
    depth = (size("codes") + num_suggestions).alias("depth")
    counts = known_activities.select("principal", explode("codes").alias("cnae"))
    counts = materialize(counts.groupBy("principal", "cnae").count(), "activity-counts")
    # Null join keys never match, so map a missing principal to "", which has no co-occurring codes.
    keyed = known_activities.select(
        "*", coalesce("principal", lit("")).alias("group"), depth
    )
    required_depths = materialize(
        keyed.select("group", "depth").distinct(), "ranking-depths"
    )
    (max_depth,) = required_depths.agg(coalesce_zero(F.max("depth"))).first()

    order_by = [desc("count"), "cnae"]
    cooccurrences = counts.filter(col("cnae") != col("principal")).toDF(
        "group", "cnae", "count"
    )
    overall_counts = counts.groupBy("cnae").agg(F.sum("count").alias("count"))
    top_cooccurring = top_n_per_group(
        cooccurrences, ["group"], order_by, max_depth, "rank"
    )
    top_overall = top_n_per_group(
        overall_counts.orderBy(order_by).limit(max_depth),
        [],
        order_by,
        max_depth,
        "rank",
    )

    def collect_by_rank(column: str) -> Column:
        return array_compact(sort_array(collect_list(struct("rank", column)))[column])

    candidates = (
        required_depths.withColumn("rank", explode(sequence(lit(1), "depth")))
        .join(
            top_cooccurring.select("group", "rank", "cnae"), ["group", "rank"], "left"
        )
        .join(top_overall.select("rank", col("cnae").alias("common")), "rank", "left")
        .groupBy("group", "depth")
        .agg(
            concat(collect_by_rank("cnae"), collect_by_rank("common")).alias(
                "candidates"
            )
        )
    )
    top_suggestions = F.slice(array_except("candidates", "codes"), 1, num_suggestions)
    return (
        lookup_join(keyed, materialize(candidates, "candidates"), ["group", "depth"])
        .select(*known_activities.columns, top_suggestions.alias("best"))
        .select(
            *known_activities.columns,
            posexplode("best").alias("suggestion_rank", "suggested_cnae")
        )
        .withColumn("suggestion_rank", col("suggestion_rank") + 1)
    )
