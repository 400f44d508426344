"""Lead churn, retention, relocation and growth metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from leadmill.functions.columns import array_literal, coalesce_zero
from leadmill.functions.identifiers import extract_company_id
from leadmill.operators.months import (
    list_months,
    month_over_month,
    get_latest_month,
    get_earliest_month,
)
from leadmill.operators.ranking import top_n_per_group
from leadmill.schemas import MONTH_COLUMN


def compute_churn_by_state(history: DataFrame) -> DataFrame:
    """Count opening, added, removed, moved-in, moved-out and closing leads per state and month."""
    before, after = col("before"), col("after")
    transitions = month_over_month(history, "cnpj", ["uf"], list_months(history))
    # A move between states is counted in both the origin and the destination.
    states = explode(array_distinct(array_compact(array(before, after))))
    was_in_state = before.eqNullSafe(col("state"))
    is_in_state = after.eqNullSafe(col("state"))
    metric_conditions = {
        "opening_leads": was_in_state,
        "added": before.isNull(),
        "removed": after.isNull(),
        "moved_in": before.isNotNull() & ~was_in_state,
        "moved_out": after.isNotNull() & ~is_in_state,
        "closing_leads": is_in_state,
    }
    agg_exprs = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    counts = (
        transitions.groupBy(MONTH_COLUMN, before, after)
        .count()
        .withColumn("state", states)
    )
    return counts.groupBy(MONTH_COLUMN, "state.uf").agg(*agg_exprs)


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first month and initial company size."""
    cohort_keys = ["cohort_month", "porte_empresa"]
    lead_window = Window.partitionBy("cnpj").orderBy(MONTH_COLUMN)
    cohort_counts = (
        history.select(
            F.first(MONTH_COLUMN).over(lead_window).alias("cohort_month"),
            F.first("porte_empresa").over(lead_window).alias("porte_empresa"),
            MONTH_COLUMN,
        )
        .groupBy(*cohort_keys, MONTH_COLUMN)
        .count()
        .groupBy(cohort_keys)
        .agg(
            map_from_entries(collect_list(struct(MONTH_COLUMN, "count"))).alias(
                "by_month"
            )
        )
    )
    cohort_size = col("by_month")[col("cohort_month")]
    retained = coalesce_zero(col("by_month")[col(MONTH_COLUMN)])
    return (
        cohort_counts.withColumn(
            MONTH_COLUMN, explode(array_literal(list_months(history)))
        )
        .filter(col(MONTH_COLUMN) >= col("cohort_month"))
        .select(
            *cohort_keys,
            MONTH_COLUMN,
            cohort_size.alias("cohort_size"),
            retained.alias("retained"),
            (retained / cohort_size).alias("retention"),
        )
    )


def count_relocations(history: DataFrame) -> DataFrame:
    """Count lead relocations and distinct companies per origin and destination municipality."""
    lead_window = Window.partitionBy("cnpj").orderBy(MONTH_COLUMN)
    transitions = history.dropna(subset=["uf", "municipio_nome"]).select(
        "cnpj",
        MONTH_COLUMN,
        lag("uf").over(lead_window).alias("from_uf"),
        lag("municipio_nome").over(lead_window).alias("from_municipio"),
        col("uf").alias("to_uf"),
        col("municipio_nome").alias("to_municipio"),
    )
    has_moved = (col("from_uf") != col("to_uf")) | (
        col("from_municipio") != col("to_municipio")
    )
    return (
        transitions.filter(has_moved)
        .groupBy("from_uf", "from_municipio", "to_uf", "to_municipio")
        .agg(
            count("*").alias("moves"),
            count_distinct(extract_company_id()).alias("companies"),
            F.max(MONTH_COLUMN).alias("last_month"),
        )
    )


def rank_activities_by_growth(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's top activities by net lead gain from the earliest to the latest month."""
    is_first = col(MONTH_COLUMN) == get_earliest_month(history)
    is_last = col(MONTH_COLUMN) == get_latest_month(history)
    first = col("first_leads")
    last = col("last_leads")
    gains = (
        history.filter(is_first | is_last)
        .select("uf", "cnae", is_first.alias("is_first"), is_last.alias("is_last"))
        .dropna(subset=["uf", "cnae"])
        .groupBy("uf", "cnae")
        .agg(
            count_if("is_first").alias("first_leads"),
            count_if("is_last").alias("last_leads"),
        )
        .filter(last > first)
        .withColumns({"gain": last - first, "growth": try_divide(last - first, first)})
    )
    return top_n_per_group(gains, ["uf"], [desc("gain"), "cnae"], top_n, "gain_rank")
