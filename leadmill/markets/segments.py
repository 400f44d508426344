"""Market segmentation by location and activity, computed from pre-aggregated lead counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from leadmill.functions.columns import coalesce_zero
from leadmill.functions.identifiers import extract_company_id
from leadmill.operators.joins import lookup_join
from leadmill.operators.ranking import top_n_per_group, with_row_number
from leadmill.schemas import COMPANY_ID_COLUMN, MONTH_COLUMN
from leadmill.storage.scratch import materialize

PLACE_COLUMNS = ["uf", "municipio_nome"]
MARKET_COLUMNS = [*PLACE_COLUMNS, "cnae"]

_GRAINS = {
    "all": [],
    "uf": ["uf"],
    "uf_municipio": PLACE_COLUMNS,
    "cnae": ["cnae"],
    "uf_cnae": ["uf", "cnae"],
    "uf_municipio_cnae": MARKET_COLUMNS,
}
_COUNT_COLUMNS = ("lead_count", "with_email", "with_phone")


def compute_segment_sizes(history: DataFrame) -> DataFrame:
    """Compute monthly lead counts, distinct companies and contact coverage at six market grains.

    Leads are first aggregated to one row per company and market. These rows are repartitioned by
    month and company before being exploded by grain, so the per-company sums need no extra shuffle.
    """
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    per_market = history.groupBy(
        MONTH_COLUMN, extract_company_id().alias(COMPANY_ID_COLUMN), *MARKET_COLUMNS
    ).agg(
        count("*").alias("lead_count"),
        count("email").alias("with_email"),
        count("telefone").alias("with_phone"),
    )
    per_company = (
        per_market.repartition(MONTH_COLUMN, COMPANY_ID_COLUMN)
        .select(
            MONTH_COLUMN,
            COMPANY_ID_COLUMN,
            *_COUNT_COLUMNS,
            inline(array(*map(_build_segment_key, _GRAINS)))
        )
        .groupBy(MONTH_COLUMN, COMPANY_ID_COLUMN, "grain", *MARKET_COLUMNS)
        .agg(*totals)
    )
    return per_company.groupBy(MONTH_COLUMN, "grain", *MARKET_COLUMNS).agg(
        totals[0], count("*").alias("companies"), *totals[1:]
    )


def find_top_activities(leads: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each municipality's top activities and location quotients (local / overall share)."""
    markets = _count_leads_by_market(leads)
    total_leads = markets.select(F.sum("lead_count")).scalar()
    local_share = col("lead_count") / _sum_leads_over(PLACE_COLUMNS)
    top_activities = top_n_per_group(
        markets.withColumn("local_share", local_share),
        PLACE_COLUMNS,
        [desc("lead_count"), "cnae"],
        top_n,
        "activity_rank",
    )
    location_quotient = col("local_share") / (col("activity_leads") / total_leads)
    return lookup_join(
        top_activities, _count_leads_by_activity(markets), ["cnae"], key_source=markets
    ).select(
        *MARKET_COLUMNS,
        "lead_count",
        "local_share",
        location_quotient.alias("location_quotient"),
        "activity_rank"
    )


def find_market_gaps(leads: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each municipality's top activities with under half the leads expected for its size.

    Ranking activities by expected leads gives the national ranking in every municipality. One with
    ``k`` well-served activities therefore has its top gaps within the first ``k + top_n`` ranks,
    which avoids a full cross join of municipalities and activities.
    """
    markets = _count_leads_by_market(leads)
    total_leads = markets.select(F.sum("lead_count")).scalar()
    activities = _count_leads_by_activity(markets)
    # Compare exact integers so that rounding can't misclassify a market right at the 50% threshold.
    count_product = col("place_leads").cast("decimal(17,0)") * col("activity_leads")
    is_gap = (2 * coalesce_zero("lead_count")).cast(
        "decimal(17,0)"
    ) * total_leads < count_product

    candidates = (
        lookup_join(markets, activities, ["cnae"])
        .withColumn("place_leads", _sum_leads_over(PLACE_COLUMNS))
        .withColumn("is_gap", is_gap)
        .groupBy(*PLACE_COLUMNS, "place_leads")
        .agg(count_if(~col("is_gap")).alias("served"))
        .withColumn("national_rank", explode(sequence(lit(1), col("served") + top_n)))
    )
    ranked_activities = with_row_number(
        activities, [], [-col("activity_leads"), "cnae"], "national_rank"
    )
    gaps = (
        candidates.join(ranked_activities, "national_rank")
        .join(markets, MARKET_COLUMNS, "left")
        .filter(is_gap)
        .withColumn("expected_leads", count_product.cast("double") / total_leads)
    )
    return top_n_per_group(
        gaps, PLACE_COLUMNS, ["national_rank"], top_n, "gap_rank"
    ).select(
        *MARKET_COLUMNS,
        coalesce_zero("lead_count").alias("lead_count"),
        "expected_leads",
        "gap_rank"
    )


def _build_segment_key(grain: str) -> Column:
    """Build the grouping key struct for ``grain``, with nulls in the rolled-up columns."""
    columns = [
        name if name in _GRAINS[grain] else lit(None).alias(name)
        for name in MARKET_COLUMNS
    ]
    return struct(lit(grain).alias("grain"), *columns)


def _count_leads_by_market(leads: DataFrame) -> DataFrame:
    counts = (
        leads.dropna(subset=MARKET_COLUMNS)
        .groupBy(MARKET_COLUMNS)
        .agg(count("*").alias("lead_count"))
    )
    return materialize(counts, "market-sizes")


def _count_leads_by_activity(markets: DataFrame) -> DataFrame:
    return markets.groupBy("cnae").agg(F.sum("lead_count").alias("activity_leads"))


def _sum_leads_over(partition_columns: list[str]) -> Column:
    return F.sum("lead_count").over(Window.partitionBy(partition_columns))
