"""Company-level sales account metrics. Each function expects records from a single release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from leadmill.functions.columns import max_aggregates, unpivot_values
from leadmill.functions.fields import is_head_office, parse_capital
from leadmill.operators.records import filter_active, deduplicate_by_max
from leadmill.schemas import COMPANY_ID_COLUMN, IDENTIFIER_COLUMNS

MONEY_TYPE = "decimal(38,2)"


def compute_company_footprints(
    establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count each company's active establishments and their locations, and find its main state.

    Establishments are pre-aggregated by location to avoid skew, so even the largest company
    contributes only a few rows to the per-company aggregation.
    """
    active_establishments = deduplicate_by_max(
        filter_active(establishments).dropna(subset=list(IDENTIFIER_COLUMNS)),
        IDENTIFIER_COLUMNS,
        ["uf", "municipio"],
    )
    is_state = col("kind") == "uf"
    state = when(is_state, col("place"))
    top_state = F.min(when(state.isNotNull(), struct(-col("count"), "place")))
    locations = unpivot_values({"uf": "uf", "municipio": "municipio"})
    footprints = (
        active_establishments.select(
            COMPANY_ID_COLUMN, locations.alias("kind", "place")
        )
        .groupBy(COMPANY_ID_COLUMN, "kind", "place")
        .count()
        .groupBy(COMPANY_ID_COLUMN)
        .agg(
            F.sum(when(is_state, col("count"))).alias("establishments"),
            count(state).alias("states"),
            count(when(~is_state, col("place"))).alias("municipalities"),
            top_state["place"].alias("main_uf"),
        )
    )
    return footprints.join(
        deduplicate_by_max(companies, [COMPANY_ID_COLUMN], ["razao_social"]),
        COMPANY_ID_COLUMN,
        "left",
    ).select(
        COMPANY_ID_COLUMN,
        "razao_social",
        "establishments",
        "states",
        "municipalities",
        "main_uf",
    )


def get_declared_capital(companies: DataFrame, *columns: str) -> DataFrame:
    """Return each company's maximum ``capital`` and ``columns`` over rows whose capital parses."""
    return (
        companies.withColumn("capital", parse_capital())
        .dropna(subset=[COMPANY_ID_COLUMN, "capital"])
        .groupBy(COMPANY_ID_COLUMN)
        .agg(*max_aggregates("capital", *columns))
    )


def aggregate_capital_by_head_office(
    establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate declared capital by state and activity of active head offices, once per company."""
    head_offices = (
        filter_active(establishments)
        .filter(is_head_office() & col(COMPANY_ID_COLUMN).isNotNull())
        .groupBy(COMPANY_ID_COLUMN)
        .agg(F.max("uf").alias("uf"), F.max("cnae_fiscal_principal").alias("cnae"))
    )
    return (
        head_offices.join(get_declared_capital(companies), COMPANY_ID_COLUMN, "left")
        .groupBy("uf", "cnae")
        .agg(
            count("*").alias("companies"),
            count("capital").alias("with_capital"),
            F.sum(col("capital").cast(MONEY_TYPE)).alias("total_capital"),
            F.max("capital").cast(MONEY_TYPE).alias("max_capital"),
        )
    )
