"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling raw values."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadmill.functions.columns import ColumnOrName, array_literal, as_column
from leadmill.functions.fields import extract_division, email_domain
from leadmill.functions.identifiers import extract_company_id
from leadmill.markets.accounts import MONEY_TYPE, get_declared_capital
from leadmill.operators.evaluation import compute_once
from leadmill.schemas import MONTH_COLUMN
from leadmill.storage.table import Table

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.1%.
_KLL_SIZE = 4096
# With this many counters, the frequency error is below 0.04% of the row count.
_TRACKED_DOMAINS = 10_000

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_segment_reach(history: DataFrame) -> DataFrame:
    """Count leads and estimate distinct companies and e-mails per month, state and division."""
    return history.groupBy(
        MONTH_COLUMN, "uf", extract_division("cnae").alias("division")
    ).agg(
        count("*").alias("lead_count"),
        hll_sketch_estimate(_distinct_sketch(extract_company_id())).alias(
            "approx_companies"
        ),
        hll_sketch_estimate(_distinct_sketch("email")).alias("approx_emails"),
    )


class ReachSketches:
    """Persisted HLL sketches of leads per state and month, mergeable over any range of months."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(
            f"uf string, {MONTH_COLUMN} string, leads bigint, sketch binary"
        )
        self.table = Table(spark, path, schema, MONTH_COLUMN)

    def update(self, snapshots: DataFrame) -> None:
        """Build sketches from complete monthly snapshots and overwrite those months' partitions."""
        sketches = snapshots.groupBy("uf", MONTH_COLUMN).agg(
            count("*").alias("leads"), _distinct_sketch("cnpj").alias("sketch")
        )
        self.table.replace_partitions(sketches)

    def all_ranges(self) -> DataFrame:
        """Count rows and estimate distinct leads per state for every non-empty month range."""
        months = array_literal(self.table.partitions())
        sketches = self.table.read().filter(col("uf").isNotNull())
        state_months = (
            sketches.select("uf").distinct().withColumn(MONTH_COLUMN, explode(months))
        )
        cumulative_window = Window.partitionBy("uf", "from_month").orderBy(MONTH_COLUMN)
        start_months = F.filter(months, lambda month: month <= col(MONTH_COLUMN))
        return (
            state_months.join(sketches, ["uf", MONTH_COLUMN], "left")
            .withColumn("from_month", explode(start_months))
            .select(
                "uf",
                "from_month",
                col(MONTH_COLUMN).alias("to_month"),
                F.sum("leads").over(cumulative_window).alias("snapshot_rows"),
                hll_sketch_estimate(
                    hll_union_agg("sketch").over(cumulative_window)
                ).alias("approx_leads"),
            )
            .filter(col("snapshot_rows").isNotNull())
        )


def estimate_capital_quantiles(companies: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of declared capital by legal form and size class.

    The sketch stores integer cents. Spark's percentile functions use floating point, which loses
    precision beyond 15 digits and would return amounts that no company declared.
    """
    group_columns = ["natureza_juridica", "porte_empresa"]
    cents = (col("capital") * 100).cast("long")
    quantiles = [
        (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(20,0)")
            / 100
        )
        .cast(MONEY_TYPE)
        .alias(name)
        for name, rank in _QUANTILES.items()
    ]
    return (
        get_declared_capital(companies, *group_columns)
        .groupBy(group_columns)
        .agg(
            count("*").alias("companies"),
            kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
        .select(*group_columns, "companies", *quantiles)
    )


def estimate_frequent_domains(
    history: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return each month's e-mail domains with an estimated share of at least ``min_share``.

    Shares are relative to the leads that have an e-mail domain.
    """
    max_domains = math.ceil(1 / min_share) + 1
    top_domains = call_function(
        "approx_top_k",
        col("domain"),
        lit(2 * max_domains),
        lit(max(_TRACKED_DOMAINS, 2 * max_domains)),
    )
    return (
        compute_once(history, domain=email_domain("email"))
        .filter(col("domain").isNotNull())
        .groupBy(MONTH_COLUMN)
        .agg(count("*").alias("leads"), top_domains.alias("top"))
        .select(
            MONTH_COLUMN, "leads", inline("top").alias("email_domain", "approx_leads")
        )
        .filter(col("approx_leads") >= min_share * col("leads"))
        .drop("leads")
    )


def _distinct_sketch(value: ColumnOrName) -> Column:
    # Hash the value so that empty strings are counted; the sketch would otherwise skip them.
    value_hash = when(as_column(value).isNotNull(), xxhash64(value))
    return hll_sketch_agg(value_hash, _HLL_LOG_REGISTERS)
