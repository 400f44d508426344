"""Establishment lifecycle analysis: registration, status transitions, closure and succession."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    product,
    sequence,
    size,
    struct,
    substring,
    unix_date,
    when,
)

from leadmill.functions.columns import array_literal
from leadmill.functions.fields import (
    parse_activity_code,
    extract_division,
    has_status,
    is_active,
    parse_date,
    build_address_key,
)
from leadmill.operators.evaluation import compute_once
from leadmill.operators.joins import lookup_join, apply_bloom_filter
from leadmill.operators.months import list_months, month_over_month
from leadmill.operators.ranking import top_n_per_group
from leadmill.operators.records import filter_complete_identifiers
from leadmill.schemas import ACTIVE, CLOSED, COMPANY_ID_COLUMN, MONTH_COLUMN
from leadmill.storage.scratch import materialize

MAX_SUCCESSION_GAP_DAYS = 180


def count_status_transitions(establishments_df: DataFrame) -> DataFrame:
    """Count establishments by status transition between consecutive releases.

    An establishment is active if any of its records is active, ``unknown`` if all of its statuses
    are null, and ``absent`` if it has no record in the release.
    """
    status = when(bool_or(is_active()), ACTIVE).otherwise(
        coalesce(F.max("situacao_cadastral"), lit("unknown"))
    )
    statuses_df = (
        filter_complete_identifiers(establishments_df)
        .groupBy("cnpj", MONTH_COLUMN)
        .agg(status.alias("status"))
    )
    return (
        month_over_month(
            statuses_df, "cnpj", ["status"], list_months(establishments_df)
        )
        .groupBy(
            MONTH_COLUMN,
            coalesce("before.status", lit("absent")).alias("from_status"),
            coalesce("after.status", lit("absent")).alias("to_status"),
        )
        .agg(count("*").alias("establishments"))
    )


def find_late_arrivals(establishments_df: DataFrame) -> DataFrame:
    """Find establishments missing from releases between their opening and first appearance."""
    opened_on = parse_date("data_inicio_atividade")
    # The minimum struct gives the first month and the earliest non-null opening date within it.
    sort_key = struct(
        col(MONTH_COLUMN).alias("first_month"),
        opened_on.isNull(),
        opened_on.alias("opened_on"),
    )
    opening_month = substring(col("opened_on").cast("string"), 1, 7)
    missed_months = F.filter(
        array_literal(list_months(establishments_df)),
        lambda month: (month < col("first_month")) & (month > opening_month),
    )
    return (
        filter_complete_identifiers(establishments_df)
        .groupBy("cnpj")
        .agg(F.min(sort_key).alias("first"))
        .select("cnpj", "first.first_month", "first.opened_on")
        .withColumn("releases_missed", size(missed_months))
        .filter(col("releases_missed") > 0)
    )


def compute_survival_curves(establishments_df: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier survival by activity division and age in years from a single release.

    Establishments still open on ``as_of`` are right-censored at that date. Later dates are ignored.
    """

    def parse_observed_date(column: str) -> Column:
        parsed_date = parse_date(column)
        return when(parsed_date <= lit(as_of), parsed_date)

    lifetimes_df = (
        filter_complete_identifiers(establishments_df)
        .groupBy("cnpj")
        .agg(
            extract_division(F.max(parse_activity_code("cnae_fiscal_principal"))).alias(
                "division"
            ),
            F.min(parse_observed_date("data_inicio_atividade")).alias("opened_on"),
            F.max(
                when(has_status(CLOSED), parse_observed_date("data_situacao_cadastral"))
            ).alias("end"),
            ((count_if(has_status(CLOSED)) > 0) & ~bool_or(is_active())).alias(
                "closed"
            ),
        )
    )
    age_days = datediff(
        when(col("closed"), col("end")).otherwise(lit(as_of)), "opened_on"
    )
    age_counts_df = (
        lifetimes_df.filter(col("division").isNotNull() & (age_days >= 0))
        .groupBy("division", floor(age_days / 365).cast("int").alias("age_years"))
        .agg(count("*").alias("ending"), count_if("closed").alias("closures"))
    )
    division_window = Window.partitionBy("division")
    at_risk = F.sum("ending").over(division_window.orderBy(desc("age_years")))
    survival_rate = 1 - col("closures") / col("at_risk")
    return (
        age_counts_df.select(
            "division", "age_years", at_risk.alias("at_risk"), "closures"
        )
        .filter(col("closures") > 0)
        .withColumn(
            "survival",
            product(survival_rate).over(division_window.orderBy("age_years")),
        )
    )


def find_successors(
    establishments_df: DataFrame, max_gap_days: int = MAX_SUCCESSION_GAP_DAYS
) -> DataFrame:
    """Match active establishments to another company's latest prior closure at the same address.

    Avoids a many-to-many join of openings and closures per address. Closures are converted to
    non-overlapping intervals and each opening joins to the one that contains it, so the per-row
    cost barely grows even for a skewed address shared by millions of rows.
    """

    def extract_events(status: str, date_column: str) -> DataFrame:
        records_df = filter_complete_identifiers(
            establishments_df.filter(has_status(status))
        )
        events_df = compute_once(
            records_df, site=build_address_key(), day=parse_date(date_column)
        )
        return events_df.select("cnpj", COMPANY_ID_COLUMN, "site", "day").dropna(
            subset=["site", "day"]
        )

    def bucket_date(date_column: str) -> Column:
        return floor(unix_date(date_column) / (max_gap_days + 1))

    join_keys = ["site", "period"]
    intervals_df = _build_closure_intervals(
        extract_events(CLOSED, "data_situacao_cadastral"), max_gap_days
    )
    buckets = sequence(bucket_date("first_day"), bucket_date("last_day"))
    intervals_df = materialize(
        intervals_df.withColumn("period", explode(buckets)), "succession-spans"
    )
    openings_df = extract_events(ACTIVE, "data_inicio_atividade").withColumn(
        "period", bucket_date("day")
    )
    openings_df = materialize(
        apply_bloom_filter(openings_df, intervals_df, join_keys).distinct(), "openings"
    )

    closure = when(
        col("nearest")[COMPANY_ID_COLUMN] == col(COMPANY_ID_COLUMN),
        col("nearest_other"),
    ).otherwise(col("nearest"))
    candidate = struct(
        datediff("day", closure["day"]).alias("gap_days"),
        closure["cnpj"].alias("predecessor_cnpj"),
        col("day").alias("opened_on"),
        closure["day"].alias("closed_on"),
    )
    return (
        lookup_join(openings_df, intervals_df, join_keys, "inner")
        .filter(col("day").between(col("first_day"), col("last_day")))
        .filter(candidate["gap_days"] <= max_gap_days)
        .groupBy("cnpj")
        .agg(F.min(candidate).alias("best"))
        .select("cnpj", "best.*")
        .select("cnpj", "predecessor_cnpj", "opened_on", "closed_on", "gap_days")
    )


def _build_closure_intervals(closures_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Build date intervals from each closure at a site to the next, capped at ``max_gap_days``.

    ``nearest`` is the latest closure so far. ``nearest_other`` is the latest closure of a different
    company, used when an opening belongs to the same company as ``nearest``. The result has at most
    one row per site and day.
    """
    per_company_df = closures_df.groupBy("site", "day", COMPANY_ID_COLUMN).agg(
        F.min("cnpj").alias("cnpj")
    )
    closure = struct("day", "cnpj", COMPANY_ID_COLUMN)
    site_day_window = Window.partitionBy("site", "day").orderBy(
        "cnpj", COMPANY_ID_COLUMN
    )
    daily_df = (
        top_n_per_group(
            per_company_df, ["site", "day"], ["cnpj", COMPANY_ID_COLUMN], 2, "rank"
        )
        .withColumn("runner_up", lead(closure).over(site_day_window))
        .filter(col("rank") == 1)
    )
    site_window = Window.partitionBy("site").orderBy("day")
    previous = lag(closure).over(site_window)
    previous_other = when(
        previous[COMPANY_ID_COLUMN] != col(COMPANY_ID_COLUMN), previous
    )
    day_before_next = date_sub(lead("day").over(site_window), 1)
    return daily_df.withColumn("other", coalesce("runner_up", previous_other)).select(
        "site",
        col("day").alias("first_day"),
        least(day_before_next, date_add("day", max_gap_days)).alias("last_day"),
        closure.alias("nearest"),
        last("other", ignorenulls=True).over(site_window).alias("nearest_other"),
    )
