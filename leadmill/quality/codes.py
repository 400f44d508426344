"""Referential integrity and label drift checks for establishments and their lookup tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, min_by, when

from leadmill.functions.columns import unpivot_values, coalesce_zero
from leadmill.operators.dimensions import get_monthly_labels
from leadmill.operators.joins import apply_bloom_filter
from leadmill.operators.months import filter_latest_month, get_latest_month
from leadmill.operators.records import filter_active
from leadmill.schemas import COMPANY_ID_COLUMN, MONTH_COLUMN
from leadmill.sources.releases import Registry
from leadmill.storage.scratch import materialize


def find_unmatched_references(registry: Registry) -> DataFrame:
    """Return active records' unmatched company and code references, with their arrival month.

    A company must be in the same release. A code may also come from an earlier release, since the
    dimension tables retain it.
    """
    active_df = filter_active(registry.establishments)
    unmatched_by_kind = {
        "company": _find_missing_companies(active_df, registry.companies),
        "activity": _find_unmatched_codes(
            _count_references(active_df, "cnae_fiscal_principal"), registry.activities
        ),
        "municipality": _find_unmatched_codes(
            _count_references(active_df, "municipio"), registry.municipalities
        ),
    }
    tagged_dfs = (
        df.withColumn("reference_kind", lit(kind))
        for kind, df in unmatched_by_kind.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs).select(
        MONTH_COLUMN, "reference_kind", "missing_value", "record_count", "arrives_in"
    )


def detect_label_drift(registry: Registry) -> DataFrame:
    """Return codes ``renamed`` or ``withdrawn`` since first load, with affected record counts."""
    join_keys = ["dim_table", "codigo"]
    drifted_codes = _detect_dimension_drift(
        "dim_cnae", registry.activities, "descricao"
    ).union(_detect_dimension_drift("dim_municipio", registry.municipalities, "nome"))
    foreign_keys = {"dim_cnae": "cnae_fiscal_principal", "dim_municipio": "municipio"}
    reference_counts = (
        filter_active(filter_latest_month(registry.establishments))
        .select(unpivot_values(foreign_keys).alias(*join_keys))
        .groupBy(join_keys)
        .count()
    )
    return drifted_codes.join(reference_counts, join_keys, "left").select(
        *drifted_codes.columns, coalesce_zero("count").alias("active_records")
    )


def _find_missing_companies(
    establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return companies that are referenced in a release but missing from it.

    The arrival month is only looked up for this small subset.
    """
    group_keys = [COMPANY_ID_COLUMN, MONTH_COLUMN]
    company_ids = establishments.select(*group_keys, lit(False).alias("listed")).union(
        companies.select(*group_keys, lit(True))
    )
    missing_df = (
        company_ids.filter(col(COMPANY_ID_COLUMN).isNotNull())
        .groupBy(group_keys)
        .agg(count("*").alias("record_count"), bool_or("listed").alias("listed"))
        .filter(~col("listed"))
    )
    missing_df = materialize(missing_df.drop("listed"), "absent-companies")
    company_months = companies.select(
        COMPANY_ID_COLUMN, col(MONTH_COLUMN).alias("listed_in")
    )
    arrival_month = F.min(when(col("listed_in") > col(MONTH_COLUMN), col("listed_in")))
    return (
        missing_df.join(
            apply_bloom_filter(
                company_months, missing_df, [COMPANY_ID_COLUMN]
            ).distinct(),
            COMPANY_ID_COLUMN,
            "left",
        )
        .groupBy(missing_df.columns)
        .agg(arrival_month.alias("arrives_in"))
        .withColumnRenamed(COMPANY_ID_COLUMN, "missing_value")
    )


def _count_references(df: DataFrame, column: str) -> DataFrame:
    references = df.select(MONTH_COLUMN, col(column).alias("missing_value")).dropna()
    return references.groupBy(MONTH_COLUMN, "missing_value").agg(
        count("*").alias("record_count")
    )


def _find_unmatched_codes(reference_counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Return references to codes that arrive late or never appear in a code list."""
    arrival_months = codes.groupBy(col("codigo").alias("missing_value")).agg(
        F.min(MONTH_COLUMN).alias("arrives_in")
    )
    is_unmatched = col("arrives_in").isNull() | (col("arrives_in") > col(MONTH_COLUMN))
    return reference_counts.join(arrival_months, "missing_value", "left").filter(
        is_unmatched
    )


def _detect_dimension_drift(
    table: str, codes: DataFrame, label_column: str
) -> DataFrame:
    stored_label = col("stored_label")
    last_label = col("last_label")
    is_withdrawn = col("last_month") < get_latest_month(codes)
    return (
        get_monthly_labels(codes, label_column)
        .groupBy("codigo")
        .agg(
            min_by(label_column, MONTH_COLUMN).alias("stored_label"),
            max_by(label_column, MONTH_COLUMN).alias("last_label"),
            F.max(MONTH_COLUMN).alias("last_month"),
        )
        .filter(is_withdrawn | ~stored_label.eqNullSafe(last_label))
        .select(
            lit(table).alias("dim_table"),
            "codigo",
            when(is_withdrawn, "withdrawn").otherwise("renamed").alias("drift"),
            stored_label,
            when(~is_withdrawn, last_label).alias("newest_label"),
        )
    )
