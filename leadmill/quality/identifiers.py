"""Data quality checks for establishment identifiers and dimension keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from leadmill.functions.columns import concat_flag_names
from leadmill.functions.fields import is_active, phone
from leadmill.functions.identifiers import compute_check_digits, build_cnpj_key
from leadmill.functions.text import null_unless_matches
from leadmill.operators.evaluation import compute_once
from leadmill.operators.keys import find_invalid_keys, find_suspect_identifiers
from leadmill.operators.records import filter_active
from leadmill.schemas import IDENTIFIER_COLUMNS, MONTH_COLUMN


def find_key_violations(
    establishments: DataFrame, activities: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return null or duplicate primary keys per month and ``target_table``."""

    def select_keys(table: str, df: DataFrame, key_column: str) -> DataFrame:
        return df.select(
            lit(table).alias("target_table"),
            MONTH_COLUMN,
            col(key_column).alias("key_value"),
        )

    candidates = (
        select_keys(
            "leads", find_suspect_identifiers(establishments, [MONTH_COLUMN]), "cnpj"
        )
        .union(select_keys("dim_cnae", activities, "codigo"))
        .union(select_keys("dim_municipio", municipalities, "codigo"))
    )
    return find_invalid_keys(candidates, "key_value", ["target_table", MONTH_COLUMN])


def find_invalid_identifiers(establishments: DataFrame) -> DataFrame:
    """Return identifiers with a bad ``format`` or ``check_digit``, shuffling only invalid rows."""
    expected_dv = col("expected_dv")
    actual_dv = null_unless_matches("cnpj_dv", "[0-9]{2}")
    error_type = when(expected_dv.isNull() | actual_dv.isNull(), "format").otherwise(
        "check_digit"
    )
    return (
        compute_once(establishments, expected_dv=compute_check_digits())
        .filter(~(expected_dv == col("cnpj_dv")).eqNullSafe(True))
        .groupBy(*IDENTIFIER_COLUMNS, expected_dv)
        .agg(count("*").alias("record_count"))
        .select(
            *IDENTIFIER_COLUMNS, error_type.alias("fault"), expected_dv, "record_count"
        )
    )


def find_conflicting_records(establishments: DataFrame) -> DataFrame:
    """Return duplicate active records and their conflicting fields.

    ``is_blend`` is true when the lead built from the per-column maximums matches none of the
    duplicates. A record holding every maximum would also be the maximum struct, so a single
    aggregation is enough to check this.
    """
    comparison_columns = {
        "nome_fantasia": col("nome_fantasia"),
        "uf": col("uf"),
        "municipio": col("municipio"),
        "cnae": col("cnae_fiscal_principal"),
        "email": col("correio_eletronico"),
        "telefone": phone(),
    }
    conflicts = concat_flag_names(
        {name: F.min(name) != F.max(name) for name in comparison_columns}
    )
    max_values = struct(*[F.max(name).alias(name) for name in comparison_columns])
    return (
        filter_active(establishments)
        .dropna(subset=list(IDENTIFIER_COLUMNS))
        .withColumns(comparison_columns)
        .groupBy(*IDENTIFIER_COLUMNS, MONTH_COLUMN)
        .agg(
            count("*").alias("record_count"),
            conflicts.alias("conflicting_fields"),
            (F.max(struct(*comparison_columns)) != max_values).alias("is_blend"),
        )
        .filter(col("record_count") > 1)
        .select(
            MONTH_COLUMN,
            *IDENTIFIER_COLUMNS,
            "record_count",
            "conflicting_fields",
            "is_blend"
        )
    )


def reconcile_record_counts(establishments: DataFrame) -> DataFrame:
    """Count each month's records by load outcome. The counts sum to ``record_count``."""
    outcome = col("fate")
    is_keyed = outcome == "keyed"
    record_count = col("records")
    identifier_count = col("identifiers")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        establishments.withColumn(
            "fate",
            when(~is_active(), "not_active")
            .when(build_cnpj_key().isNull(), "null_key")
            .otherwise("keyed"),
        )
        .groupBy(
            MONTH_COLUMN,
            outcome,
            *[when(is_keyed, col(name)).alias(name) for name in IDENTIFIER_COLUMNS]
        )
        .count()
        .groupBy(MONTH_COLUMN, outcome, build_cnpj_key())
        .agg(F.sum("count").alias("records"), count("*").alias("identifiers"))
        .groupBy(MONTH_COLUMN)
        .agg(
            F.sum(record_count).alias("record_count"),
            sum_if(outcome == "not_active", record_count).alias("not_active"),
            sum_if(outcome == "null_key", record_count).alias("null_key"),
            sum_if(is_keyed, record_count - identifier_count).alias("collapsed"),
            sum_if(is_keyed & (identifier_count > 1), identifier_count).alias(
                "colliding"
            ),
            sum_if(is_keyed & (identifier_count == 1), identifier_count).alias(
                "lead_count"
            ),
        )
    )
