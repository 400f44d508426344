"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.months import in_month, filter_latest_month, get_latest_month
from leadmill.schemas import (
    ACTIVITIES,
    COMPANIES,
    ESTABLISHMENTS,
    MONTH_COLUMN,
    MUNICIPALITIES,
    SNAPSHOT_COLUMNS,
    string_schema,
)

_ESTABLISHMENT_SCHEMA = string_schema(
    [*ESTABLISHMENTS.fields, MONTH_COLUMN, "file_name"]
)
_LINES_SCHEMA = (
    f"file_name string, {MONTH_COLUMN} string, line_no bigint, line_text string"
)

TABLE_SCHEMAS = {
    "estabelecimentos": _ESTABLISHMENT_SCHEMA,
    "estabelecimentos_reissue": _ESTABLISHMENT_SCHEMA,
    "empresas": string_schema([*COMPANIES.fields, MONTH_COLUMN, "file_name"]),
    "cnaes": string_schema([*ACTIVITIES.fields, MONTH_COLUMN]),
    "municipios": string_schema([*MUNICIPALITIES.fields, MONTH_COLUMN]),
    "lead_history": string_schema(SNAPSHOT_COLUMNS),
    "lead_requests": (
        "request_id bigint, requested_at timestamp, route string, cnpj string, uf string, "
        f"cnae string, municipio string, {MONTH_COLUMN} string, page_limit bigint, page_offset bigint"
    ),
    "release_lines": _LINES_SCHEMA,
    "code_lines": _LINES_SCHEMA,
    "landed_files": (
        "file_name string, folder string, size_bytes bigint, landed_at timestamp, file_bytes binary"
    ),
    "remote_listing": "href string, last_modified timestamp, size_bytes bigint",
    "transfer_replies": (
        "file_name string, folder string, attempt_no bigint, http_status int, "
        "content_type string, file_bytes binary"
    ),
    "pending_registrations": string_schema(
        [*ESTABLISHMENTS.fields, "razao_social"]
    ).add("filing_id", "long"),
    "identity_reviews": (
        "review_id bigint, reviewed_at timestamp, cnpj_a string, cnpj_b string, "
        "same_business boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_latest_month(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table filtered to its latest month."""
    return filter_latest_month(read_table(spark, data_dir, name))


def read_latest_release(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read establishments and companies for the latest month that has establishments."""
    establishments, companies = read_tables(
        spark, data_dir, "estabelecimentos", "empresas"
    )
    month = get_latest_month(establishments)
    return in_month(establishments, month), in_month(companies, month)
