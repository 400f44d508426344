"""Entry points that run the data quality reports on the releases in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadmill.operators.keys import find_rejected_identifiers
from leadmill.quality import codes, identifiers
from leadmill.quality.profile import profile_fields, detect_volume_changes
from leadmill.schemas import COMPANIES, ESTABLISHMENTS, MONTH_COLUMN, Dataset
from leadmill.sources.delimited import malformed_lines
from leadmill.sources.releases import Registry
from leadmill.sources.tables import read_table, read_tables
from leadmill.storage.reports import write_report
from leadmill.storage.scratch import create_scratch_folder


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every line that a load would skip to a quarantine table, along with the reason."""
    release_lines, code_lines = read_tables(
        spark, data_dir, "release_lines", "code_lines"
    )
    lines = release_lines.unionByName(code_lines).select(
        MONTH_COLUMN, "file_name", "line_no", "line_text"
    )
    output_dir = output_dir or create_scratch_folder(spark, "quarantine")
    return write_report(malformed_lines(lines), output_dir, "malformed_lines")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that would violate the primary key of the leads or dimension tables."""
    tables = read_tables(spark, data_dir, "estabelecimentos", "cnaes", "municipios")
    return identifiers.find_key_violations(*tables)


def withheld_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active identifiers rejected by each release's load, with the reason."""
    return find_rejected_identifiers(
        read_table(spark, data_dir, "estabelecimentos"), [MONTH_COLUMN]
    )


def cnpj_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report identifiers that are malformed or fail check digit validation."""
    return identifiers.find_invalid_identifiers(
        read_table(spark, data_dir, "estabelecimentos")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between duplicates, and leads that match none of their source records."""
    return identifiers.find_conflicting_records(
        read_table(spark, data_dir, "estabelecimentos")
    )


def release_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each release's source record count with its lead count."""
    return identifiers.reconcile_record_counts(
        read_table(spark, data_dir, "estabelecimentos")
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched company, activity and municipality references, with their arrival month."""
    return codes.find_unmatched_references(Registry.from_folder(spark, data_dir))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes whose stored label no longer matches the latest code list."""
    return codes.detect_label_drift(Registry.from_folder(spark, data_dir))


def release_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every establishment and company field in every release."""

    def profile_table(table: str, dataset: Dataset) -> DataFrame:
        field_stats = profile_fields(read_table(spark, data_dir, table), dataset.fields)
        return field_stats.select(lit(table).alias("dataset"), "*")

    return profile_table("estabelecimentos", ESTABLISHMENTS).union(
        profile_table("empresas", COMPANIES)
    )


def release_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active record counts per state across releases and flag significant drops."""
    return detect_volume_changes(read_table(spark, data_dir, "estabelecimentos"))
