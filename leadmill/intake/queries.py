"""Intake jobs that run on the remote listing and landed files in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from leadmill.intake import landing
from leadmill.intake.extract import extract_archives
from leadmill.intake.manifest import find_changed_months, build_manifest
from leadmill.schemas import ESTABLISHMENTS
from leadmill.sources.archives import LINEAGE_COLUMNS, scan_archives
from leadmill.sources.tables import read_table, read_tables
from leadmill.storage.reports import write_report
from leadmill.storage.scratch import create_scratch_folder

RUN_TIME = datetime(2026, 12, 20, tzinfo=UTC)


def release_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's listing with entry names, folders and relevance flags."""
    return build_manifest(read_table(spark, data_dir, "remote_listing"))


def updated_months(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the recently modified releases with their load order."""
    return find_changed_months(read_table(spark, data_dir, "remote_listing"), as_of)


def download_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Plan which archives to fetch or skip for the recently modified releases."""
    listing, landed = _read_listing_and_landed(spark, data_dir)
    return landing.plan_downloads(listing, landed, find_changed_months(listing, as_of))


def missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and name of each expected archive that is absent or empty."""
    return landing.find_missing(*_read_listing_and_landed(spark, data_dir))


def month_completeness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the completeness of each listed month and write a report of missing archives."""
    listing, landed = _read_listing_and_landed(spark, data_dir)
    output = output or create_scratch_folder(spark, "completeness")
    write_report(landing.find_missing(listing, landed), output, "missing_archives")
    return landing.completeness(listing, landed)


def stale_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty landed files that have the wrong size or have since been republished."""
    return landing.find_stale(*_read_listing_and_landed(spark, data_dir))


def archive_repair_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the expected archives that must be refetched, with the reason for each."""
    listing, landed = _read_listing_and_landed(spark, data_dir)
    return landing.plan_repairs(listing, landed, find_changed_months(listing, as_of))


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of every landed archive."""
    return landing.audit_landed_archives(read_table(spark, data_dir, "landed_files"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes by month and status: absent, empty, failed, ok or unexpected."""
    return landing.summarise_ingestion(*_read_listing_and_landed(spark, data_dir))


def extract_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the landed archives, write a report of failures and return the extracted files."""
    output = output or create_scratch_folder(spark, "extracted")
    extraction = extract_archives(read_table(spark, data_dir, "landed_files"), output)
    write_report(extraction.failed, output, "failed_archives")
    return extraction.files


def scan_zipped_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read establishment records with lineage columns directly from the landed archives."""
    records = scan_archives(read_table(spark, data_dir, "landed_files"), ESTABLISHMENTS)
    return records.select(*LINEAGE_COLUMNS, *ESTABLISHMENTS.kept)


def _read_listing_and_landed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "remote_listing", "landed_files")
