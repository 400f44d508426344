"""Reconcile landed files with the publisher's listing by exact, case-sensitive name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_xor,
    col,
    concat_ws,
    count,
    lit,
    when,
    xxhash64,
)

from leadmill.functions.columns import coalesce_zero
from leadmill.functions.paths import is_month, is_relevant_archive, is_zip
from leadmill.intake.manifest import (
    expected_archives,
    get_listed_months,
    get_published_files,
)
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.archives import FILE_KEY, inspect_archives


def reconcile(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each expected archive with its ``landed_bytes`` and a ``has_landed`` flag.

    Any non-empty file counts as landed, even if it is corrupt or stale.
    """
    return (
        expected_archives(listing)
        .join(_sizes(landed), FILE_KEY, "left")
        .withColumn("has_landed", coalesce_zero("landed_bytes") > 0)
    )


def plan_downloads(
    listing: DataFrame,
    landed: DataFrame,
    months: DataFrame,
    refetch_stale: bool = False,
) -> DataFrame:
    """Decide whether to ``fetch`` or ``skip`` each expected archive in the given months.

    With ``refetch_stale``, files that have the wrong size or were republished count as absent.
    """
    if refetch_stale:
        landed = landed.join(find_stale(listing, landed), FILE_KEY, "left_anti")
    decision = when(col("has_landed"), "skip").otherwise("fetch")
    return (
        reconcile(listing, landed)
        .withColumnRenamed("folder", MONTH_COLUMN)
        .join(months, MONTH_COLUMN, "left_semi")
        .select(MONTH_COLUMN, "file_name", decision.alias("decision"), "landed_bytes")
    )


def find_missing(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the expected archives that are ``absent`` or ``empty``."""
    file_state = when(col("landed_bytes").isNull(), "absent").otherwise("empty")
    return (
        reconcile(listing, landed)
        .filter(~col("has_landed"))
        .select(
            col("folder").alias(MONTH_COLUMN),
            "file_name",
            file_state.alias("file_state"),
        )
    )


def completeness(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Return every listed month, marked complete if it has expected archives and none is missing."""
    missing_name = when(~col("has_landed"), col("file_name"))
    return (
        reconcile(listing, landed)
        .unionByName(get_listed_months(listing), allowMissingColumns=True)
        .groupBy(col("folder").alias(MONTH_COLUMN))
        .agg(
            count("file_name").alias("expected_archives"),
            count(missing_name).alias("missing_archives"),
            F.min(missing_name).alias("first_missing"),
        )
        .withColumn(
            "is_complete",
            (col("expected_archives") > 0) & (col("missing_archives") == 0),
        )
    )


def find_stale(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Return non-empty landed files that predate the published file or differ from it in size."""
    return (
        landed.filter(col("size_bytes") > 0)
        .join(get_published_files(listing), FILE_KEY)
        .select(
            *FILE_KEY,
            col("size_bytes").alias("landed_bytes"),
            "remote_bytes",
            "remote_modified",
            (col("remote_bytes") != col("size_bytes"))
            .eqNullSafe(True)
            .alias("size_differs"),
            (col("remote_modified") > col("landed_at"))
            .eqNullSafe(True)
            .alias("republished"),
        )
        .filter(col("size_differs") | col("republished"))
    )


def plan_repairs(listing: DataFrame, landed: DataFrame, months: DataFrame) -> DataFrame:
    """Return the expected archives to refetch, each with the first matching ``reason``.

    Reasons are checked in order: ``absent``, ``empty``, ``damaged``, ``wrong_size`` and
    ``republished`` since landing. ``in_look_back`` flags archives in ``months``, the look-back
    window of a regular run. Archives are validated where they are read, and no files are modified.
    """
    is_expected = is_month("folder") & is_relevant_archive("file_name")
    landed_archives = landed.filter(is_expected)
    corrupt = (
        inspect_archives(landed_archives).select(*FILE_KEY, "failure_detail").dropna()
    )
    look_back_months = months.select(
        col(MONTH_COLUMN).alias("folder"), lit(True).alias("due")
    )
    reason = (
        when(col("size_bytes").isNull(), "absent")
        .when(col("size_bytes") <= 0, "empty")
        .when(col("failure_detail").isNotNull(), "damaged")
        .when(col("size_bytes") != col("remote_bytes"), "wrong_size")
        .when(col("remote_modified") > col("landed_at"), "republished")
    )
    return (
        get_published_files(listing)
        .filter(is_expected)
        .join(
            landed_archives.select(*FILE_KEY, "size_bytes", "landed_at"),
            FILE_KEY,
            "left",
        )
        .join(corrupt, FILE_KEY, "left")
        .join(look_back_months, "folder", "left")
        .select(
            col("folder").alias(MONTH_COLUMN),
            "file_name",
            reason.alias("reason"),
            col("size_bytes").alias("landed_bytes"),
            "remote_bytes",
            "remote_modified",
            col("due").isNotNull().alias("in_look_back"),
        )
        .dropna(subset="reason")
    )


def compute_month_fingerprints(landed: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` per month to detect added, refetched or removed archives."""
    combined_hash = bit_xor(xxhash64("file_name", "size_bytes", "landed_at"))
    return (
        landed.filter(is_zip("file_name"))
        .withColumnRenamed("folder", MONTH_COLUMN)
        .groupBy(MONTH_COLUMN)
        .agg(concat_ws("-", MONTH_COLUMN, F.hex(combined_hash)).alias("fingerprint"))
    )


def audit_landed_archives(landed: DataFrame) -> DataFrame:
    """Return each archive's ``verdict``: ``ok`` with member totals or ``failed`` with the error."""
    unpacked_bytes = aggregate(
        "members", lit(0).cast("long"), lambda acc, member: acc + member["size_bytes"]
    )
    return inspect_archives(landed).select(
        *FILE_KEY,
        when(col("members").isNull(), "failed").otherwise("ok").alias("verdict"),
        array_size("members").cast("long").alias("member_count"),
        unpacked_bytes.alias("unpacked_bytes"),
        "failure_detail",
    )


def summarise_ingestion(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Aggregate file counts and bytes by month and ingestion status (``file_state``)."""
    landed = landed.filter(is_month("folder"))
    audit_results = audit_landed_archives(
        landed.filter(is_relevant_archive("file_name"))
    ).select(*FILE_KEY, "verdict")
    expected = expected_archives(listing).withColumn("expected", lit(True))
    file_state = (
        when(col("expected").isNull(), "unexpected")
        .when(col("landed_bytes").isNull(), "absent")
        .when(col("landed_bytes") == 0, "empty")
        .otherwise(col("verdict"))
    )
    return (
        _sizes(landed)
        .join(audit_results, FILE_KEY, "left")
        .join(expected, FILE_KEY, "full")
        .groupBy(col("folder").alias(MONTH_COLUMN), file_state.alias("file_state"))
        .agg(
            count("*").alias("file_count"),
            coalesce_zero(F.sum("landed_bytes")).alias("landed_bytes"),
        )
    )


def _sizes(landed: DataFrame) -> DataFrame:
    return landed.select(*FILE_KEY, col("size_bytes").alias("landed_bytes"))
