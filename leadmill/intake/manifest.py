"""Parse the publisher's file listing (``href``, ``size_bytes`` and ``last_modified``)."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from leadmill.functions.paths import (
    basename,
    is_month,
    is_relevant_archive,
    parent_name,
)
from leadmill.operators.records import deduplicate_by_max
from leadmill.schemas import MONTH_COLUMN

LOOK_BACK_DAYS = 15


def entries(listing: DataFrame) -> DataFrame:
    """Add ``folder`` and ``file_name`` to the listing, matching the key of the landed files."""
    return listing.withColumns(
        {"folder": parent_name("href"), "file_name": basename("href")}
    )


def get_published_files(listing: DataFrame) -> DataFrame:
    """Return the maximum listed size and modification time per ``folder`` and ``file_name``."""
    return (
        entries(listing)
        .groupBy("folder", "file_name")
        .agg(
            F.max("size_bytes").alias("remote_bytes"),
            F.max("last_modified").alias("remote_modified"),
        )
    )


def build_mirror_listing(files: DataFrame) -> DataFrame:
    """Build a listing from a DataFrame of a mirror's files.

    Object stores have no folder timestamps, so each folder uses its latest file's timestamp.
    """
    hrefs = explode(array(concat_ws("/", "folder", "file_name"), col("folder")))
    file_size = when(col("href") != col("folder"), col("size_bytes"))
    return (
        files.withColumn("href", hrefs)
        .groupBy("href")
        .agg(
            F.max("landed_at").alias("last_modified"),
            F.max(file_size).alias("size_bytes"),
        )
    )


def build_manifest(listing: DataFrame) -> DataFrame:
    """Return one row per path with its folder, name, maximum size and timestamp, and type flags."""
    return entries(
        deduplicate_by_max(listing, ["href"], ["size_bytes", "last_modified"])
    ).select(
        "href",
        "folder",
        col("file_name").alias("entry_name"),
        "size_bytes",
        "last_modified",
        is_month("file_name").alias("is_month"),
        is_month("folder").alias("in_month"),
        is_relevant_archive("file_name").alias("is_relevant"),
    )


def get_listed_months(listing: DataFrame) -> DataFrame:
    """Return the distinct months listed as an entry or as an entry's parent, in ``folder``."""
    names = entries(listing).select(
        explode(array("folder", "file_name")).alias("folder")
    )
    return names.filter(is_month("folder")).distinct()


def expected_archives(listing: DataFrame) -> DataFrame:
    """Return the ``folder`` and ``file_name`` of the archives required to load each month."""
    relevant = entries(listing).filter(
        is_month("folder") & is_relevant_archive("file_name")
    )
    return relevant.select("folder", "file_name").distinct()


def find_changed_months(
    listing: DataFrame, as_of: datetime, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return the months modified since ``days`` days before ``as_of``, with their load order.

    Only the month folder's timestamp is used, not its files'. A naive ``as_of`` is treated as UTC.
    """
    cutoff = (as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)) - timedelta(
        days=days
    )
    recent_months = listing.select(
        basename("href").alias(MONTH_COLUMN), "last_modified"
    ).filter(is_month(MONTH_COLUMN) & (col("last_modified") >= lit(cutoff)))
    sorted_months = sort_array(collect_list(struct(MONTH_COLUMN, "last_modified")))
    return (
        deduplicate_by_max(recent_months, [MONTH_COLUMN], ["last_modified"])
        .select(posexplode(sorted_months))
        .select("col.*", (col("pos") + 1).alias("load_order"))
    )
