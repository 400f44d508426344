"""Download missing archives on the executors, writing directly to shared storage."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leadmill.intake.manifest import get_published_files
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.archives import FILE_KEY
from leadmill.storage.folder import Folder
from leadmill.storage.scratch import materialize


class ArchiveSource(Protocol):
    def download(self, archives: DataFrame, target_uri: str) -> DataFrame:
        """Download the archives and return ``landed_bytes`` or ``failure_detail`` for each."""


def fetch_archives(
    plan: DataFrame, listing: DataFrame, source: ArchiveSource, landing_root: str
) -> DataFrame:
    """Execute a download plan, copying archives from the source into the landing zone.

    Each archive's ``outcome`` is ``skipped``, ``fetched`` or ``failed``. Missing files, truncated
    downloads and error pages leave nothing in the landing zone, so the next plan retries them.
    """
    archives = materialize(
        plan.withColumnRenamed(MONTH_COLUMN, "folder"), "download-plan"
    )
    to_fetch = archives.filter(col("decision") == "fetch").join(
        get_published_files(listing), FILE_KEY, "left"
    )
    target_uri = Folder(plan.sparkSession, landing_root).uri
    downloads = source.download(to_fetch, target_uri)

    is_skipped = col("decision") == "skip"
    outcome = (
        when(is_skipped, "skipped")
        .when(col("failure_detail").isNull(), "fetched")
        .otherwise("failed")
    )
    outcomes = downloads.unionByName(
        archives.filter(is_skipped), allowMissingColumns=True
    ).select(
        col("folder").alias(MONTH_COLUMN),
        "file_name",
        outcome.alias("outcome"),
        "landed_bytes",
        "failure_detail",
    )
    return materialize(outcomes, "fetched")
