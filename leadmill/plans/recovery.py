"""Recover months that were loaded without some of their archives."""

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadmill.intake.fetch import ArchiveSource, fetch_archives
from leadmill.intake.landing import plan_downloads, plan_repairs
from leadmill.intake.manifest import LOOK_BACK_DAYS, find_changed_months
from leadmill.plans.refresh import RefreshReport, refresh
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.archives import FILE_KEY
from leadmill.sources.files import move_files, scan_landing_area
from leadmill.storage.folder import Folder
from leadmill.storage.reports import write_report
from leadmill.storage.scratch import materialize

DISCARDED_DIR = "_discarded"


@dataclass(frozen=True)
class RecoveryReport:
    """Recovery result: ``discarded`` archives, ``failed`` transfers and the ``refresh`` report."""

    discarded: DataFrame
    failed: DataFrame
    refresh: RefreshReport


def recover(
    listing: DataFrame,
    source: ArchiveSource,
    landing_root: str,
    warehouse_root: str,
    as_of: datetime,
    days: int = LOOK_BACK_DAYS,
) -> RecoveryReport:
    """Quarantine corrupt archives of recently changed months, download missing ones and reload.

    Corrupt archives are not deleted but moved to ``_discarded`` in the landing area, which no job
    reads. Stale but valid copies are kept. Only missing leads are appended to the history, so
    recovery is idempotent. The discarded and failed reports are also written to the warehouse.
    """
    spark = listing.sparkSession
    landing_uri = Folder(spark, landing_root).uri
    months = materialize(find_changed_months(listing, as_of, days), "months")
    landed = scan_landing_area(spark, landing_uri)

    recent_files = landed.join(months, col("folder") == col(MONTH_COLUMN), "left_semi")
    corrupt_archives = plan_repairs(listing, recent_files, months).filter(
        col("reason") == "damaged"
    )
    discarded = write_report(corrupt_archives, warehouse_root, "discarded_archives")
    discarded_keys = discarded.withColumnRenamed(MONTH_COLUMN, "folder")
    move_files(
        landed.join(discarded_keys, FILE_KEY, "left_semi"),
        f"{landing_uri}/{DISCARDED_DIR}/{uuid4().hex}",
    )

    download_plan = plan_downloads(
        listing, landed.join(discarded_keys, FILE_KEY, "left_anti"), months
    )
    transfers = fetch_archives(download_plan, listing, source, landing_uri)
    failed = transfers.filter(col("outcome") == "failed")
    failed = write_report(failed, warehouse_root, "failed_transfers")

    report = refresh(
        listing, scan_landing_area(spark, landing_uri), warehouse_root, as_of, days
    )
    return RecoveryReport(discarded, failed, report)
