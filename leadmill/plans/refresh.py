"""Scheduled job that refreshes snapshots from the publisher's listing and the landed archives."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import dropwhile, takewhile, zip_longest

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from leadmill.intake.extract import extract_archives
from leadmill.intake.landing import completeness, compute_month_fingerprints
from leadmill.intake.manifest import LOOK_BACK_DAYS, find_changed_months
from leadmill.plans.load import LoadReport, load_release, stage_release
from leadmill.schemas import MONTH_COLUMN
from leadmill.session import run_concurrently
from leadmill.sources.releases import IncompleteRelease, Release, read_release
from leadmill.storage.folder import ClaimedFolder, Folder
from leadmill.storage.scratch import create_scratch_folder
from leadmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """The months loaded, all archives skipped so far, and any month that stopped the run."""

    loaded: list[LoadReport]
    failed_archives: DataFrame
    stopped_at: str | None = None
    reason: str | None = None


def refresh(
    listing: DataFrame,
    landed: DataFrame,
    warehouse_root: str,
    as_of: datetime,
    days: int = LOOK_BACK_DAYS,
    allow_damaged: bool = True,
) -> RefreshReport:
    """Load the releases that changed in the ``days`` before ``as_of``, oldest first.

    The run stops before the first month that hasn't fully landed or lacks a dataset; earlier
    months stay loaded. Corrupt archives are skipped and recorded in the warehouse's
    ``failed_archives``. Since loads never update history rows, ``allow_damaged=False`` stops at
    such a month instead. If nothing new has landed, no archive is opened.

    Each month is extracted while the previous one loads, and its extracted files are deleted
    after its own load.
    """
    spark = listing.sparkSession
    warehouse = Warehouse(spark, warehouse_root)
    statuses, _ = run_concurrently(
        spark,
        lambda: _get_changed_month_statuses(listing, landed, as_of, days),
        warehouse.setup,
    )
    ready_statuses = list(takewhile(lambda status: status["is_complete"], statuses))
    pending = _get_pending_months(warehouse, ready_statuses)
    load_reports: list[LoadReport] = []

    def report_stop(month: str, reason: str) -> RefreshReport:
        log.warning("Stopping before %s: %s", month, reason)
        return RefreshReport(
            load_reports, warehouse.failed_archives.read(), month, reason
        )

    def stage_and_load(release: Release) -> None:
        load_reports.append(load_release(warehouse, stage_release(warehouse, release)))
        warehouse.mark_delivery(pending[release.month])

    extract = partial(
        _extract_month,
        warehouse,
        landed,
        Folder(spark, create_scratch_folder(spark, "extracted")),
    )
    next_folder = extract(next(iter(pending), None))
    for month, next_month in zip_longest(pending, list(pending)[1:]):
        current_folder = next_folder
        try:
            if (
                not allow_damaged
                and not warehouse.failed_archives.read(month).isEmpty()
            ):
                return report_stop(month, "damaged archives")
            release = read_release(spark, current_folder.uri, month)
            _, next_folder = run_concurrently(
                spark, partial(stage_and_load, release), partial(extract, next_month)
            )
        except IncompleteRelease as error:
            return report_stop(month, f"no file of {', '.join(error.missing)}")
        finally:
            current_folder.remove()

    if len(ready_statuses) == len(statuses):
        return RefreshReport(load_reports, warehouse.failed_archives.read())
    status = statuses[len(ready_statuses)]
    landed_count = status["expected_archives"] - status["missing_archives"]
    reason = (
        f"{landed_count} of {status['expected_archives']} listed archives have landed"
    )
    return report_stop(status[MONTH_COLUMN], reason)


def _get_changed_month_statuses(
    listing: DataFrame, landed: DataFrame, as_of: datetime, days: int
) -> list[Row]:
    """Return the status of each recently changed month, oldest first."""
    statuses = (
        find_changed_months(listing, as_of, days)
        .join(completeness(listing, landed), MONTH_COLUMN)
        .join(compute_month_fingerprints(landed), MONTH_COLUMN, "left")
    )
    return sorted(statuses.collect(), key=lambda status: status["load_order"])


def _get_pending_months(
    warehouse: Warehouse, ready_statuses: list[Row]
) -> dict[str, str]:
    """Map each month to load to its fingerprint, from the first month with new archives onward.

    If nothing is new, the last month is still loaded unless the current leads already come from it.
    """
    pending = list(
        dropwhile(
            lambda status: warehouse.has_delivery(status["fingerprint"]), ready_statuses
        )
    )
    if (
        ready_statuses
        and not pending
        and warehouse.current.partitions() != [ready_statuses[-1][MONTH_COLUMN]]
    ):
        pending = ready_statuses[-1:]
    return {status[MONTH_COLUMN]: status["fingerprint"] for status in pending}


def _extract_month(
    warehouse: Warehouse, landed: DataFrame, scratch: Folder, month: str | None
) -> ClaimedFolder | None:
    """Extract the given month, if any, into a new folder and record its corrupt archives."""
    if month is None:
        return None
    folder = scratch.claim_subfolder(month)
    failed = extract_archives(landed.filter(col("folder") == month), folder.uri).failed
    warehouse.failed_archives.replace_partitions(failed, [month])
    return folder
