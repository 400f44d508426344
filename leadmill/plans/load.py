"""Load a release into the staging tables, dimensions, current leads and monthly history.

Each step is one atomic, idempotent write, and the history is written last. An interrupted load
can therefore be completed by rerunning it.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.consolidate import consolidate_leads
from leadmill.operators.dimensions import get_earliest_labels
from leadmill.operators.keys import find_rejected_identifiers
from leadmill.operators.merge import find_new_snapshot_rows
from leadmill.session import run_concurrently
from leadmill.sources.delimited import ENCODING
from leadmill.sources.releases import Release, read_release
from leadmill.storage.table import Table
from leadmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """A loaded month and its count of rejected leads, which are listed in ``Warehouse.withheld``."""

    month: str
    withheld: int


def load_month(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str,
    month: str,
    encoding: str = ENCODING,
) -> LoadReport:
    """Load the delimited files in ``<input_root>/<month>`` into the warehouse.

    Raises ``IncompleteRelease``, before any write, if one of the four datasets has no file.
    """
    release = read_release(spark, input_root, month, encoding)
    warehouse = Warehouse(spark, warehouse_root)
    return load_release(warehouse, stage_release(warehouse, release))


def stage_release(warehouse: Warehouse, release: Release) -> Release:
    """Overwrite both staging tables and return a release backed by them, to parse text only once."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.establishments.replace(release.establishments, release.month),
        lambda: warehouse.companies.replace(release.companies, release.month),
    )
    return replace(
        release,
        establishments=warehouse.establishments.read(with_partition=True),
        companies=warehouse.companies.read(with_partition=True),
    )


def load_release(warehouse: Warehouse, release: Release) -> LoadReport:
    """Rebuild the current leads from the release and append them to the history."""
    report = rebuild_current(warehouse, release)
    append_snapshot(warehouse.history, warehouse.current.read(), release.month)
    warehouse.mark_loaded(release.month)
    return report


def rebuild_current(warehouse: Warehouse, release: Release) -> LoadReport:
    """Validate the keys, extend the dimensions and overwrite the current leads."""
    leads, report = validate_leads(warehouse, release)
    warehouse.current.replace(leads, release.month)
    return report


def validate_leads(
    warehouse: Warehouse, release: Release
) -> tuple[DataFrame, LoadReport]:
    """Store new dimension codes and rejected identifiers, then return valid leads and a report."""

    def build_leads() -> DataFrame:
        extend_dimensions(warehouse, release.activities, release.municipalities)
        dimensions = warehouse.activities.read(), warehouse.municipalities.read()
        return consolidate_leads(release.establishments, release.companies, *dimensions)

    leads, rejected_count = run_concurrently(
        warehouse.spark,
        build_leads,
        lambda: _report_rejected(warehouse.withheld, release),
    )
    return leads, LoadReport(release.month, rejected_count)


def extend_dimensions(
    warehouse: Warehouse, activities: DataFrame, municipalities: DataFrame
) -> None:
    """Append each new code to its dimension once, under the earliest month that lists it."""
    run_concurrently(
        warehouse.spark,
        lambda: _append_new_codes(
            warehouse.activities, get_earliest_labels(activities, "descricao")
        ),
        lambda: _append_new_codes(
            warehouse.municipalities, get_earliest_labels(municipalities, "nome")
        ),
    )


def append_snapshot(history: Table, leads: DataFrame, month: str) -> None:
    """Append leads missing from the month, without updating rows or reading other partitions.

    Files are sorted by ``cnpj``, so that a lookup can skip most of their pages.
    """
    new_rows = find_new_snapshot_rows(leads, history.read(month))
    history.append(new_rows.sortWithinPartitions("cnpj"), month)


def _append_new_codes(dimension: Table, codes: DataFrame) -> None:
    dimension.append(codes.join(dimension.read(), "codigo", "left_anti"))


def _report_rejected(rejected_table: Table, release: Release) -> int:
    rejected_table.replace_partitions(
        find_rejected_identifiers(release.establishments), [release.month]
    )
    rejected_count = rejected_table.read(release.month).count()
    if rejected_count:
        log.warning(
            "%s: %d leads withheld, see %s",
            release.month,
            rejected_count,
            rejected_table.folder.uri,
        )
    return rejected_count
