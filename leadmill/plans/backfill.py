"""Backfill a warehouse from parsed releases or from an existing history."""

from pyspark.sql import DataFrame

from leadmill.plans.load import LoadReport, load_release
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.releases import Registry
from leadmill.storage.warehouse import Warehouse


def backfill(
    warehouse: Warehouse, registry: Registry, newest_first: bool = False
) -> list[LoadReport]:
    """Load every month not yet marked as loaded, so rerunning resumes an interrupted backfill.

    ``newest_first`` makes the latest leads available soonest. Labels then come from the newest
    month that lists a code, and the current leads end up being those of the oldest month.
    """
    pending = sorted(
        set(registry.months()) - set(warehouse.loaded_months()), reverse=newest_first
    )
    return [
        load_release(warehouse, registry.release(month, earlier_codes=not newest_first))
        for month in pending
    ]


def import_history(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Import externally built snapshots, leaving existing rows unchanged.

    Rows are written in input order; run ``compact`` to sort them for lookups.
    """
    warehouse.history.append(
        snapshots.join(warehouse.history.read(), ["cnpj", MONTH_COLUMN], "left_anti")
    )
