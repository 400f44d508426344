"""Jobs that rewrite month partitions. Old rows stay readable until the rewrite is complete."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from leadmill.operators.merge import merge_actions
from leadmill.operators.months import with_month
from leadmill.plans.load import validate_leads
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.releases import Release
from leadmill.storage.scratch import materialize
from leadmill.storage.table import Table
from leadmill.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20


def merge_release(warehouse: Warehouse, release: Release) -> DataFrame:
    """Sync a stored month with its reissued release and return the merge action for each lead.

    Unlike loading the reissue, this also updates and deletes. Current leads from that month are
    updated too. If nothing changed, the month and any earlier merge log are left untouched.
    """
    month = release.month
    action = col("merge_action")
    reissued, _ = validate_leads(warehouse, release)
    actions = merge_actions(warehouse.history.read(month), reissued)
    actions = with_month(actions, month).select(warehouse.merge_log.schema.names)
    actions = materialize(actions, "merge-actions")
    has_changes = not actions.filter(action != "keep").isEmpty()
    if has_changes or month not in warehouse.merge_log.partitions():
        warehouse.merge_log.replace_partitions(actions, [month])
    if has_changes:
        leads = actions.filter(action != "delete").sortWithinPartitions("cnpj")
        if warehouse.current.partitions() == [month]:
            warehouse.current.replace(leads, month)
        warehouse.history.replace_partitions(leads, [month])
    return actions


def vacuum_warehouse(warehouse: Warehouse) -> DataFrame:
    """Delete this run's superseded data and incomplete writes, and return storage stats per table.

    Data from other runs is never deleted. It shows as ``rows_on_disk`` exceeding ``live_rows``, and
    ``Warehouse.superseded`` lists its folders. Live rows are untouched, so interrupting is safe.
    """
    tables = warehouse.setup().tables
    bytes_before = {name: table.folder.size_bytes() for name, table in tables.items()}
    warehouse.free_own()

    def summarize_table(name: str, table: Table) -> DataFrame:
        return table.read().select(
            lit(name).alias("table_name"),
            count("*").alias("live_rows"),
            table.read_all_files().select(count("*")).scalar().alias("rows_on_disk"),
            lit(bytes_before[name] - table.folder.size_bytes())
            .cast("long")
            .alias("bytes_freed"),
        )

    return reduce(DataFrame.union, (summarize_table(*item) for item in tables.items()))


def summarize_file_layout(history: Table) -> DataFrame:
    """Return the data file count and total size in bytes for each stored month."""
    return (
        history.files()
        .groupBy(MONTH_COLUMN)
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )


def compact(
    history: Table,
    months: Sequence[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the given months (all by default) into files range-partitioned by ``cnpj``.

    A point lookup then reads one file, and a paginated query only the first few.
    """
    target_file_counts = {
        month: min(num_files, math.ceil(size_bytes / target_bytes))
        for month, num_files, size_bytes in summarize_file_layout(history).collect()
        if months is None or month in months
    }
    if not target_file_counts:
        return
    repartitioned_dfs = [
        history.read(month).repartitionByRange(num_files, "cnpj")
        for month, num_files in target_file_counts.items()
        if num_files > 1
    ]
    # Repartition single-file months together: a union would merge single partitions into one task.
    if small_months := [
        month for month, num_files in target_file_counts.items() if num_files == 1
    ]:
        repartitioned_dfs.append(
            history.read(*small_months).repartitionByRange(
                2 * len(small_months), MONTH_COLUMN
            )
        )
    sorted_df = reduce(DataFrame.union, repartitioned_dfs).sortWithinPartitions(
        MONTH_COLUMN, "cnpj"
    )
    history.replace_partitions(sorted_df, list(target_file_counts))
