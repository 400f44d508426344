"""Entry points that run the warehouse jobs on the tables in a data directory.

Each job writes to the warehouse at ``output`` (by default a new one in scratch space) and returns
the stored result.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadmill.intake.manifest import LOOK_BACK_DAYS
from leadmill.intake.queries import RUN_TIME
from leadmill.operators.months import in_month, list_months
from leadmill.plans.backfill import backfill, import_history
from leadmill.plans.load import (
    extend_dimensions,
    load_release,
    rebuild_current,
    stage_release,
)
from leadmill.plans.maintenance import vacuum_warehouse, merge_release
from leadmill.plans.master import LeadMaster
from leadmill.plans.refresh import refresh
from leadmill.plans.strict import backfill_strict
from leadmill.schemas import (
    ACTIVITIES,
    COMPANIES,
    ESTABLISHMENTS,
    MONTH_COLUMN,
    MUNICIPALITIES,
    Dataset,
)
from leadmill.sources.delimited import dataset_records
from leadmill.sources.releases import Registry, Release
from leadmill.sources.tables import read_table, read_tables
from leadmill.storage.scratch import create_scratch_folder
from leadmill.storage.table import Table
from leadmill.storage.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = RUN_TIME,
    days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Load recently changed releases from their landed archives and return the history."""
    warehouse = _create_warehouse(spark, output)
    listing, landed = read_tables(spark, data_dir, "remote_listing", "landed_files")
    refresh(listing, landed, warehouse.folder.uri, as_of, days)
    return warehouse.history.read()


def stage_establishments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the establishment staging table with each extracted month in turn and return it."""
    lines = read_table(spark, data_dir, "release_lines")
    return _stage_months(
        _create_warehouse(spark, output).establishments, lines, ESTABLISHMENTS
    )


def stage_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the company staging table with each extracted month in turn and return it."""
    lines = read_table(spark, data_dir, "release_lines")
    return _stage_months(_create_warehouse(spark, output).companies, lines, COMPANIES)


def load_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every month's code lists, both parsed and raw, and return the two dimensions."""
    warehouse = _create_warehouse(spark, output)
    lines, activities, municipalities = read_tables(
        spark, data_dir, "code_lines", "cnaes", "municipios"
    )
    months = list_months(
        lines.select(MONTH_COLUMN)
        .union(activities.select(MONTH_COLUMN))
        .union(municipalities.select(MONTH_COLUMN))
    )
    activities = activities.unionByName(
        dataset_records(lines, ACTIVITIES, [MONTH_COLUMN])
    )
    municipalities = municipalities.unionByName(
        dataset_records(lines, MUNICIPALITIES, [MONTH_COLUMN])
    )
    for month in months:
        extend_dimensions(
            warehouse, in_month(activities, month), in_month(municipalities, month)
        )

    def read_dimension(table_name: str) -> DataFrame:
        df = (
            warehouse.tables[table_name]
            .read(with_partition=True)
            .select(lit(table_name), "*")
        )
        return df.toDF("dim_table", "codigo", "code_label", "first_month")

    return read_dimension("dim_cnae").union(read_dimension("dim_municipio"))


def build_current_leads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the current leads from the latest release and return them."""
    warehouse = _create_warehouse(spark, output)
    registry = Registry.from_folder(spark, data_dir)
    if months := registry.months():
        rebuild_current(warehouse, registry.release(months[-1]))
    return warehouse.current.read()


def append_monthly_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Idempotently append the oldest parsed release to the existing history and return the result."""
    warehouse = _create_warehouse(spark, output)
    import_history(warehouse, read_table(spark, data_dir, "lead_history"))
    registry = Registry.from_folder(spark, data_dir)
    if months := registry.months():
        for _ in range(runs):
            load_release(warehouse, registry.release(months[0]))
    return warehouse.history.read()


def load_months_out_of_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill newest first and return the history, flagging the month that ends up as current."""
    warehouse = _create_warehouse(spark, output)
    backfill(warehouse, Registry.from_folder(spark, data_dir), newest_first=True)
    is_current = col(MONTH_COLUMN).isin(warehouse.current.partitions())
    return warehouse.history.read().withColumn("is_current", is_current)


def strict_monthly_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each release all-or-nothing and return the log of load attempts."""
    warehouse = _create_warehouse(spark, output)
    registry = Registry.from_folder(spark, data_dir)
    return backfill_strict(warehouse, registry, f"{warehouse.folder.uri}/load_attempts")


def reload_reissued_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a month and then its reissue, and return the history with current leads flagged."""
    warehouse = _create_warehouse(spark, output)
    for release in _read_original_and_reissue(spark, data_dir):
        load_release(warehouse, release)
    current = warehouse.current.read().select("cnpj", lit(True).alias("in_current"))
    return (
        warehouse.history.read()
        .join(current, "cnpj", "left")
        .fillna({"in_current": False})
    )


def merge_reissued_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a month, merge its reissue into it and return the merge log."""
    warehouse = _create_warehouse(spark, output)
    if releases := _read_original_and_reissue(spark, data_dir):
        original, reissue = releases
        load_release(warehouse, original)
        merge_release(warehouse, reissue)
    return warehouse.merge_log.read()


def upsert_latest_leads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the history into the master table month by month and return the result."""
    master = LeadMaster(
        spark, f"{_create_warehouse(spark, output).folder.uri}/leads_master"
    )
    history = read_table(spark, data_dir, "lead_history")
    for month in list_months(history):
        master.upsert(in_month(history, month))
    return master.read()


def warehouse_setup(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Set up a warehouse with an existing history and return its layout. Setup is idempotent."""
    warehouse = _create_warehouse(spark, output)
    import_history(warehouse, read_table(spark, data_dir, "lead_history"))
    for _ in range(runs):
        warehouse.setup()
    return warehouse.describe()


def free_replaced_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every release, vacuum the data those loads replaced and return storage stats per table."""
    root = _create_warehouse(spark, output).folder.uri
    registry = Registry.from_folder(spark, data_dir)
    for month in registry.months():
        warehouse = Warehouse(spark, root)
        load_release(warehouse, stage_release(warehouse, registry.release(month)))
    return vacuum_warehouse(Warehouse(spark, root))


def _create_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or create_scratch_folder(spark, "warehouse"))


def _stage_months(table: Table, lines: DataFrame, dataset: Dataset) -> DataFrame:
    for month in list_months(lines):
        table.replace(dataset_records(in_month(lines, month), dataset), month)
    return table.read()


def _read_original_and_reissue(spark: SparkSession, data_dir: str) -> list[Release]:
    """Return the original and reissue of the latest reissued month, or an empty list if none."""
    registry = Registry.from_folder(spark, data_dir)
    reissue_registry = replace(
        registry, establishments=read_table(spark, data_dir, "estabelecimentos_reissue")
    )
    months = reissue_registry.months()
    return (
        [registry.release(months[-1]), reissue_registry.release(months[-1])]
        if months
        else []
    )
