"""Strict loads that reject a whole month where the default load would only skip invalid rows."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from leadmill.operators.dimensions import find_new_codes
from leadmill.operators.keys import find_invalid_keys, find_suspect_identifiers
from leadmill.plans.load import load_release
from leadmill.schemas import MONTH_COLUMN
from leadmill.session import run_concurrently
from leadmill.sources.releases import Registry, Release
from leadmill.storage.table import Table
from leadmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOAD_LOG_SCHEMA = (
    f"{MONTH_COLUMN} string, refused_by string, dim_cnae_rows bigint, dim_municipio_rows bigint, "
    "current_rows bigint, history_rows bigint"
)


class KeyViolation(Exception):
    """Raised when a release would insert a null or duplicate primary key into a table."""

    def __init__(self, month: str, table: str) -> None:
        super().__init__(f"Release {month} would break the primary key of {table}")
        self.month = month
        self.table = table


def load_release_strict(warehouse: Warehouse, release: Release) -> None:
    """Load the release, or raise ``KeyViolation`` before modifying any table."""
    violations = {
        "dim_cnae": find_invalid_keys(
            find_new_codes(release.activities, warehouse.activities.read()), "codigo"
        ),
        "dim_municipio": find_invalid_keys(
            find_new_codes(release.municipalities, warehouse.municipalities.read()),
            "codigo",
        ),
        "leads": find_invalid_keys(
            find_suspect_identifiers(release.establishments), "cnpj"
        ),
    }
    check_results = run_concurrently(
        warehouse.spark, *[df.isEmpty for df in violations.values()]
    )
    for table, is_valid in zip(violations, check_results, strict=True):
        if not is_valid:
            raise KeyViolation(release.month, table)
    load_release(warehouse, release)


def backfill_strict(
    warehouse: Warehouse, registry: Registry, log_path: str
) -> DataFrame:
    """Try to load every month, oldest first, logging each outcome and the resulting row counts."""
    load_log = Table(
        warehouse.spark, log_path, StructType.fromDDL(_LOAD_LOG_SCHEMA), MONTH_COLUMN
    )
    for month in registry.months():
        failed_table = None
        try:
            load_release_strict(warehouse, registry.release(month, earlier_codes=False))
        except KeyViolation as violation:
            log.warning("%s", violation)
            failed_table = violation.table
        log_entry = _count_table_rows(warehouse).withColumn(
            "refused_by", lit(failed_table).cast("string")
        )
        load_log.replace_partitions(log_entry, [month])
    return load_log.read()


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    tables = {
        "dim_cnae_rows": warehouse.activities,
        "dim_municipio_rows": warehouse.municipalities,
        "current_rows": warehouse.current,
        "history_rows": warehouse.history,
    }
    tagged_dfs = (
        table.read().select(lit(name).alias("table")) for name, table in tables.items()
    )
    count_exprs = [count_if(col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).agg(*count_exprs)
