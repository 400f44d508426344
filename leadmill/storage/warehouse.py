"""The warehouse: staging, dimensions, current leads and their monthly history."""

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline, lit

from leadmill.functions.columns import array_literal
from leadmill.schemas import (
    ACTIVITIES,
    COMPANIES,
    ESTABLISHMENTS,
    IDENTIFIER_COLUMNS,
    LEAD_COLUMNS,
    MONTH_COLUMN,
    MUNICIPALITIES,
    SNAPSHOT_COLUMNS,
    string_schema,
)
from leadmill.session import run_concurrently
from leadmill.storage.folder import Folder
from leadmill.storage.table import Table

_FAILURE_COLUMNS = (MONTH_COLUMN, "file_name", "failure_detail")
_LOADED_MARKER = "_loaded"
_DELIVERIES = "_deliveries"


class Warehouse:
    """Six core tables under one root folder, each partitioned by release month.

    Three audit tables track each monthly load: ``withheld`` lists the excluded identifiers,
    ``failed_archives`` the skipped archives, and ``merge_log`` the actions of its latest merge.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.tables: dict[str, Table] = {}
        self.establishments = self._register(
            "estabelecimentos_raw", ESTABLISHMENTS.kept
        )
        self.companies = self._register("empresas_raw", COMPANIES.kept)
        self.activities = self._register("dim_cnae", ACTIVITIES.kept)
        self.municipalities = self._register("dim_municipio", MUNICIPALITIES.kept)
        self.current = self._register("leads_current", LEAD_COLUMNS)
        self.history = self._register("leads", SNAPSHOT_COLUMNS)
        self.withheld = self._table(
            "withheld_leads", (*IDENTIFIER_COLUMNS, "cnpj", "reason", MONTH_COLUMN)
        )
        self.failed_archives = self._table("failed_archives", _FAILURE_COLUMNS)
        self.merge_log = self._table("merge_log", (*SNAPSHOT_COLUMNS, "merge_action"))

    def setup(self) -> "Warehouse":
        """Create any missing core tables, leaving existing data unchanged."""
        run_concurrently(self.spark, *[table.create for table in self.tables.values()])
        return self

    def describe(self) -> DataFrame:
        """Return one row per core table column, with its ordinal, type and table row count."""
        descriptions = (
            _describe_table(name, table.read()) for name, table in self.tables.items()
        )
        return reduce(DataFrame.unionByName, descriptions)

    def register_views(self) -> None:
        """Register the current snapshot of each core table as a temp view for ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """Return the folders of superseded and uncommitted data, safe to delete between jobs."""
        return [folder for table in self._all_tables() for folder in table.superseded()]

    def free_own(self) -> None:
        """Delete superseded data written by this run. DataFrames read earlier may then fail."""
        for table in self._all_tables():
            table.free_own()

    def mark_loaded(self, month: str) -> None:
        self.folder.touch(f"{_LOADED_MARKER}/{quote(month, safe='')}")

    def loaded_months(self) -> list[str]:
        """Return the months whose load completed."""
        return [
            unquote(name.partition("/")[2])
            for name in self.folder.glob(f"{_LOADED_MARKER}/*")
        ]

    def mark_delivery(self, fingerprint: str) -> None:
        self.folder.touch(f"{_DELIVERIES}/{fingerprint}")

    def has_delivery(self, fingerprint: str) -> bool:
        """Return whether a load completed for the monthly archives with this fingerprint."""
        return self.folder.has(f"{_DELIVERIES}/{fingerprint}")

    def _all_tables(self) -> list[Table]:
        return [
            *self.tables.values(),
            self.withheld,
            self.failed_archives,
            self.merge_log,
        ]

    def _table(self, name: str, columns: tuple[str, ...]) -> Table:
        return Table(
            self.spark,
            f"{self.folder.uri}/{name}",
            string_schema(columns),
            MONTH_COLUMN,
        )

    def _register(self, name: str, columns: tuple[str, ...]) -> Table:
        self.tables[name] = self._table(name, columns)
        return self.tables[name]


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    columns = [
        {"column_name": column, "ordinal": ordinal, "data_type": data_type}
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "array<struct<column_name: string, ordinal: int, data_type: string>>"
    return df.agg(count("*").alias("row_count")).select(
        lit(name).alias("table_name"),
        inline(array_literal(columns, schema)),
        "row_count",
    )
