"""Bulk export of a month's lead lists as delimited files, partitioned by state."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, sha1

from leadmill.functions.text import null_unless_matches
from leadmill.operators.months import in_month
from leadmill.operators.ranking import with_row_number
from leadmill.schemas import SNAPSHOT_COLUMNS, string_schema
from leadmill.serving.search import MAX_LIMIT
from leadmill.storage.folder import Folder, escape_glob

REPLACED_DIR = "_replaced"
LIST_KEY = ["cnae", "municipio_nome", "uf"]
EXPORT_SCHEMA = (
    string_schema(SNAPSHOT_COLUMNS).add("list_position", "long").add("page_no", "long")
)

_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "header": "true",
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# nullValue is a string that never occurs in the data. Files with quoted line breaks can't be
# split across tasks, so the number of records per file is capped.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid4().hex}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def paginate_leads(leads: DataFrame, page_size: int = MAX_LIMIT) -> DataFrame:
    """Assign row and page numbers to leads within each activity, municipality and state."""
    numbered_leads = with_row_number(
        leads.dropna(subset=LIST_KEY), LIST_KEY, ["cnpj"], "list_position"
    )
    return numbered_leads.withColumn("page_no", ceil(col("list_position") / page_size))


class LeadExport:
    """A monthly export, stored as plain CSV under ``<root>/<month>/state=<uf>`` for portability."""

    def __init__(self, spark: SparkSession, root: str, month: str) -> None:
        self.spark, self.month = spark, month
        self.root = Folder(spark, root)
        self.folder = Folder(spark, f"{self.root.uri}/{month}")

    def write(self, history: DataFrame, page_size: int = MAX_LIMIT) -> None:
        """Export all of the month's lead lists in full, replacing any previous export.

        Files are staged and only moved to the month's directory once all are written. The previous
        export is archived under ``<root>/_replaced`` rather than deleted.
        """
        paginated_leads = paginate_leads(
            in_month(history, self.month), page_size
        ).select(EXPORT_SCHEMA.names)
        # Rebalance to write few files per state while splitting skewed partitions.
        sorted_leads = (
            paginated_leads.withColumn("state", _safe_partition_value("uf"))
            .hint("rebalance", "state")
            .sortWithinPartitions("state", *LIST_KEY, "list_position")
        )
        with self.root.staging() as staging:
            staged_export = Folder(self.spark, f"{staging.uri}/lists")
            sorted_leads.write.options(**_CSV_WRITE_OPTIONS).partitionBy("state").csv(
                staged_export.uri
            )
            if self.folder.exists():
                self.folder.move_to(
                    f"{self.root.uri}/{REPLACED_DIR}/{self.month}-{uuid4().hex}"
                )
            staged_export.move_to(self.folder.uri)

    def states(self) -> list[str]:
        """Return the URI of each state's partition directory."""
        return [f"{self.folder.uri}/{name}" for name in self.folder.glob("state=*")]

    def read(self) -> DataFrame:
        reader = self.spark.read.options(recursiveFileLookup=True, **_CSV_READ_OPTIONS)
        return reader.csv(escape_glob(self.folder.uri), EXPORT_SCHEMA)


def _safe_partition_value(column: str) -> Column:
    """Return the column value, or its SHA-1 hash if it may be unsafe as a directory name."""
    return coalesce(null_unless_matches(column, "[0-9A-Za-z]{1,32}"), sha1(column))
