"""The master table: the last known state of every lead ever seen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from leadmill.schemas import (
    DESCRIPTIVE_COLUMNS,
    LEAD_COLUMNS,
    MONTH_COLUMN,
    string_schema,
)
from leadmill.storage.table import Table


class LeadMaster:
    """A table keyed by ``cnpj`` that monthly snapshots are upserted into.

    Each row stores the set of months in which the lead appeared rather than a count, which makes
    upserts idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = string_schema(LEAD_COLUMNS).add("months", ArrayType(StringType()))
        self.table = Table(spark, path, schema)

    def upsert(self, snapshot: DataFrame) -> None:
        """Upsert one month's leads, overwriting stored values unless they are from a later month."""
        values = struct(*DESCRIPTIVE_COLUMNS)
        stored = self.table.read().select("cnpj", values.alias("stored"), "months")
        incoming = snapshot.select("cnpj", values.alias("incoming"), MONTH_COLUMN)
        is_newer = col("months").isNull() | (col(MONTH_COLUMN) >= array_max("months"))
        latest = when(is_newer, col("incoming")).otherwise(col("stored"))
        months = array_union(
            coalesce("months", array()), array_compact(array(MONTH_COLUMN))
        )
        self.table.replace(
            stored.join(incoming, "cnpj", "full")
            .select("cnpj", latest.alias("latest"), sort_array(months).alias("months"))
            .select("cnpj", "latest.*", "months")
        )

    def read(self) -> DataFrame:
        """Return every lead with its month range, flagged as active if it is in the latest month."""
        leads = self.table.read().select(
            *LEAD_COLUMNS,
            array_min("months").alias("first_month"),
            array_max("months").alias("last_month"),
            size("months").cast("long").alias("months_listed"),
        )
        latest_month = leads.select(F.max("last_month")).scalar()
        return leads.withColumn("is_active", col("last_month") == latest_month)
