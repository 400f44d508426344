"""Base class and shared utilities for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadmill.sources.tables import TABLE_SCHEMAS, read_tables
from leadmill.storage.table import Table

BATCH_ID_COLUMN = "batch_id"

_SLOT_COLUMN = "slot"
_SLOTS_PER_TIER = 8


class BatchLog:
    """An append-only, merge-on-read log of micro-batches with tiered compaction.

    ``merge`` must be idempotent and associative: duplicating rows or merging them in parts must not
    change its result. Every eighth batch compacts the previous seven into its own slot, every 64th
    also compacts the seven resulting slots, and so on. Both the rewrites per row and the slots
    scanned per read therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = Table(spark, path, schema, _SLOT_COLUMN)
        self._merge = merge

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the log. Replaying the same batch is idempotent."""
        tier, position = 0, batch_id + 1
        while position % _SLOTS_PER_TIER == 0:
            tier, position = tier + 1, position // _SLOTS_PER_TIER
        slot = f"{tier}-{position % _SLOTS_PER_TIER}"
        to_compact = [
            f"{lower}-{i}" for lower in range(tier) for i in range(1, _SLOTS_PER_TIER)
        ]
        if to_compact:
            existing = self.table.read(slot, *to_compact)
            rows = self._merge(existing.union(rows.select(existing.columns)))
        self.table.replace_partitions(
            rows.withColumn(_SLOT_COLUMN, lit(slot)), [slot, *to_compact]
        )

    def read(self) -> DataFrame:
        return self._merge(self.table.read())


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under ``root``.

    On restart, Spark replays the uncommitted micro-batch. ``write_batch`` must be idempotent, even
    after a partial write, so that no rows are lost or duplicated.
    """

    streamed_table: str
    streamed_columns: tuple[str, ...]
    static_tables: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        """Create the job, reading the static tables for its joins from ``data_dir``."""
        return cls(spark, root, *read_tables(spark, data_dir, *cls.static_tables))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="5 minutes"``."""
        return (
            self.transform(stream.select(*self.streamed_columns))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.root}/_progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
