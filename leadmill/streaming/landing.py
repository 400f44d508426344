"""Streaming jobs that process landed files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from leadmill.functions.columns import coalesce_zero
from leadmill.functions.paths import dataset_of, is_month
from leadmill.intake.manifest import expected_archives
from leadmill.operators.months import list_months
from leadmill.schemas import DATASETS, MONTH_COLUMN, string_schema
from leadmill.session import run_concurrently
from leadmill.sources.archives import (
    FILE_KEY,
    LINEAGE_COLUMNS,
    parse_blocks,
    read_blocks,
)
from leadmill.streaming.job import BATCH_ID_COLUMN, BatchLog, StreamJob, cached


class ArchiveIngest(StreamJob):
    """Parses incoming archives into one ``records`` table per dataset.

    ``members`` lists the archive members read and ``failed`` the corrupt archives. Every table is
    partitioned by batch ID, so replaying a batch overwrites its rows instead of duplicating them.
    """

    streamed_table = "landed_files"
    streamed_columns = (*FILE_KEY, "file_bytes")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.records = {
            dataset: self.table(
                dataset.name,
                string_schema([*LINEAGE_COLUMNS, *dataset.fields]),
                BATCH_ID_COLUMN,
            )
            for dataset in DATASETS
        }
        self.members = self.table(
            "members",
            string_schema(LINEAGE_COLUMNS).add("line_count", "long"),
            BATCH_ID_COLUMN,
        )
        self.failed = self.table(
            "failed_archives",
            string_schema(["folder", "archive_name", "failure_detail"]),
            BATCH_ID_COLUMN,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(read_blocks(batch)) as blocks:
            is_corrupt = col("failure_detail").isNotNull()
            members = blocks.filter(~is_corrupt).groupBy(*LINEAGE_COLUMNS, "entry_no")
            outputs = {
                self.records[dataset]: parse_blocks(blocks, dataset)
                for dataset in DATASETS
            }
            outputs[self.members] = members.agg(F.sum("line_count").alias("line_count"))
            # Run this write first to populate the cache for the concurrent writes below.
            self.failed.replace_partitions(blocks.filter(is_corrupt), [str(batch_id)])
            writes = [
                partial(table.replace_partitions, df, [str(batch_id)])
                for table, df in outputs.items()
            ]
            run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        """Count archive members, stored records and malformed lines per folder and dataset."""
        join_keys = ["folder", "dataset"]
        record_dfs = (
            table.read().select("folder", lit(dataset.name).alias("dataset"))
            for dataset, table in self.records.items()
        )
        return (
            self.members.read()
            .groupBy("folder", dataset_of("member_name").alias("dataset"))
            .agg(
                count("*").alias("member_count"),
                F.sum("line_count").alias("line_count"),
            )
            .join(
                reduce(DataFrame.union, record_dfs).groupBy(join_keys).count(),
                join_keys,
                "left",
            )
            .select(
                *join_keys,
                "member_count",
                coalesce_zero("count").alias("record_count"),
                (col("line_count") - coalesce_zero("count")).alias("malformed_count"),
            )
        )


class ReleaseWatch(StreamJob):
    """Tracks how many expected archives have arrived per month, and when the release completed.

    ``arrivals`` records each file's first arrival even if it was not yet listed, so a job restarted
    with a newer listing still counts it. The first batch of each run therefore recomputes all
    months, while later batches only recompute the months they contain.
    """

    streamed_table = "landed_files"
    streamed_columns = (*FILE_KEY, "size_bytes", "landed_at")
    static_tables = ("remote_listing",)

    def __init__(self, spark: SparkSession, root: str, listing: DataFrame) -> None:
        super().__init__(spark, root)
        self.expected = expected_archives(listing)
        self.status = self.table(
            "release_status",
            f"{MONTH_COLUMN} string, expected_archives bigint, arrived_archives bigint, "
            "first_arrival timestamp, completed_at timestamp",
        )
        schema = string_schema(FILE_KEY).add("landed_at", "timestamp")
        self.arrivals = BatchLog(spark, f"{root}/arrivals", schema, _get_first_arrivals)
        self._is_first_batch = True

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter((col("size_bytes") > 0) & is_month("folder"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.arrivals.add(_get_first_arrivals(batch), batch_id)
        affected_files = self.arrivals.read() if self._is_first_batch else batch
        months = list_months(affected_files.withColumnRenamed("folder", MONTH_COLUMN))
        expected_count = count("*")
        arrived_count = count("landed_at")
        updates = (
            self.expected.filter(col("folder").isin(months))
            .join(self.arrivals.read(), FILE_KEY, "left")
            .groupBy(col("folder").alias(MONTH_COLUMN))
            .agg(
                expected_count.alias("expected_archives"),
                arrived_count.alias("arrived_archives"),
                F.min("landed_at").alias("first_arrival"),
                when(arrived_count == expected_count, F.max("landed_at")).alias(
                    "completed_at"
                ),
            )
            .filter(col("arrived_archives") > 0)
        )
        self.status.replace(
            self.status.read().filter(~col(MONTH_COLUMN).isin(months)).union(updates)
        )
        self._is_first_batch = False

    def result(self) -> DataFrame:
        return self.status.read()


def _get_first_arrivals(files: DataFrame) -> DataFrame:
    return files.groupBy(FILE_KEY).agg(F.min("landed_at").alias("landed_at"))
