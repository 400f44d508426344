"""Streaming job that aggregates search request traffic."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when, window

from leadmill.operators.joins import apply_bloom_filter
from leadmill.operators.months import list_months
from leadmill.schemas import MONTH_COLUMN
from leadmill.serving.requests import LEAD_KEY, LOOKUP_ROUTE
from leadmill.streaming.job import BATCH_ID_COLUMN, StreamJob

_WINDOW_KEY = ["window_start", "route"]


class RequestTraffic(StreamJob):
    """Maintains request and lookup miss counts per route and UTC hour.

    The table is partitioned by the ID of the last applied batch, which makes writes idempotent. Each
    batch reads only the history months it looks up, and skips the history if it has no lookups.
    """

    streamed_table = "lead_requests"
    streamed_columns = ("requested_at", "route", *LEAD_KEY)
    static_tables = ("lead_history",)

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        super().__init__(spark, root)
        self.leads = history.select(*LEAD_KEY, lit(True).alias("found"))
        self.hours = self.table(
            "hourly_requests",
            "window_start timestamp, route string, requests bigint, lookup_misses bigint",
            BATCH_ID_COLUMN,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_lookup = (col("route") == LOOKUP_ROUTE) & concat(*LEAD_KEY).isNotNull()
        return stream_df.select(
            window("requested_at", "1 hour")["start"].alias("window_start"),
            "route",
            *[when(is_lookup, col(column)).alias(column) for column in LEAD_KEY],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.hours.partitions() == [str(batch_id)]:
            return
        # Pre-aggregate before the join so that a hot key contributes only one row per hour.
        request_counts_df = batch_df.groupBy(*_WINDOW_KEY, *LEAD_KEY).agg(
            count("*").alias("requests")
        )
        candidates_df = self._asked_for(batch_df)
        is_miss = col(MONTH_COLUMN).isNotNull() & col("found").isNull()
        batch_counts_df = request_counts_df.join(
            candidates_df, LEAD_KEY, "left"
        ).select(
            *_WINDOW_KEY,
            "requests",
            when(is_miss, col("requests")).otherwise(0).alias("lookup_misses"),
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("requests", "lookup_misses")]
        updated_df = (
            self.hours.read()
            .unionByName(batch_counts_df)
            .groupBy(_WINDOW_KEY)
            .agg(*agg_exprs)
        )
        self.hours.replace(updated_df, str(batch_id))

    def result(self) -> DataFrame:
        return self.hours.read()

    @cached_property
    def _stored_months(self) -> list[str]:
        return list_months(self.leads)

    def _asked_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the leads matching the batch's lookups, possibly with Bloom filter false positives."""
        lookups_df = batch_df.filter(col(MONTH_COLUMN).isNotNull())
        if lookups_df.isEmpty():
            return self.leads.limit(0)
        months = list_months(
            lookups_df.filter(col(MONTH_COLUMN).isin(self._stored_months))
        )
        return apply_bloom_filter(
            self.leads.filter(col(MONTH_COLUMN).isin(months)), lookups_df, LEAD_KEY
        )
