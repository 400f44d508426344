"""Streaming jobs for establishment records. Records may arrive out of order or be duplicated."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_union,
    col,
    collect_set,
    get,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from leadmill.functions.fields import is_active
from leadmill.operators.consolidate import (
    CUT_COLUMNS,
    build_candidate_leads,
    merge_drafts,
    filter_valid_keys,
)
from leadmill.operators.dimensions import get_earliest_labels
from leadmill.operators.evaluation import fits_broadcast
from leadmill.operators.months import list_months
from leadmill.operators.records import filter_active, filter_complete_identifiers
from leadmill.schemas import (
    COMPANY_ID_COLUMN,
    ESTABLISHMENTS,
    IDENTIFIER_COLUMNS,
    MONTH_COLUMN,
    SNAPSHOT_COLUMNS,
    string_schema,
)
from leadmill.storage.scratch import materialize
from leadmill.streaming.job import BATCH_ID_COLUMN, BatchLog, StreamJob, cached


class LeadSnapshots(StreamJob):
    """Merges incoming records into the stored monthly snapshots.

    Lead values are aggregated with max, which is order-independent and idempotent, so each batch
    writes only its own candidate leads and duplicate records have no effect. Excluded leads stay in
    storage and are filtered out on read, so a later batch cannot reintroduce them.
    """

    streamed_table = "estabelecimentos"
    streamed_columns = (*ESTABLISHMENTS.kept, MONTH_COLUMN)
    static_tables = ("empresas", "cnaes", "municipios")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        companies: DataFrame,
        activities: DataFrame,
        municipalities: DataFrame,
    ) -> None:
        super().__init__(spark, root)
        self.companies = companies
        self.labels = get_earliest_labels(activities, "descricao"), get_earliest_labels(
            municipalities, "nome"
        )
        schema = string_schema(SNAPSHOT_COLUMNS)
        for column in CUT_COLUMNS:
            schema.add(column, "long")
        self.drafts = BatchLog(spark, f"{root}/lead_snapshots", schema, merge_drafts)

    @cached_property
    def _sized_labels(self) -> list[DataFrame]:
        """Label lookup tables, materialized once if their size estimate is too large to broadcast.

        The source tables repeat their codes every month, and Spark estimates each lookup at the size
        of its source. Materializing gives accurate statistics, which avoids shuffling every batch
        when the lookup is small enough to broadcast.
        """
        return [
            labels_df if fits_broadcast(labels_df) else materialize(labels_df, "labels")
            for labels_df in self.labels
        ]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_active(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if months := list_months(batch_df):
                companies = self.companies.filter(col(MONTH_COLUMN).isin(months))
                companies = companies.join(
                    batch_df.select(COMPANY_ID_COLUMN).distinct(),
                    COMPANY_ID_COLUMN,
                    "left_semi",
                )
                candidates_df = build_candidate_leads(
                    batch_df, companies, *self._sized_labels, by_month=True
                )
                self.drafts.add(candidates_df, batch_id)

    def result(self) -> DataFrame:
        return filter_valid_keys(self.drafts.read()).select(*SNAPSHOT_COLUMNS)


class StatusAlerts(StreamJob):
    """Stores an alert for each month in which an establishment is deactivated or activated.

    The streaming state tracks, per establishment, the months with active and non-active records.
    Each batch recomputes and upserts the alerts of only the establishments it updated. An alert is
    therefore visible immediately, and is retracted if a later record contradicts it.
    """

    streamed_table = "estabelecimentos"
    streamed_columns = (*IDENTIFIER_COLUMNS, "situacao_cadastral", MONTH_COLUMN)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        alert_ddl = (
            f"struct<{MONTH_COLUMN}: string, previous_month: string, alert: string>"
        )
        schema = StructType.fromDDL(
            f"cnpj string, {BATCH_ID_COLUMN} bigint, alerts array<{alert_ddl}>"
        )
        self.alerts = BatchLog(spark, f"{root}/alerts", schema, _get_latest_alerts)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_complete_identifiers(stream_df)
            .groupBy("cnpj")
            .agg(
                collect_set(when(is_active(), col(MONTH_COLUMN))).alias("active"),
                collect_set(when(~is_active(), col(MONTH_COLUMN))).alias("other"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_alert(month: Column, index: Column) -> Column:
            previous_month = get("listed", index - 1)
            active = array_contains("active", month)
            alert_type = when(active, "activated").otherwise("deactivated")
            fields = (
                month.alias(MONTH_COLUMN),
                previous_month.alias("previous_month"),
                alert_type.alias("alert"),
            )
            return when(
                active != array_contains("active", previous_month), struct(*fields)
            )

        # An establishment that is always or never active has no alerts to emit or retract.
        mixed_status_df = batch_df.filter((size("active") > 0) & (size("other") > 0))
        timeline_df = mixed_status_df.withColumn(
            "listed", sort_array(array_union("active", "other"))
        )
        alerts_col = array_compact(F.transform("listed", build_alert)).alias("alerts")
        batch_id_col = lit(batch_id).cast("long").alias(BATCH_ID_COLUMN)
        self.alerts.add(timeline_df.select("cnpj", batch_id_col, alerts_col), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().select("cnpj", inline("alerts"))


def _get_latest_alerts(rows: DataFrame) -> DataFrame:
    agg_exprs = F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN), max_by(
        "alerts", BATCH_ID_COLUMN
    ).alias("alerts")
    return rows.groupBy("cnpj").agg(*agg_exprs)
