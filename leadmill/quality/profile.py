"""Data profiling to detect schema drift, empty columns or missing shards before a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    length,
    posexplode,
    sqrt,
    trim,
    try_divide,
    when,
)

from leadmill.functions.columns import array_literal, coalesce_zero
from leadmill.functions.fields import is_active
from leadmill.operators.months import list_months, month_over_month
from leadmill.schemas import MONTH_COLUMN


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts and min/max lengths per month and field.

    A single scan counts each distinct value, and all metrics are derived from those counts.
    """
    value, count = col("value"), col("count")
    return (
        df.select(MONTH_COLUMN, posexplode(array(*fields)).alias("field_no", "value"))
        .groupBy(MONTH_COLUMN, "field_no", value)
        .count()
        .groupBy(
            MONTH_COLUMN,
            array_literal(list(fields))[col("field_no")].alias("field_name"),
        )
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )


def detect_volume_changes(
    establishments: DataFrame, max_drop_ratio: float = 0.05
) -> DataFrame:
    """Compare each state's active record count with the previous release.

    The history table never revises a month, so a release with missing records should be caught
    before loading. A drop is flagged ``is_suspect`` if it exceeds both ``max_drop_ratio`` and three
    standard deviations, estimating the standard deviation as the square root of the previous count.
    """
    active_counts = establishments.groupBy("uf", MONTH_COLUMN).agg(
        count_if(is_active()).alias("active")
    )
    previous_count = coalesce_zero("before.active")
    current_count = coalesce_zero("after.active")
    drop_threshold = greatest(max_drop_ratio * previous_count, 3 * sqrt(previous_count))
    return month_over_month(
        active_counts, "uf", ["active"], list_months(establishments)
    ).select(
        MONTH_COLUMN,
        "uf",
        previous_count.alias("previous_records"),
        current_count.alias("active_records"),
        try_divide(current_count - previous_count, previous_count).alias("change"),
        (previous_count - current_count > drop_threshold).alias("is_suspect"),
    )
