"""Operators for tables that hold one full snapshot per month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from leadmill.functions.columns import ColumnOrName, array_literal, as_column
from leadmill.schemas import MONTH_COLUMN


def list_months(df: DataFrame) -> list[str]:
    """Return the distinct months, oldest first. Safe to collect, as there are only 12 per year."""
    return sorted(row[0] for row in df.select(MONTH_COLUMN).distinct().collect())


def get_latest_month(df: DataFrame) -> Column:
    """Return the latest month as a scalar subquery that Spark can push down as a scan filter."""
    return df.select(F.max(MONTH_COLUMN)).scalar()


def get_earliest_month(df: DataFrame) -> Column:
    return df.select(F.min(MONTH_COLUMN)).scalar()


def in_month(df: DataFrame, month: str | Column) -> DataFrame:
    return df.filter(col(MONTH_COLUMN) == month)


def filter_latest_month(df: DataFrame) -> DataFrame:
    return in_month(df, get_latest_month(df))


def with_month(df: DataFrame, month: str) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, lit(month))


def month_index(months: Sequence[str], month: ColumnOrName = MONTH_COLUMN) -> Column:
    """Return the 1-based index of ``month`` in ``months``, ignoring calendar gaps."""
    return array_position(array_literal(list(months)), as_column(month)).cast("int")


def month_over_month(
    snapshots: DataFrame, key: str, value_columns: Sequence[str], months: Sequence[str]
) -> DataFrame:
    """Pair each key's values in a month with its values in the previous month.

    For every month except the first, returns one row per key present in that month or the
    previous one. ``before`` and ``after`` are structs of the values, null where the key is absent.
    A key has at most one row per month, so this takes one shuffle and window partitions are small.
    """
    window = Window.partitionBy(key).orderBy("number")
    month_number = col("number")
    state = col("state")
    transitions = snapshots.select(
        key, month_index(months).alias("number"), struct(*value_columns).alias("state")
    ).withColumns(
        {
            "previous": when(
                lag(month_number).over(window) == month_number - 1,
                lag(state).over(window),
            ),
            "stays": lead(month_number).over(window).eqNullSafe(month_number + 1),
        }
    )
    # Emit a row for the current month, plus one for the next month if the key is absent from it.
    month_offset = explode(sequence(lit(0), when(col("stays"), 0).otherwise(1)))
    is_present = col("ahead") == 0
    return (
        transitions.withColumn("ahead", month_offset)
        .filter((month_number + col("ahead")).between(2, len(months)))
        .select(
            key,
            get(array_literal(list(months)), month_number + col("ahead") - 1).alias(
                MONTH_COLUMN
            ),
            when(is_present, col("previous")).otherwise(state).alias("before"),
            when(is_present, state).alias("after"),
        )
    )
