"""Insert-only dimensions (SCD type 0): each code keeps the label it was first loaded with."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc_nulls_last

from leadmill.operators.ranking import top_n_per_group
from leadmill.operators.records import deduplicate_by_max
from leadmill.schemas import MONTH_COLUMN


def get_monthly_labels(codes: DataFrame, label_column: str) -> DataFrame:
    """Return one label per code and month, taking the maximum if there are duplicates."""
    return deduplicate_by_max(
        codes.filter(col("codigo").isNotNull()),
        ["codigo", MONTH_COLUMN],
        [label_column],
    )


def get_earliest_labels(codes: DataFrame, label_column: str) -> DataFrame:
    """Return each code's earliest month and its label in that month, even if the label is null."""
    non_null_codes = codes.filter(col("codigo").isNotNull())
    earliest = top_n_per_group(
        non_null_codes,
        ["codigo"],
        [MONTH_COLUMN, desc_nulls_last(label_column)],
        1,
        "rank",
    )
    return earliest.select("codigo", label_column, MONTH_COLUMN)


def find_new_codes(codes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return rows whose code is missing from the dimension, using SQL ``NOT IN`` semantics.

    A null code therefore counts as new only when the dimension is empty.
    """
    is_empty = dimension.select(count("*") == 0).scalar()
    unmatched = codes.join(dimension.select("codigo"), "codigo", "left_anti")
    return unmatched.filter(col("codigo").isNotNull() | is_empty)
