"""Common preprocessing steps for establishment and company records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadmill.functions.columns import max_aggregates
from leadmill.functions.fields import has_status
from leadmill.functions.identifiers import build_cnpj_key
from leadmill.schemas import ACTIVE


def filter_active(establishments: DataFrame) -> DataFrame:
    return establishments.filter(has_status(ACTIVE))


def filter_complete_identifiers(establishments: DataFrame) -> DataFrame:
    """Keep records that have all three identifier parts, and combine the parts into ``cnpj``."""
    return establishments.withColumn("cnpj", build_cnpj_key()).filter(
        col("cnpj").isNotNull()
    )


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the maximum non-null value of each column.

    Columns are aggregated independently, so a result may mix values from several rows. In return,
    it doesn't depend on row order, and deduplicating in batches is equivalent to a single pass.
    """
    return df.groupBy(*keys).agg(*max_aggregates(*columns))
