"""Primary key validation. Parquet doesn't enforce keys, so loads validate them before writing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, length, struct, when

from leadmill.functions.identifiers import BRANCH_LENGTH, COMPANY_LENGTH, build_cnpj_key
from leadmill.operators.joins import apply_bloom_filter
from leadmill.operators.records import filter_active
from leadmill.schemas import COMPANY_ID_COLUMN, IDENTIFIER_COLUMNS


def find_invalid_keys(
    df: DataFrame, key: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the null or duplicate values of ``key``, with their row count as ``candidates``."""
    return (
        df.groupBy(*partition_columns, key)
        .agg(count("*").alias("candidates"))
        .filter(col(key).isNull() | (col("candidates") > 1))
    )


def find_suspect_identifiers(
    establishments: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the distinct active identifiers whose ``cnpj`` is null or collides.

    Two identifiers can only concatenate to the same key if one has nonstandard part lengths.
    These are rare, so only they and the records they might collide with are shuffled.
    """
    records = filter_active(establishments).select(
        *partition_columns, *IDENTIFIER_COLUMNS, build_cnpj_key().alias("cnpj")
    )
    is_malformed = (
        col("cnpj").isNull()
        | (length(COMPANY_ID_COLUMN) != COMPANY_LENGTH)
        | (length("cnpj_ordem") != BRANCH_LENGTH)
    )
    return apply_bloom_filter(
        records, records.filter(is_malformed), ["cnpj"]
    ).distinct()


def find_rejected_identifiers(
    establishments: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the active identifiers that can't become leads, with a rejection ``reason``.

    The reason is ``null_key`` if a part is missing, or ``shared_key`` if a different identifier
    concatenates to the same ``cnpj``.
    """
    cnpj = col("cnpj")
    # Partition null keys by their identifier parts to avoid skewing them all into one task.
    key_window = Window.partitionBy(
        *partition_columns, cnpj, when(cnpj.isNull(), struct(*IDENTIFIER_COLUMNS))
    )
    reason = when(cnpj.isNull(), "null_key").when(
        count("*").over(key_window) > 1, "shared_key"
    )
    classified = find_suspect_identifiers(establishments, partition_columns).withColumn(
        "reason", reason
    )
    return classified.filter(col("reason").isNotNull())
