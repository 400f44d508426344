"""Row numbering that scales to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from leadmill.functions.columns import (
    ColumnOrName,
    array_literal,
    as_column,
    coalesce_zero,
)
from leadmill.operators.evaluation import compute_once
from leadmill.session import get_shuffle_partitions
from leadmill.storage.scratch import materialize

BLOCK, START, END = "_block", "_start", "_end"

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 1 << 14
_SAMPLES_PER_BLOCK = 8


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_column``.

    For ``n`` up to 1000, Spark applies the group limit before the shuffle, so skew is not an issue.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_column, rank).filter(col(output_column) <= n)


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
    up_to: ColumnOrName | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_column``, ascending by ``order_by``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned on
    ``order_by`` into blocks of similar size, numbered within their block, and offset by the row
    count of the group's earlier blocks. If ``group_by`` is empty, rows are numbered globally.

    ``order_by`` must be unique within a group. If ``up_to`` is set, higher row numbers are
    dropped, and blocks entirely beyond the limit are never sorted.
    """
    # Null struct fields compare as equal, which makes the join on the group key null-safe.
    blocks = with_range_block(df, order_by).withColumn(
        "_group", struct(*group_by) if group_by else lit(0)
    )
    join_keys = ["_group", BLOCK]
    offsets = (
        compute_block_offsets(blocks, ["_group"])
        .filter(col(START) > 0)
        .select(*join_keys, START)
    )
    if up_to is None:
        joined = blocks.join(offsets, join_keys, "left")
    else:
        # Materializing the offsets gives Spark their size. If they can be broadcast, unneeded
        # blocks are filtered out before the shuffle.
        joined = blocks.join(materialize(offsets, "block-starts"), join_keys, "left")
        joined = joined.filter(coalesce_zero(START) < as_column(up_to))
    numbered = joined.select(
        *df.columns, position(["_group"], order_by).alias(output_column)
    )
    return (
        numbered
        if up_to is None
        else numbered.filter(col(output_column) <= as_column(up_to))
    )


def compute_block_offsets(blocks: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the row number range per group and block: ``START`` exclusive, ``END`` inclusive."""
    cumulative_count = F.sum("count").over(Window.partitionBy(*group_by).orderBy(BLOCK))
    block_sizes = (
        blocks.groupBy(*group_by, BLOCK).count().withColumn(END, cumulative_count)
    )
    return block_sizes.select(
        *group_by, BLOCK, (col(END) - col("count")).alias(START), END
    )


def position(group_by: Sequence[str], order_by: Sequence[ColumnOrName]) -> Column:
    """Return the row number within the group. Rows must be joined to their block's ``START``."""
    return coalesce_zero(START) + row_number().over(
        Window.partitionBy(BLOCK, *group_by).orderBy(*order_by)
    )


def with_range_block(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``BLOCK``, the number of range boundaries at or below the row's ``order_by`` key.

    Boundaries come from a fixed-size sample and only affect load balancing. They are literals in
    the query plan, so block assignment is deterministic across task retries.
    """
    sort_key = struct(
        *[as_column(column).alias(f"_{i}") for i, column in enumerate(order_by)]
    )
    keyed = df.withColumns({"_sort_key": sort_key, BLOCK: lit(0)})
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    sample_size = num_blocks * _SAMPLES_PER_BLOCK
    sample = keyed.select("_sort_key").sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    (sampled_keys,) = sample.select(sort_array(collect_list("_sort_key"))).first()
    boundary_keys = [
        key.asDict() for key in sampled_keys[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]
    boundaries = array_literal(boundary_keys, ArrayType(sample.schema[0].dataType))

    # Binary search, one projection per step. A pushed-down filter would triple in size at each one.
    block = col(BLOCK)
    for power in reversed(range(len(boundary_keys).bit_length())):
        step = 1 << power
        reaches_boundary = get(boundaries, block + (step - 1)) <= col("_sort_key")
        keyed = keyed.withColumn(
            BLOCK, when(reaches_boundary, block + step).otherwise(block)
        )
    return compute_once(keyed.drop("_sort_key"), **{BLOCK: block})
