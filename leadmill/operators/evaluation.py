"""Helpers for reading Spark's size estimates and avoiding work the optimizer won't eliminate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

_MIN_TASK_BYTES = 1 << 19


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that downstream filters can use without recomputing them.

    Predicate pushdown inlines a column's expression into each filter. Producing the column from
    a generator prevents this, because filters on it cannot be pushed below the generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_columns, inline(array(struct(*columns)))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).filter(lit(False))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, derived from input file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_input_files(df: DataFrame) -> bool:
    """Check whether Spark's file listing for the scan contains any file, even an empty one."""
    return len(df._jdf.inputFiles()) > 0


def spread(df: DataFrame) -> DataFrame:
    """Repartition small inputs that would underutilize the cores; return others unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_size_bytes(df) // _MIN_TASK_BYTES
    return (
        df.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks < 8 * num_cores
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate ignores that a generator such as ``explode`` multiplies rows, so a plan with
    one never counts as small.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    generate_pattern = (
        spark._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    )
    has_generator = (
        df._jdf.queryExecution().optimizedPlan().containsPattern(generate_pattern)
    )
    return estimate_size_bytes(df) <= threshold and not has_generator
