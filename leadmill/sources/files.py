"""DataFrame-based file operations. Listing, writing and moving run on the executors."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from leadmill.functions.paths import basename, parent_name
from leadmill.operators.evaluation import spread
from leadmill.session import get_shuffle_partitions
from leadmill.sources import file_tasks
from leadmill.storage.folder import Folder
from leadmill.storage.scratch import materialize


def scan_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Return a snapshot of the recursive file listing of ``root``, without reading file contents.

    Empty files are included. Files and folders starting with a dot or underscore are skipped.
    """

    def list_entries(folders: DataFrame, recursive: bool) -> DataFrame:
        task = partial(file_tasks.list_files, recursive=recursive)
        return map_files(folders, task, file_tasks.LISTING_SCHEMA)

    root_df = spark.range(1).select(lit(Folder(spark, root).uri).alias("path"))
    files = list_entries(list_entries(root_df, recursive=False), recursive=True)
    name_cols = basename("path").alias("file_name"), parent_name("path").alias("folder")
    return materialize(
        files.select(*name_cols, "size_bytes", "landed_at", "path"), "landed"
    )


def write_files(files: DataFrame, target_uri: str) -> int:
    """Write each ``file_bytes`` to ``<target>/<folder>/<file_name>`` and return the file count."""
    task = partial(file_tasks.write, target_root=target_uri)
    content = files.select("folder", "file_name", "file_bytes")
    return map_files(content, task, file_tasks.PATH_SCHEMA).count()


def move_files(files: DataFrame, target_uri: str) -> int:
    """Move each ``path`` to ``<target>/<folder>``, keeping its name, and return the file count."""
    task = partial(file_tasks.move, target_root=target_uri)
    return map_files(
        files.select("folder", "path"), task, file_tasks.PATH_SCHEMA
    ).count()


def map_files(files: DataFrame, task: Callable, schema: pa.Schema) -> DataFrame:
    """Apply a file task to a DataFrame of file contents or paths."""
    if "file_bytes" in files.columns:
        files = spread(files)
    else:
        # Path rows are tiny but expensive to process, so balance partitions by row count, not size.
        files = files.repartition(get_shuffle_partitions(files.sparkSession))
    return files.mapInArrow(task, from_arrow_schema(schema))
