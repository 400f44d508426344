"""Read ZIP archives as DataFrames.

The input is a DataFrame of landed files: ``folder``, ``file_name``, and either the content in
``file_bytes`` or its location in ``path``. An archive is valid only if every member decompresses
with a matching checksum. A corrupt archive never affects the others.
"""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, split

from leadmill.functions.paths import is_zip
from leadmill.schemas import DATASETS, Dataset
from leadmill.sources import file_tasks
from leadmill.sources.delimited import ENCODING, parse_lines
from leadmill.sources.files import map_files

FILE_KEY = ["folder", "file_name"]
LINEAGE_COLUMNS = ("folder", "archive_name", "member_name")


def inspect_archives(files: DataFrame) -> DataFrame:
    """Return each archive's ``members``, or its ``failure_detail`` if it is corrupt."""
    return _map_archives(files, file_tasks.audit, file_tasks.AUDIT_SCHEMA)


def read_blocks(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS, encoding: str = ENCODING
) -> DataFrame:
    """Read the datasets' archive members as blocks of complete lines and repartition them.

    Compressed members are not splittable, so one task decompresses each archive. The more
    expensive parsing is distributed, which keeps a very large archive from causing a straggler.
    """
    suffixes = tuple(dataset.suffix for dataset in datasets)
    task = partial(file_tasks.read_blocks, suffixes=suffixes, encoding=encoding)
    blocks = _map_archives(files, task, file_tasks.BLOCK_SCHEMA)
    return blocks.repartition("folder", "archive_name", "entry_no", "block_no")


def parse_blocks(blocks: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse blocks into one dataset's well-formed records, with lineage columns."""
    lines = blocks.filter(col("member_name").endswith(dataset.suffix)).select(
        *LINEAGE_COLUMNS, explode(split("text", "\n")).alias("line_text")
    )
    return parse_lines(lines, dataset, keep=LINEAGE_COLUMNS)


def scan_archives(
    files: DataFrame, dataset: Dataset, encoding: str = ENCODING
) -> DataFrame:
    """Read a dataset directly from the archives, without extracting them to storage."""
    return parse_blocks(read_blocks(files, [dataset], encoding), dataset)


def stage_members(files: DataFrame, staging_uri: str) -> DataFrame:
    """Like ``inspect_archives``, but also extract each member to a staging ``path``."""
    task = partial(file_tasks.audit, staging_root=staging_uri)
    return _map_archives(files, task, file_tasks.AUDIT_SCHEMA)


def _map_archives(files: DataFrame, task: Callable, schema: pa.Schema) -> DataFrame:
    source_col = "file_bytes" if "file_bytes" in files.columns else "path"
    return map_files(
        files.filter(is_zip("file_name")).select(*FILE_KEY, source_col), task, schema
    )
