"""Test data builders, pure-Python reference readers and writers, and row comparison helpers."""

import io
import re
import warnings
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.schemas import Dataset
from leadmill.sources.tables import TABLE_SCHEMAS
from leadmill.storage.table import Table


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Any]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Any]) -> DataFrame:
    return create_df(spark, TABLE_SCHEMAS[name], rows)


def establishment(
    cnpj: str, month: str = "2024-01", status: str | None = "02", **fields
) -> dict:
    """Build an establishment record from a ``cnpj`` given as three slash-separated parts."""
    company, branch, check_digits = (part or None for part in cnpj.split("/"))
    return {
        "cnpj_basico": company,
        "cnpj_ordem": branch,
        "cnpj_dv": check_digits,
        "situacao_cadastral": status,
        "data_referencia": month,
        **fields,
    }


def values(df: DataFrame, column: str) -> list:
    return sorted(row[column] for row in df.collect())


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a row multiset, with floats at nine significant digits and datetimes as Unix time."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return value.timestamp() if isinstance(value, datetime) else value


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str | Path, query: str) -> list[tuple]:
    return connect(data_dir).execute(query).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    result = connect(data_dir).execute(query)
    assert df.columns == [column[0] for column in result.description]
    expected = to_multiset(result.fetchall())
    actual = to_multiset(df)
    assert list(expected - actual)[:3] == list(actual - expected)[:3] == []


@contextmanager
def side_by_side(
    session: pytest.Session, test: Callable, run: Callable
) -> Iterator[dict]:
    """Call ``run`` concurrently with each selected test case's parameters and yield the futures.

    On small tables, query time is dominated by Spark planning, which is single-threaded.
    """
    cases = [item for item in session.items if item.function is test]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including full operator details."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def stop_before_commit(stored: Table) -> Iterator[None]:
    """Inject and expect a failure between writing the table's data files and its commit marker."""
    with mock.patch.object(stored.folder, "touch", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


def files_under(folder: str | Path) -> dict[str, bytes]:
    root = Path(str(folder).removeprefix("file:"))
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def format_line(dataset: Dataset, record: dict) -> str:
    """Serialize a record in the publisher's CSV format, quoting every field."""
    fields = ((record.get(name) or "").replace('"', '""') for name in dataset.fields)
    return ";".join(f'"{field}"' for field in fields)


def split_line(line: str) -> list[str | None] | None:
    """Parse a line into fields character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += char
        elif char == ";":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state != "bare":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char != '"' and state != "closed":
            state, fields[-1] = "bare", fields[-1] + char
        else:
            return None
    return None if state == "quoted" else [field or None for field in fields]


def decode_lines(content: bytes) -> list[str]:
    lines = content.decode("iso-8859-1").replace("\r\n", "\n").split("\n")
    return lines if lines[-1] else lines[:-1]


def make_zip(
    *members: tuple[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, text) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with (
        warnings.catch_warnings(action="ignore"),
        zipfile.ZipFile(buffer, "w", compression) as archive,
    ):
        for name, text in members:
            archive.writestr(name, text.encode("iso-8859-1"))
    return buffer.getvalue()


def make_zip_with_bad_checksum(*members: tuple[str, str]) -> bytes:
    """Build a ZIP archive with the given members plus one that fails its CRC check."""
    content = make_zip(
        *members, ("LEIAME.txt", "<intact>"), compression=zipfile.ZIP_STORED
    )
    return content.replace(b"<intact>", b"<broken>")


def read_zip_members(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return (name, content) for each file in the archive, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        files = (entry for entry in archive.infolist() if not entry.is_dir())
        return [(entry.filename, archive.read(entry)) for entry in files]
    except zipfile.BadZipFile:
        return None


def read_landed_archives(
    data_dir: str,
) -> dict[tuple[str, str], list[tuple[str, bytes]] | None]:
    """Return each landed archive's members, keyed and sorted bytewise by (folder, file name)."""
    query = "SELECT folder, file_name, file_bytes FROM landed_files ORDER BY folder, file_name"
    return {
        (folder, name): read_zip_members(content)
        for folder, name, content in run_sql(data_dir, query)
        if name.lower().endswith(".zip")
    }


def extracted_files(data_dir: str) -> dict[tuple[str, str], tuple[str, bytes]]:
    """Map (month, member name) to (archive name, content). Later members overwrite earlier ones."""
    return {
        (folder, name): (archive, content)
        for (folder, archive), members in read_landed_archives(data_dir).items()
        if re.fullmatch("[0-9]{4}-[0-9]{2}", folder)
        for name, content in members or []
    }
