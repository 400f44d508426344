from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from leadmill.schemas import string_schema
from leadmill.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
)
from leadmill.storage.table import Table
from tests.support import to_multiset, files_under, create_df, values

SCHEMA = string_schema(["value", "part"])


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path), SCHEMA, "part")


def rows(spark, *pairs):
    return create_df(spark, SCHEMA, pairs)


def test_missing_table_reads_as_empty_and_create_is_idempotent(spark, open_table):
    table = open_table()
    assert (table.exists(), table.read().columns, table.read().count()) == (
        False,
        SCHEMA.names,
        0,
    )
    assert table.create()
    table.append(rows(spark, ("a", "1")))
    assert not open_table().create()
    assert values(table.read(), "value") == ["a"]


def test_append_partition_overwrite_and_full_overwrite(spark, open_table):
    table = open_table()
    table.append(rows(spark, ("a", "1"), ("b", "2"), ("c", "3")))
    table.append(rows(spark, ("d", "1")))
    assert values(table.read("1"), "value") == ["a", "d"]
    table.replace_partitions(rows(spark, ("e", "1")), ["1", "2"])
    assert to_multiset(open_table().read()) == to_multiset([("e", "1"), ("c", "3")])
    table.replace(table.read("3").withColumn("part", lit("4")))
    assert (open_table().partitions(), to_multiset(open_table().read())) == (
        ["4"],
        to_multiset([("c", "4")]),
    )


def test_partition_values_round_trip_as_strings(spark, open_table):
    partitions = ["007", "2024-01", "a/b=c%20 d", "é"]
    table = open_table()
    table.append(rows(spark, *[("by row", partition) for partition in partitions]))
    for partition in partitions:
        table.append(rows(spark, ("by name", partition)), partition)
    assert table.partitions() == partitions
    assert values(table.read(), "part") == sorted(partitions * 2)


def test_failed_write_leaves_table_unchanged_and_writable(spark, open_table):
    table = open_table()
    table.append(rows(spark, ("kept", "1")))
    failing_col = (
        when(col("id") == 7, raise_error("lost")).otherwise("new").alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(8, numPartitions=8).select(failing_col), "1")
    assert values(open_table().read(), "value") == ["kept"]
    open_table().append(rows(spark, ("next", "1")))
    assert values(table.read(), "value") == ["kept", "next"]


def test_read_ignores_files_without_commit_marker(spark, open_table, tmp_path):
    open_table().append(rows(spark, ("kept", "1")))
    rows(spark, ("unfinished", "1")).write.partitionBy("part").parquet(
        f"{tmp_path}/commit=000002"
    )
    assert values(open_table().read(), "value") == ["kept"]
    assert open_table().superseded() == [f"file:{tmp_path}/commit=000002"]


def test_cleanup_deletes_only_commits_from_current_run(spark, open_table, tmp_path):
    rows(spark, ("earlier run", "1")).write.partitionBy("part").parquet(
        f"{tmp_path}/commit=000001"
    )
    (tmp_path / "commit=000001" / "_REPLACE").touch()
    previous_run_files = files_under(tmp_path)
    for i in range(4):
        table = open_table()
        snapshot_df = table.read()
        table.replace(rows(spark, (str(i), "1")))
        assert snapshot_df.count() == 1
    assert previous_run_files.items() <= files_under(tmp_path).items()
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["1", "4", "5"]
    assert [folder.split("/")[-2][-1] for folder in table.superseded()] == ["1", "4"]
    table.replace(rows(spark))
    open_table().free_own()
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["1", "6"]
    assert table.read().isEmpty()


def test_empty_append_leaves_files_unchanged(spark, open_table, tmp_path):
    table = open_table()
    table.append(rows(spark, ("a", "1")))
    files_before = files_under(tmp_path)
    table.append(rows(spark))
    table.append(table.read().join(table.read(), "value", "left_anti"), "1")
    assert files_under(tmp_path) == files_before


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert values(materialized_df, "id") == list(range(5))
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
