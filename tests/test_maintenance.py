from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadmill.operators.months import in_month
from leadmill.plans.load import load_month
from leadmill.plans.maintenance import (
    compact,
    summarize_file_layout,
    vacuum_warehouse,
    merge_release,
)
from leadmill.plans.master import LeadMaster
from leadmill.plans.queries import free_replaced_data
from leadmill.plans.sql import LIVE_ROWS_AFTER_ALL_LOADS, UPSERT_LATEST_LEADS
from leadmill.schemas import ESTABLISHMENTS, MONTH_COLUMN
from leadmill.sources.releases import read_release
from leadmill.sources.tables import read_table
from tests import golden
from tests.support import (
    assert_matches_sql,
    to_multiset,
    files_under,
    collect_as_dict,
    stop_before_commit,
    values,
)


def test_merge_updates_only_target_month_and_is_idempotent(spark, warehouse, tmp_path):
    for month in ("2024-01", "2024-02"):
        load_month(
            spark,
            golden.write_files(tmp_path / "old", month),
            warehouse.folder.uri,
            month,
        )
    overrides = {
        ESTABLISHMENTS: [
            *golden.RECORDS[ESTABLISHMENTS][:4],
            "00000009;0001;00;NOVA;02",
        ]
    }
    input_dir = golden.write_files(
        tmp_path / "new", "2024-02", golden.RECORDS | overrides
    )
    updated_release = read_release(spark, input_dir, "2024-02")

    actions_df = merge_release(warehouse, updated_release)
    ordered_actions = [row.merge_action for row in actions_df.orderBy("cnpj").collect()]
    assert ordered_actions == ["keep", "keep", "update", "delete", "insert"]
    merged_df = warehouse.history.read("2024-02")
    assert to_multiset(merged_df) == to_multiset(
        actions_df.filter("merge_action != 'delete'").drop("merge_action")
    )
    assert to_multiset(warehouse.current.read()) == to_multiset(
        merged_df.drop(MONTH_COLUMN)
    )
    assert to_multiset(warehouse.history.read("2024-01")) == to_multiset(
        golden.expected_snapshots("2024-01")
    )

    tables = warehouse.history, warehouse.current, warehouse.merge_log
    files_before = [files_under(tbl.folder.uri) for tbl in tables]
    assert (
        values(merge_release(warehouse, updated_release), "merge_action")
        == ["keep"] * 4
    )
    assert [files_under(tbl.folder.uri) for tbl in tables] == files_before
    assert to_multiset(warehouse.merge_log.read()) == to_multiset(actions_df)


def test_vacuum_retains_only_live_rows_and_unmanaged_files(
    spark, warehouse, odd_dir, tmp_path
):
    unmanaged_file = tmp_path / "warehouse" / "leads_current" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("Not the warehouse's")
    report_df = free_replaced_data(spark, odd_dir, warehouse.folder.uri)

    assert_matches_sql(
        report_df.select("table_name", "live_rows"), odd_dir, LIVE_ROWS_AFTER_ALL_LOADS
    )
    assert all(row.live_rows == row.rows_on_disk for row in report_df.collect())
    assert collect_as_dict(report_df, "table_name", "bytes_freed")["leads_current"] > 0
    assert (
        values(vacuum_warehouse(warehouse), "bytes_freed") == [0] * 6
        and unmanaged_file.exists()
    )


@pytest.fixture
def fragmented(spark, warehouse, odd_dir):
    warehouse.history.append(read_table(spark, odd_dir, "lead_history").repartition(6))
    return warehouse.history


@pytest.mark.parametrize("most_files", [1, 3])
def test_compaction_preserves_rows_in_fewer_files_with_disjoint_key_ranges(
    fragmented, most_files
):
    rows_before = to_multiset(fragmented.read())
    max_partition_bytes = max(values(summarize_file_layout(fragmented), "size_bytes"))
    compact(fragmented, target_bytes=max_partition_bytes // most_files + 1)
    assert to_multiset(fragmented.read()) == rows_before
    assert max(values(summarize_file_layout(fragmented), "files")) == most_files
    for folder in fragmented.folders():
        files = Path(folder.removeprefix("file:")).glob("*.parquet")
        keys = sum(
            sorted(pq.ParquetFile(file).read()["cnpj"].to_pylist() for file in files),
            [],
        )
        assert keys == sorted(keys)


def test_compaction_rewrites_only_selected_partitions(fragmented):
    compact(fragmented, ["2025-08"])
    file_counts = collect_as_dict(
        summarize_file_layout(fragmented), MONTH_COLUMN, "files"
    )
    assert file_counts.pop("2025-08") == 1 and set(file_counts.values()) == {6}


def test_interrupted_compaction_preserves_all_rows(fragmented):
    rows_before = to_multiset(fragmented.read())
    with stop_before_commit(fragmented):
        compact(fragmented)
    assert to_multiset(fragmented.read()) == rows_before


def test_master_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "lead_history")
    for month in ("2025-11", "2025-06", "2025-12", "2025-09", "2025-11", "2025-08"):
        LeadMaster(spark, str(tmp_path)).upsert(in_month(history_df, month))
    assert_matches_sql(
        LeadMaster(spark, str(tmp_path)).read(), odd_dir, UPSERT_LATEST_LEADS
    )
