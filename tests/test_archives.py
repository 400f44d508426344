"""Tests for the archive jobs, compared with a plain Python ``zipfile`` reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from leadmill.intake import queries, sql
from leadmill.intake.extract import extract_archives
from leadmill.intake.landing import audit_landed_archives
from leadmill.schemas import ESTABLISHMENTS, MUNICIPALITIES
from leadmill.sources.archives import read_blocks, scan_archives
from leadmill.sources.delimited import scan_dataset
from leadmill.sources.files import scan_landing_area
from leadmill.storage.scratch import materialize
from tests.support import (
    to_multiset,
    extracted_files,
    files_under,
    read_landed_archives,
    get_physical_plan,
    split_line,
    run_sql,
    table,
    decode_lines,
    values,
    make_zip_with_bad_checksum,
    make_zip,
)


def landed(spark, **archives):
    rows = [
        {"folder": "2024-01", "file_name": f"{name}.zip", "file_bytes": content}
        for name, content in archives.items()
    ]
    return table(spark, "landed_files", rows)


def test_audit_reports_verdict_per_archive(spark, data_dir):
    expected = [
        (
            (*key, "failed", None, None)
            if members is None
            else (*key, "ok", len(members), sum(len(content) for _, content in members))
        )
        for key, members in read_landed_archives(data_dir).items()
    ]
    actual = queries.audit_archives(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected)
    assert all((row.verdict == "failed") == bool(row.failure_detail) for row in actual)


def test_summary_counts_expected_and_unexpected_files(spark, data_dir):
    archives = read_landed_archives(data_dir)
    expected_keys = set(run_sql(data_dir, sql.EXPECTED_ARCHIVES))
    query = "SELECT folder, file_name, size_bytes FROM landed_files WHERE folder ~ '\\d{4}-\\d{2}'"
    sizes = {(folder, name): size for folder, name, size in run_sql(data_dir, query)}

    def get_status(key):
        if key not in expected_keys:
            return "unexpected"
        if not sizes.get(key):
            return "empty" if key in sizes else "absent"
        return "failed" if archives[key] is None else "ok"

    sizes_by_status = defaultdict(list)
    for key in expected_keys | sizes.keys():
        sizes_by_status[key[0], get_status(key)].append(sizes.get(key, 0))
    expected = [
        (*key, len(file_sizes), sum(file_sizes))
        for key, file_sizes in sizes_by_status.items()
    ]
    assert to_multiset(queries.ingest_summary(spark, data_dir)) == to_multiset(expected)


def test_scan_returns_well_formed_lines_from_valid_archives(spark, data_dir):
    field_indices = [ESTABLISHMENTS.fields.index(name) for name in ESTABLISHMENTS.kept]
    expected = [
        (*key, name, *(fields[i] for i in field_indices))
        for key, members in read_landed_archives(data_dir).items()
        for name, content in members or []
        if name.endswith(".ESTABELE")
        for line in decode_lines(content)
        if len(fields := split_line(line) or []) == 30
    ]
    assert to_multiset(
        queries.scan_zipped_establishments(spark, data_dir)
    ) == to_multiset(expected)


def test_extraction_deduplicates_members_and_is_idempotent(spark, data_dir, tmp_path):
    files = extracted_files(data_dir)
    expected = [
        (month, name, archive, len(content), hashlib.sha256(content).hexdigest())
        for (month, name), (archive, content) in files.items()
    ]
    for _ in range(2):
        assert to_multiset(
            queries.extract_releases(spark, data_dir, str(tmp_path))
        ) == to_multiset(expected)
        written = [
            (path.parent.name, path.read_bytes()) for path in tmp_path.glob("20*/*")
        ]
        assert to_multiset(written) == to_multiset(
            (month, content) for (month, _), (_, content) in files.items()
        )


def test_extraction_reads_each_archive_once_without_shuffle(
    spark, tmp_path, no_broadcast, monkeypatch
):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr("leadmill.intake.extract.materialize", materialize_spy)
    archives_df = landed(
        spark,
        A=make_zip(("a", "kept")),
        B=make_zip_with_bad_checksum(("a", "x"), ("b", "x")),
    )
    files_df = extract_archives(archives_df, str(tmp_path)).files
    (read_plan,) = (
        plan for plan in [*plans, get_physical_plan(files_df)] if "file_bytes" in plan
    )
    assert "Exchange" not in read_plan
    assert files_under(tmp_path) == {"2024-01/a": b"kept"}


def test_extraction_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    names = [
        "../../up",
        "/top",
        "a/b",
        "a%2Fb",
        "C:\\x",
        "_under",
        ".dot",
        "a b*[é]",
        "n" * 400,
    ]
    members = [(f"{name}.MUNICCSV", f"{i};x") for i, name in enumerate(names)]
    extract_archives(
        landed(spark, Municipios=make_zip(*members)), str(tmp_path / "a" / "b")
    )
    month_dir = tmp_path / "a" / "b" / "2024-01"
    assert {(tmp_path / path).parent for path in files_under(tmp_path)} == {month_dir}
    codes = values(scan_dataset(spark, str(month_dir), MUNICIPALITIES), "codigo")
    assert codes == [str(i) for i in range(len(names))]


@pytest.mark.parametrize("held_bytes", [0, 1 << 30])
def test_large_member_is_parsed_in_blocks_without_data_loss(
    spark, monkeypatch, held_bytes
):
    monkeypatch.setattr("leadmill.sources.file_tasks._MOST_HELD_BYTES", held_bytes)
    num_lines = 60_000
    text = "".join(f'"{i}";"{"Ã" * 50}"\r\n' for i in range(num_lines))
    archives_df = landed(spark, Municipios=make_zip(("a.MUNICCSV", text)))
    assert read_blocks(archives_df).count() > 3
    records_df = scan_archives(archives_df, MUNICIPALITIES).select("codigo", "nome")
    assert to_multiset(records_df) == to_multiset(
        (str(i), "Ã" * 50) for i in range(num_lines)
    )


def test_archives_on_disk_are_read_in_place_without_modification(spark, tmp_path):
    valid_zip = make_zip(("a.MUNICCSV", "1;ONE"))
    # The corrupt archives and the error page are synthetic test data.
    contents = {
        "Good one %41.zip": valid_zip,
        "Cut.zip": valid_zip[:-9],
        "Page.ZIP": b"<html>",
        "Empty.zip": b"",
        "Sum.zip": make_zip_with_bad_checksum(("b.MUNICCSV", "2;TWO")),
    }
    (tmp_path / "2024-01").mkdir()
    for name, content in contents.items():
        (tmp_path / "2024-01" / name).write_bytes(content)

    files_df = scan_landing_area(spark, str(tmp_path))
    assert to_multiset(
        files_df.select("folder", "file_name", "size_bytes")
    ) == to_multiset(
        ("2024-01", name, len(content)) for name, content in contents.items()
    )
    assert values(audit_landed_archives(files_df), "verdict") == ["failed"] * 4 + ["ok"]
    assert values(scan_archives(files_df, MUNICIPALITIES), "nome") == ["ONE"]
    assert files_under(tmp_path / "2024-01") == contents


def test_storage_error_raises_instead_of_marking_archive_failed(spark, tmp_path):
    rows = [("2024-01", "Gone.zip", f"file:{tmp_path}/Gone.zip")]
    with pytest.raises(PythonException, match="StorageError"):
        audit_landed_archives(
            spark.createDataFrame(rows, ["folder", "file_name", "path"])
        ).collect()
