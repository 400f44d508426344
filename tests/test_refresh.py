from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest

from leadmill.intake.extract import extract_archives
from leadmill.intake.manifest import build_mirror_listing
from leadmill.plans.load import load_month
from leadmill.plans.queries import full_refresh
from leadmill.plans.refresh import refresh
from leadmill.plans.sql import monthly_leads_sql
from leadmill.schemas import DATASETS, ESTABLISHMENTS, MONTH_COLUMN
from leadmill.sources.files import scan_landing_area
from leadmill.sources.sql import records
from tests import golden
from tests.support import (
    to_multiset,
    connect,
    extracted_files,
    files_under,
    table,
    decode_lines,
    values,
    make_zip,
)

MONTHS = ["2024-01", "2024-02", "2024-03"]


@pytest.fixture
def landing(tmp_path):
    for month in MONTHS:
        golden.write_archives(tmp_path / "landing", month)
    return tmp_path / "landing"


@pytest.fixture
def run(spark, warehouse, landing):
    def run(also_listed=(), days_later=0, **options):
        landed_df = scan_landing_area(spark, str(landing))
        extra_listing_df = table(
            spark, "remote_listing", [{"href": href} for href in also_listed]
        )
        listing_df = build_mirror_listing(landed_df).unionByName(extra_listing_df)
        as_of = datetime.now(UTC) + timedelta(days=days_later)
        return refresh(listing_df, landed_df, warehouse.folder.uri, as_of, **options)

    return run


def test_refresh_matches_reference_extraction_and_sql_load(spark, data_dir):
    lines = [
        {"data_referencia": month, "file_name": name, "line_text": line}
        for (month, name), (_, content) in extracted_files(data_dir).items()
        if month in ("2026-09", "2026-10")
        for line in decode_lines(content)
    ]
    connection = connect(data_dir)
    connection.register("lines", pa.Table.from_pylist(lines))
    expected = connection.execute(
        monthly_leads_sql(*[records("lines", dataset) for dataset in DATASETS])
    )
    actual = to_multiset(full_refresh(spark, data_dir))
    assert actual and actual == to_multiset(expected.fetchall())


def test_refresh_stops_at_incomplete_month_and_resumes_on_rerun(warehouse, run):
    report = run(also_listed=["2024-02/Empresas9.zip"])
    assert (report.stopped_at, report.reason) == (
        "2024-02",
        "4 of 5 listed archives have landed",
    )
    assert to_multiset(warehouse.history.read()) == to_multiset(
        golden.expected_snapshots("2024-01")
    )
    assert run().stopped_at is None
    assert to_multiset(warehouse.history.read()) == to_multiset(
        golden.expected_snapshots(*MONTHS)
    )


def test_refresh_skips_corrupt_archives_but_stops_on_missing_dataset(
    warehouse, landing, run
):
    # Simulate HTML error pages saved as archives.
    (landing / "2024-01" / "Empresas9.zip").write_text("<html>")
    (landing / "2024-02" / "Cnaes.zip").write_text("<html>")

    strict_report = run(allow_damaged=False)
    assert (strict_report.loaded, strict_report.stopped_at) == ([], "2024-01")
    report = run()
    assert (report.stopped_at, report.reason) == ("2024-02", "no file of CNAECSV")
    assert values(report.failed_archives, "file_name") == ["Cnaes.zip", "Empresas9.zip"]
    assert to_multiset(warehouse.history.read()) == to_multiset(
        golden.expected_snapshots("2024-01")
    )


def test_refresh_without_recent_changes_creates_empty_tables(warehouse, run):
    report = run(days_later=16)
    assert (report.loaded, report.stopped_at) == ([], None)
    assert all(
        tbl.exists() and tbl.read().isEmpty() for tbl in warehouse.tables.values()
    )


def test_refresh_reloads_only_from_first_changed_month(spark, warehouse, landing, run):
    def run_and_get_loaded_months():
        return [report.month for report in run().loaded]

    # Simulate an HTML error page saved as an archive.
    (landing / "2024-01" / "Empresas9.zip").write_text("<html>")
    assert run_and_get_loaded_months() == MONTHS
    files_before = files_under(warehouse.folder.uri)
    assert (
        run_and_get_loaded_months() == []
        and files_under(warehouse.folder.uri) == files_before
    )

    late_arriving_csv = golden.format_file_text(
        ESTABLISHMENTS, {ESTABLISHMENTS: ["00000009;0001;00;NOVA;02"]}
    )
    (landing / "2024-02" / "Estabelecimentos9.zip").write_bytes(
        make_zip(("S.ESTABELE", late_arriving_csv))
    )
    assert run_and_get_loaded_months() == MONTHS[1:]
    assert values(
        warehouse.history.read().filter("nome_fantasia = 'NOVA'"), MONTH_COLUMN
    ) == ["2024-02"]
    assert values(warehouse.failed_archives.read(), MONTH_COLUMN) == ["2024-01"]

    manual_load_dir = golden.write_files(landing.parent / "files", "2023-12")
    load_month(spark, manual_load_dir, warehouse.folder.uri, "2023-12")
    assert run_and_get_loaded_months() == warehouse.current.partitions() == MONTHS[-1:]


def test_refresh_keeps_at_most_two_extracted_months_on_disk(run, monkeypatch):
    extract_dirs = []

    def extract_spy(landed_df, target_dir):
        assert not any(map(files_under, extract_dirs[:-1]))
        extract_dirs.append(target_dir)
        return extract_archives(landed_df, target_dir)

    monkeypatch.setattr("leadmill.plans.refresh.extract_archives", extract_spy)
    assert len(run().loaded) == len(extract_dirs) == len(MONTHS)
    assert not any(map(files_under, extract_dirs))
