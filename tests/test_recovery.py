"""Tests for landing area recovery. The corrupt archives and error pages are synthetic."""

from datetime import UTC, datetime

from leadmill.intake.landing import plan_repairs
from leadmill.intake.manifest import build_mirror_listing
from leadmill.intake.queries import archive_repair_plan
from leadmill.plans.recovery import DISCARDED_DIR, recover
from leadmill.plans.refresh import refresh
from leadmill.schemas import ESTABLISHMENTS
from leadmill.sources.files import scan_landing_area
from leadmill.sources.replies import RecordedResponses
from tests import golden
from tests.support import (
    to_multiset,
    files_under,
    create_df,
    collect_as_dict,
    table,
    values,
    make_zip_with_bad_checksum,
    make_zip,
)

VALID_ARCHIVE = make_zip(("a.CNAECSV", "1;ONE"))
CORRUPT_ARCHIVE = make_zip_with_bad_checksum(("a.CNAECSV", "1;ONE"))
EARLIER, LATER = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))


def test_repair_plan_assigns_first_matching_reason(spark):
    cases = {
        "Cnaes.zip": (VALID_ARCHIVE, len(VALID_ARCHIVE), EARLIER, None),
        "Cnaes1.zip": (make_zip(), None, None, None),
        "Empresas0.zip": (None, 5, LATER, "absent"),
        "Empresas1.zip": (b"", 5, LATER, "empty"),
        "Empresas2.zip": (CORRUPT_ARCHIVE, 5, LATER, "damaged"),
        "Empresas3.zip": (VALID_ARCHIVE, 5, LATER, "wrong_size"),
        "Empresas4.zip": (VALID_ARCHIVE, None, LATER, "republished"),
        "Socios.zip": (CORRUPT_ARCHIVE, 5, LATER, None),
    }
    listing_rows = [
        (f"/2024-01/{name}", modified_at, size)
        for name, (_, size, modified_at, _) in cases.items()
    ]
    content_by_name = {name: case[0] for name, case in cases.items()} | {
        "EMPRESAS0.ZIP": VALID_ARCHIVE
    }
    landed_rows = [
        (name, "2024-01", len(content), EARLIER, content)
        for name, content in content_by_name.items()
        if content is not None
    ]
    plan_df = plan_repairs(
        table(
            spark,
            "remote_listing",
            [*listing_rows, *listing_rows, ("/2023-12/Cnaes9.zip", None, None)],
        ),
        table(spark, "landed_files", landed_rows),
        create_df(spark, "data_referencia string", [("2024-01",)]),
    )
    expected = [(name, case[-1], True) for name, case in cases.items() if case[-1]]
    assert to_multiset(
        plan_df.select("file_name", "reason", "in_look_back")
    ) == to_multiset([*expected, ("Cnaes9.zip", "absent", False)])


def test_repair_plan_includes_archive_with_correct_size_but_bad_checksum(
    spark, data_root
):
    plan_df = archive_repair_plan(spark, str(data_root / "sf0.1"))
    (row,) = (
        row
        for row in plan_df.collect()
        if row[:2] == ("2026-10", "Estabelecimentos2.zip")
    )
    assert (row.reason, row.landed_bytes, row.in_look_back) == (
        "damaged",
        row.remote_bytes,
        True,
    )


def test_download_uses_first_valid_response(spark, tmp_path):
    invalid_responses = [
        (None, None, None),
        (503, "application/zip", VALID_ARCHIVE),
        (200, "text/html", VALID_ARCHIVE),
        (200, "application/zip", None),
        (200, "application/zip", CORRUPT_ARCHIVE),
    ]
    valid_responses = [
        (200, "Application/ZIP; q=1", VALID_ARCHIVE),
        (200, "application/zip", make_zip()),
    ]
    responses = [
        ("A.zip", "2024-01", attempt, *response)
        for attempt, response in enumerate(invalid_responses + valid_responses, start=2)
    ]
    responses += [
        ("B.zip", "2024-01", 1, *invalid_responses[1]),
        ("B.zip", "2024-01", 16, *valid_responses[0]),
    ]
    responses += [("Unwanted.zip", "2024-01", 1, *valid_responses[0])]
    requested_df = table(
        spark, "landed_files", [(f"{name}.zip", "2024-01") for name in "ABC"]
    )

    source = RecordedResponses(table(spark, "transfer_replies", responses))
    assert collect_as_dict(
        source.download(requested_df, f"file:{tmp_path}"), "file_name", "failure_detail"
    ) == {
        "A.zip": None,
        "B.zip": "The status is 503",
        "C.zip": "There was no reply",
    }
    assert files_under(tmp_path) == {"2024-01/A.zip": VALID_ARCHIVE}


def test_recovery_adds_missing_leads_and_stops_at_failed_download(
    spark, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    warehouse_uri = warehouse.folder.uri
    now = datetime.now(UTC)
    for month in ("2024-01", "2024-02"):
        golden.write_archives(landing, month)
        (landing / month / "Estabelecimentos9.zip").write_bytes(CORRUPT_ARCHIVE)
    listing_df = build_mirror_listing(scan_landing_area(spark, str(landing)))
    refresh(listing_df, scan_landing_area(spark, str(landing)), warehouse_uri, now)

    late_arriving_csv = golden.format_file_text(
        ESTABLISHMENTS, {ESTABLISHMENTS: ["00000009;0001;00;NOVA;02"]}
    )
    body = make_zip(("S.ESTABELE", late_arriving_csv))
    response = ("Estabelecimentos9.zip", "2024-01", 1, 200, "application/zip", body)
    source = RecordedResponses(table(spark, "transfer_replies", [response]))
    report = recover(listing_df, source, str(landing), warehouse_uri, now)

    assert values(report.discarded, "data_referencia") == ["2024-01", "2024-02"]
    assert list(files_under(landing / DISCARDED_DIR).values()) == [CORRUPT_ARCHIVE] * 2
    assert (
        values(report.failed, "data_referencia")
        == [report.refresh.stopped_at]
        == ["2024-02"]
    )
    assert (
        warehouse.current.partitions()
        == warehouse.establishments.partitions()
        == ["2024-01"]
    )
    history_rows = to_multiset(warehouse.history.read())
    (added_row,) = history_rows - to_multiset(
        golden.expected_snapshots("2024-01", "2024-02")
    )
    assert (added_row[0], added_row[-1], history_rows.total()) == (
        "00000009000100",
        "2024-01",
        9,
    )

    assert (
        recover(listing_df, source, str(landing), warehouse_uri, now).refresh.loaded
        == []
    )
    assert to_multiset(warehouse.history.read()) == history_rows
