import io
from datetime import UTC, datetime

import pytest

from leadmill.intake.fetch import fetch_archives
from leadmill.intake.landing import plan_downloads
from leadmill.sources import file_tasks
from leadmill.sources.files import scan_landing_area
from leadmill.sources.share import WebDavShare, parse_listings
from tests import publisher
from tests.support import (
    to_multiset,
    files_under,
    create_df,
    collect_as_dict,
    table,
    make_zip,
)

ARCHIVE = make_zip(("a.CNAECSV", "1;ONE"))

LISTING = """<?xml version="1.0" encoding="utf-8"?>
<D:multistatus xmlns:D="DAV:" xmlns:p="DAV:">
  <D:response>
    <D:href>/dav/2024-01/</D:href>
    <D:propstat>
      <D:prop><D:getcontentlength/></D:prop><D:status>HTTP/1.1 404 Not Found</D:status>
    </D:propstat>
    <D:propstat>
      <D:prop>
        <p:getlastmodified>Wed, 31 Jan 2024 23:59:58 GMT</p:getlastmodified>
        <D:resourcetype><D:collection/></D:resourcetype>
      </D:prop>
    </D:propstat>
  </D:response>
  <D:response>
    <D:href>/dav/2024-01/Munic%C3%ADpios%20+1.zip</D:href>
    <D:propstat><D:prop><D:getcontentlength>5000000000</D:getcontentlength></D:prop></D:propstat>
  </D:response>
  <D:response><D:href>/dav/2024-01/100%&amp;more</D:href></D:response>
</D:multistatus>"""


def test_parse_listings_returns_decoded_paths_timestamps_and_sizes(spark):
    assert to_multiset(
        parse_listings(create_df(spark, "text string", [(LISTING,)]))
    ) == to_multiset(
        [
            ("/dav/2024-01/", datetime(2024, 1, 31, 23, 59, 58, tzinfo=UTC), None),
            ("/dav/2024-01/Municípios +1.zip", None, 5_000_000_000),
            ("/dav/2024-01/100%&more", None, None),
        ]
    )


def test_parse_listings_raises_on_truncated_xml(spark):
    truncated_xml = LISTING.rpartition("<D:response>")[0]
    with pytest.raises(Exception, match="MALFORMED"):
        parse_listings(create_df(spark, "text string", [(truncated_xml,)])).collect()


def test_listing_traverses_only_month_folders_and_requires_token(
    spark, tmp_path, monkeypatch
):
    for folder in ("2024-01", "temp"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "Cnaes 1.zip").write_bytes(ARCHIVE)
    monkeypatch.setattr(file_tasks, "urlopen", publisher.make_fake_urlopen(tmp_path))

    listing_df = WebDavShare(publisher.URL, publisher.TOKEN).listing(spark)
    assert collect_as_dict(listing_df.distinct(), "href", "size_bytes") == {
        **dict.fromkeys(["/dav/", "/dav/2024-01/", "/dav/temp/"]),
        "/dav/2024-01/Cnaes 1.zip": len(ARCHIVE),
    }
    with pytest.raises(Exception, match="401"):
        WebDavShare(publisher.URL, retry_waits=[0]).listing(spark)


def test_fetch_writes_only_complete_archives_and_retries_failures_on_rerun(
    spark, tmp_path
):
    source_dir = tmp_path / "source" / "2024-01"
    landing_dir = tmp_path / "landing"
    source_dir.mkdir(parents=True)
    (source_dir / "Cnaes +1 %41.zip").write_bytes(ARCHIVE)
    # Simulate an error page served in place of the archive.
    (source_dir / "Empresas0.zip").write_bytes(b"<html>Busy</html>")
    names = ["Cnaes +1 %41.zip", "Empresas0.zip", "Municipios.zip"]
    listing_df = table(
        spark, "remote_listing", [{"href": f"/x/2024-01/{name}"} for name in names]
    )
    months_df = create_df(spark, "data_referencia string", [("2024-01",)])
    share = WebDavShare(source_dir.parent.as_uri(), retry_waits=[0])

    def run_fetch():
        plan_df = plan_downloads(
            listing_df, scan_landing_area(spark, str(landing_dir)), months_df
        )
        outcomes_df = fetch_archives(plan_df, listing_df, share, str(landing_dir))
        return [
            collect_as_dict(outcomes_df, "file_name", "outcome")[name] for name in names
        ]

    assert run_fetch() == ["fetched", "failed", "failed"]
    assert files_under(landing_dir) == {f"2024-01/{names[0]}": ARCHIVE}
    (source_dir / "Empresas0.zip").write_bytes(ARCHIVE)
    assert run_fetch() == ["skipped", "fetched", "failed"]


@pytest.mark.parametrize("refetch_stale", [False, True])
def test_truncated_and_republished_archives_are_refetched_only_when_enabled(
    spark, refetch_stale
):
    earlier, later = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
    remote_files = {
        "Cnaes.zip": (earlier, 5),
        "Empresas.zip": (earlier, 9),
        "Cnaes2.zip": (later, 5),
    }
    entries = [
        (f"2024-01/{name}", *metadata) for name, metadata in remote_files.items()
    ]
    plan_df = plan_downloads(
        table(spark, "remote_listing", entries),
        table(
            spark,
            "landed_files",
            [(name, "2024-01", 5, earlier) for name in remote_files],
        ),
        create_df(spark, "data_referencia string", [("2024-01",)]),
        refetch_stale,
    )
    stale_decision = "fetch" if refetch_stale else "skip"
    assert collect_as_dict(plan_df, "file_name", "decision") == dict(
        zip(remote_files, ["skip", stale_decision, stale_decision])
    )


def test_fetch_retries_on_size_mismatch(spark, tmp_path, monkeypatch):
    bodies = [ARCHIVE[:20], make_zip(), ARCHIVE]
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(bodies.pop(0))

    monkeypatch.setattr(file_tasks, "urlopen", fake_urlopen)
    row = (
        "2024-01",
        "Cnaes.zip",
        "https://registry.example/2024-01/Cnaes.zip",
        len(ARCHIVE),
    )
    schema = "folder string, file_name string, url string, remote_bytes long"
    downloads = create_df(spark, schema, [row]).toArrow()
    headers = {"Accept": "application/zip"}
    (result,) = file_tasks.fetch(
        downloads.to_batches(), f"file:{tmp_path}", headers, [0, 0]
    )

    assert result["landed_bytes"].to_pylist() == [len(ARCHIVE)]
    assert [request.get_header("Accept") for request in requests] == [
        "application/zip"
    ] * 3
    assert files_under(tmp_path) == {"2024-01/Cnaes.zip": ARCHIVE}
