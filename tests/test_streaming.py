"""Streaming job tests. Each delivery fails the job after a batch is written but before Spark commits it."""

from datetime import UTC, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadmill.schemas import MUNICIPALITIES
from leadmill.storage.scratch import materialize
from leadmill.streaming.job import BatchLog, read_parquet_stream
from leadmill.streaming.landing import ArchiveIngest, ReleaseWatch
from leadmill.streaming.records import LeadSnapshots, StatusAlerts
from leadmill.streaming.traffic import RequestTraffic
from tests.support import (
    to_multiset,
    establishment,
    get_physical_plan,
    setting,
    table,
    values,
    make_zip_with_bad_checksum,
    make_zip,
)


@pytest.fixture
def deliver(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def deliver_with_restart(job_factory, table_name, rows):
        table(spark, table_name, rows).write.mode("append").parquet(input_dir)
        failing_job = job_factory(spark, job_dir)
        write_batch = failing_job.write_batch

        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped")

        failing_job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="stopped"):
            failing_job.catch_up(read_parquet_stream(spark, input_dir, table_name))
        job = job_factory(spark, job_dir)
        job.catch_up(read_parquet_stream(spark, input_dir, table_name))
        return job

    return deliver_with_restart


def at(hour, minute=0):
    return datetime(2024, 1, 1, hour, minute, tzinfo=UTC)


def test_ingests_archives_once_and_reports_corrupt_ones(deliver):
    def land_archives(**archives):
        rows = [
            (f"{name}.zip", "2024-01", len(data), at(0), data)
            for name, data in archives.items()
        ]
        return deliver(ArchiveIngest, "landed_files", rows)

    first_zip = make_zip(
        ("a.MUNICCSV", "1;ONE\r\n\r\n2;TWO;MORE\r\n"), ("b.CNAECSV", ""), ("c.txt", "x")
    )
    land_archives(
        first=first_zip, damaged=make_zip_with_bad_checksum(("a.MUNICCSV", "9;LOST"))
    )
    job = land_archives(copy=first_zip, second=make_zip(("d.MUNICCSV", "3;TRÊS")))

    expected_counts = [
        ("2024-01", "MUNICCSV", 3, 3, 4),
        ("2024-01", "CNAECSV", 2, 0, 0),
    ]
    assert to_multiset(job.result()) == to_multiset(expected_counts)
    assert values(job.records[MUNICIPALITIES].read(), "nome") == ["ONE", "ONE", "TRÊS"]
    assert values(job.failed.read(), "archive_name") == ["damaged.zip"]


def test_month_completes_when_last_archive_arrives_late(spark, deliver):
    hrefs = ["/2024-01/Cnaes.zip", "/2024-01/Empresas0.zip", "/2024-02/Cnaes.zip"]
    listing_df = table(spark, "remote_listing", [{"href": href} for href in hrefs * 2])
    land_archives = partial(
        deliver, partial(ReleaseWatch, listing=listing_df), "landed_files"
    )

    initial_files = [
        ("Cnaes.zip", "2024-01", 5, at(9)),
        ("Cnaes.zip", "2024-02", 0, at(1)),
    ]
    job = land_archives([*initial_files, ("EMPRESAS0.ZIP", "2024-01", 5, at(2))])
    assert to_multiset(job.result()) == to_multiset([("2024-01", 2, 1, at(9), None)])
    job = land_archives([*initial_files, ("Empresas0.zip", "2024-01", 5, at(3))])
    assert to_multiset(job.result()) == to_multiset([("2024-01", 2, 2, at(3), at(9))])


def test_leads_keep_max_values_and_permanently_exclude_cnpj_collisions(spark, deliver):
    job_factory = partial(
        LeadSnapshots,
        companies=table(spark, "empresas", [("7", "SETE", *[None] * 5, "2024-02")]),
        activities=table(
            spark, "cnaes", [("1", "ONE", "2024-02"), ("1", "RENAMED", "2024-03")]
        ),
        municipalities=table(spark, "municipios", []),
    )

    def process_batch(*records):
        leads_df = deliver(job_factory, "estabelecimentos", records).result()
        return to_multiset(
            leads_df.select(
                "cnpj", "data_referencia", "uf", "razao_social", "cnae_descricao"
            )
        )

    make_record = partial(establishment, "7/8/9", cnae_fiscal_principal="1")
    first_batch = make_record("2024-02", uf="MG"), establishment("1/23/4", "2024-02")
    second_batch = (
        make_record("2024-02", uf="SP"),
        make_record("2024-01"),
        establishment("12/3/4", "2024-02"),
    )
    assert process_batch(*first_batch) == to_multiset(
        [("789", "2024-02", "MG", "SETE", "ONE"), ("1234", "2024-02", None, None, None)]
    )
    expected = to_multiset(
        [("789", "2024-02", "SP", "SETE", "ONE"), ("789", "2024-01", None, None, None)]
    )
    assert process_batch(*second_batch) == expected
    assert process_batch(*first_batch) == expected
    assert process_batch(make_record("2024-02", "08", uf="TO")) == expected


def test_large_lookup_tables_are_reused_across_batches_and_joined_without_shuffle(
    spark, tmp_path
):
    def make_lookup(label_col):
        exprs = "string(id % 3)", "md5(string(id))", "format_string('%04d-01', id)"
        lookup_df = (
            spark.range(9000)
            .selectExpr(*exprs)
            .toDF("codigo", label_col, "data_referencia")
        )
        return materialize(lookup_df, "codes")

    lookup_dfs = make_lookup("descricao"), make_lookup("nome")
    job = LeadSnapshots(spark, str(tmp_path), table(spark, "empresas", []), *lookup_dfs)
    draft_dfs = []
    job.drafts.add = lambda df, batch_id: draft_dfs.append(df)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "32k"):
        for batch_id in range(2):
            job.write_batch(
                table(spark, "estabelecimentos", [establishment("1/2/3")]), batch_id
            )
        plan = get_physical_plan(draft_dfs[1])
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert set(draft_dfs[0].inputFiles()) == set(draft_dfs[1].inputFiles())


def test_materialized_lookups_handle_null_duplicate_and_missing_codes(
    spark, deliver, no_broadcast
):
    codes = [("1", "A", "2024-01"), ("1", "B", "2024-01"), (None, "NO CODE", "2024-01")]
    codes += [
        ("2", None, "2023-12"),
        ("2", "RENAMED", "2024-01"),
        ("3", "LATE", "2024-02"),
    ]
    job_factory = partial(
        LeadSnapshots,
        companies=table(spark, "empresas", []),
        activities=table(spark, "cnaes", [*codes, *codes, ("", "", "2024-01")]),
        municipalities=table(spark, "municipios", []),
    )
    expected_labels = {"1": "B", "2": None, "3": None, "4": None, "": "", None: None}
    records = [
        establishment(f"{i}/0/0", cnae_fiscal_principal=code, municipio=code)
        for i, code in enumerate(expected_labels)
    ]
    leads_df = deliver(job_factory, "estabelecimentos", records * 2).result()
    expected = [(code, label, None) for code, label in expected_labels.items()]
    assert to_multiset(
        leads_df.select("cnae", "cnae_descricao", "municipio_nome")
    ) == to_multiset(expected)


def test_alerts_are_emitted_immediately_and_retracted_on_same_month_conflict(deliver):
    def process_batch(*records):
        rows = [
            establishment(f"{key}/0/0", f"2024-0{month}", status)
            for key, month, status in records
        ]
        return to_multiset(deliver(StatusAlerts, "estabelecimentos", rows).result())

    initial_alerts = process_batch(
        ("A", 1, "02"), ("B", 1, None), ("A", 2, "08"), ("C", 2, "08")
    )
    assert initial_alerts == to_multiset([("A00", "2024-02", "2024-01", "deactivated")])
    assert process_batch(("A", 2, "02"), ("B", 3, "02")) == to_multiset(
        [("B00", "2024-03", "2024-01", "activated")]
    )


def test_late_requests_are_counted_once_in_their_event_time_hour(spark, deliver):
    history_df = table(
        spark, "lead_history", [{"cnpj": "known", "data_referencia": "2024-01"}]
    )
    job_factory = partial(RequestTraffic, history=history_df)

    def process_batch(*requests):
        rows = [
            {
                "requested_at": requested_at,
                "route": route,
                "cnpj": cnpj,
                "data_referencia": "2024-01",
            }
            for requested_at, route, cnpj in requests
        ]
        return to_multiset(deliver(job_factory, "lead_requests", rows).result())

    process_batch(
        (at(1), "cnpj", "known"),
        (at(1, 59), "cnpj", "unknown"),
        (at(23), "uf", "unknown"),
    )
    hourly_counts = process_batch(
        (at(1, 30), "cnpj", "unknown"), (at(1, 30), "cnpj", None)
    )
    assert hourly_counts == to_multiset([(at(1), "cnpj", 4, 2), (at(23), "uf", 1, 0)])


def count_rows_by_file(folder):
    return {path: pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")}


@pytest.mark.parametrize("kind", [LeadSnapshots, StatusAlerts])
def test_single_record_batch_writes_one_row(spark, odd_dir, tmp_path, kind):
    def process_batch(records):
        table(spark, "estabelecimentos", records).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        job = kind.from_folder(spark, f"{tmp_path}/job", odd_dir)
        job.catch_up(
            read_parquet_stream(spark, f"{tmp_path}/inbox", "estabelecimentos")
        )
        return count_rows_by_file(tmp_path / "job")

    states = [("2024-01", "02"), ("2024-02", "08")]
    before = process_batch(
        [establishment(f"{i}/0/0", *state) for i in range(50) for state in states]
    )
    after = process_batch([establishment("7/0/0", "2024-01")])
    assert (
        before.items() <= after.items()
        and sum(after.values()) == sum(before.values()) + 1
    )


def test_batch_log_compacts_periodically_despite_replayed_batches(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df.distinct()
    )
    for batch_id in [*range(8), 7, 8, 15, 62, 63, 63, 64]:
        log.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert values(log.read(), "id") == [*range(9), 15, 62, 63, 64]
    assert set(values(log.table.files(), "slot")) == {"2-1", "0-1"}


def test_request_batch_scans_only_months_needed_for_lookups(spark, odd_dir, tmp_path):
    job = RequestTraffic.from_folder(spark, str(tmp_path), odd_dir)
    plans = []
    job.hours.replace = lambda df, partition: plans.append(get_physical_plan(df))
    for route in ("cnpj", "uf"):
        base_request = {"requested_at": at(1), "route": route, "cnpj": "123"}
        requests = [
            {**base_request, "data_referencia": month}
            for month in ("2025-09", "no month")
        ]
        job.write_batch(job.transform(table(spark, "lead_requests", requests)), 0)
    assert (
        "EqualTo(data_referencia,2025-09)" in plans[0]
        and "lead_history" not in plans[1]
    )
