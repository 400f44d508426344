import json
import shlex
import shutil

import pytest

from leadmill.cli import EXIT_INCOMPLETE, TOKEN_ENV_VAR, main
from leadmill.sources import file_tasks
from leadmill.streaming.traffic import RequestTraffic
from tests import golden, publisher
from tests.support import values


@pytest.fixture
def run(spark, capsys):
    def run_cli(command, exit_code=0):
        assert main(shlex.split(command)) == exit_code
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_end_to_end_from_mirror_to_search_and_export(run, tmp_path):
    mirror = golden.write_archives(tmp_path / "mirror", "2024-01")
    path_args = f"--mirror {mirror} --landing {tmp_path}/landing"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"

    run(f"refresh {path_args} {warehouse_arg}", EXIT_INCOMPLETE)
    (fetch_output,) = run(f"fetch {path_args} --source-url file://{mirror}")
    assert json.loads(fetch_output) == {
        "data_referencia": "2024-01",
        "outcome": "fetched",
        "count": 4,
    }
    run(f"refresh {path_args} {warehouse_arg}")
    run(f"recover {path_args} {warehouse_arg} --source-url file://{mirror}")
    run(f"compact {warehouse_arg}")
    assert len(run(f"unused {warehouse_arg}")) == 1

    def search(filters):
        return [
            json.loads(line)["cnpj"][7:12]
            for line in run(f"search {warehouse_arg} {filters}")
        ]

    assert search("--limit 2 --offset 1") == ["10002", "30001"]
    assert search("--month 2024-01 --cnpj 00000004000125") == ["40001"]
    assert search("--month 2024-01 --uf RJ") == ["10002"]
    assert search("--month 2024-01 --cnae 9999999") == ["40001"]
    market_filters = "--month 2024-01 --uf SP --municipio 'SAO PAULO' --cnae 4721102"
    assert search(market_filters) == ["10001", "30001"]
    with pytest.raises(SystemExit, match="--month"):
        search("--uf SP")
    with pytest.raises(SystemExit, match="at least 1"):
        search("--limit 0")

    partition_dirs = run(
        f"export {warehouse_arg} --month 2024-01 --output {tmp_path}/export"
    )
    assert [path[-8:] for path in partition_dirs] == ["state=RJ", "state=SP"]


def test_load_steps_run_as_separate_commands(run, tmp_path):
    landing = golden.write_archives(tmp_path / "landing", "2024-01")
    release_args = (
        f"--input {tmp_path}/files --month 2024-01 --warehouse {tmp_path}/warehouse"
    )
    run(f"setup --warehouse {tmp_path}/warehouse")
    run(f"load {release_args}", EXIT_INCOMPLETE)
    run(f"extract --landing {landing} --month 2024-01 --output {tmp_path}/files")
    run(f"load {release_args}")
    assert run(f"merge {release_args}") == ['{"merge_action": "keep", "count": 4}']


def test_named_query_writes_parquet(spark, run, odd_dir, tmp_path):
    run(f"query release_reconciliation --data {odd_dir} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4


def test_named_query_accepts_parameters_and_retains_output_files(
    spark, run, odd_dir, tmp_path
):
    def run_query(output_name, args):
        run(f"query {args} --data {odd_dir} --output {tmp_path}/{output_name}")
        return spark.read.parquet(f"{tmp_path}/{output_name}")

    assert run_query("december", "updated_months --as-of 2026-12-20").count() == 5
    assert run_query("january", "updated_months --set as_of=2027-01-20").isEmpty()
    page_df = run_query(
        "page",
        "leads_by_uf --set uf=RJ --set month=2025-09 --set limit=2 --set offset=0",
    )
    assert values(page_df, "uf") == ["RJ", "RJ"]
    run_query("lists", "export_lead_lists")
    assert list(tmp_path.glob("lists-files/2025-12/state=SP/*.csv"))
    with pytest.raises(SystemExit, match="needs a value for cnpj, month"):
        run_query("nothing", "lead_by_cnpj")
    with pytest.raises(SystemExit, match="not colour"):
        run_query("nothing", "list_leads --set colour=red")


def test_refresh_from_remote_share_loads_queryable_tables(run, tmp_path, monkeypatch):
    share = golden.write_archives(tmp_path / "share", "2024-01")
    monkeypatch.setattr(file_tasks, "urlopen", publisher.make_fake_urlopen(share))
    monkeypatch.setenv(TOKEN_ENV_VAR, publisher.TOKEN)
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"

    lines = run(
        f"refresh --source-url {publisher.URL} --landing {tmp_path}/landing {warehouse_arg}"
    )
    assert json.loads(lines[-1]) == {"month": "2024-01", "withheld": 0}
    statement = "SELECT count(*) AS leads FROM leads JOIN dim_cnae ON codigo = cnae"
    assert run(f"sql '{statement}' {warehouse_arg}") == ['{"leads": 3}']


def test_search_rejects_non_warehouse_directory(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run(f"search --warehouse {tmp_path}")


def test_backfill_loads_only_pending_months(run, warehouse, odd_dir):
    for month in ("2026-01", "2026-02", "2026-05"):
        warehouse.mark_loaded(month)
    command = f"backfill --data {odd_dir} --warehouse {warehouse.folder.uri}"
    assert (run(command), run(command)) == (['{"month": "2026-04", "withheld": 0}'], [])


def test_stream_processes_each_file_exactly_once(spark, run, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/lead_requests.parquet", tmp_path / "inbox")
    path_args = f"--inbox {tmp_path}/inbox --data {odd_dir} --output {tmp_path}/traffic"
    for _ in range(2):
        run(f"stream request_traffic {path_args}")
    hourly_df = RequestTraffic.from_folder(
        spark, f"{tmp_path}/traffic", odd_dir
    ).result()
    assert sum(values(hourly_df, "requests")) == 400
