import itertools

import pytest

from leadmill.operators.consolidate import consolidate_leads
from leadmill.operators.dimensions import get_earliest_labels
from leadmill.plans.backfill import backfill, import_history
from leadmill.plans.load import load_month, load_release
from leadmill.plans.sql import BUILD_CURRENT_LEADS
from leadmill.plans.strict import KeyViolation, load_release_strict
from leadmill.schemas import (
    ACTIVITIES,
    COMPANIES,
    DATASETS,
    ESTABLISHMENTS,
    MONTH_COLUMN,
    MUNICIPALITIES,
)
from leadmill.sources.releases import IncompleteRelease, Registry, read_release
from leadmill.storage.warehouse import Warehouse
from tests import golden
from tests.support import (
    assert_matches_sql,
    to_multiset,
    files_under,
    collect_as_dict,
    get_physical_plan,
    stop_before_commit,
    table,
    values,
)

COLLIDING_KEY_RECORDS = ["1;23;4;;02", "12;3;4;;02"]


@pytest.fixture
def files(tmp_path):
    """Return a factory that writes the golden release to a new directory with dataset overrides."""
    input_dirs = (tmp_path / f"input{i}" for i in itertools.count())
    return lambda month, overrides: golden.write_files(
        next(input_dirs), month, golden.RECORDS | overrides
    )


@pytest.fixture
def load(spark, warehouse, files):
    def load(month, overrides=None):
        return load_month(
            spark, files(month, overrides or {}), warehouse.folder.uri, month
        )

    return load


@pytest.fixture
def load_strict(spark, warehouse, files):
    def load_strict(month, overrides=None):
        load_release_strict(
            warehouse, read_release(spark, files(month, overrides or {}), month)
        )

    return load_strict


def test_load_populates_all_tables_and_is_idempotent(warehouse, load):
    for _ in range(2):
        assert load("2024-01").withheld == 0
        assert [tbl.read().count() for tbl in warehouse.tables.values()] == [
            7,
            4,
            2,
            2,
            4,
            4,
        ]
        assert to_multiset(warehouse.current.read()) == to_multiset(golden.LEADS)
        assert to_multiset(warehouse.history.read()) == to_multiset(
            golden.expected_snapshots("2024-01")
        )


def test_repeated_loads_retain_at_most_two_versions_of_overwritten_tables(
    spark, warehouse, tmp_path
):
    input_dir = golden.write_files(tmp_path / "files", "2024-01")
    for _ in range(5):
        load_month(spark, input_dir, warehouse.folder.uri, "2024-01")
    overwritten_tables = (
        warehouse.establishments,
        warehouse.companies,
        warehouse.current,
    )
    assert [len(tbl.folder.glob("commit=*")) for tbl in overwritten_tables] == [2, 2, 2]
    warehouse.free_own()
    assert warehouse.superseded() == [] and to_multiset(
        warehouse.current.read()
    ) == to_multiset(golden.LEADS)


def test_withheld_leads_are_committed_before_current_leads(spark, warehouse, tmp_path):
    release = read_release(
        spark, golden.write_files(tmp_path / "files", "2024-01"), "2024-01"
    )
    with stop_before_commit(warehouse.withheld):
        load_release(warehouse, release)
    assert not warehouse.current.exists()


def test_glob_characters_in_paths_are_treated_as_literals(spark, tmp_path):
    input_dir = golden.write_files(tmp_path / "in [a] {b}*", "2024-01")
    warehouse = Warehouse(spark, str(tmp_path / "out [a] {b}*"))
    load_month(spark, input_dir, warehouse.folder.uri, "2024-01")
    assert to_multiset(warehouse.history.read()) == to_multiset(
        golden.expected_snapshots("2024-01")
    )


def test_load_overwrites_current_leads_and_preserves_existing_labels(warehouse, load):
    load("2024-02")
    municipality_records = ["7107;RENAMED", "1;A", "1;B", ";C"]
    load(
        "2024-01",
        {
            ESTABLISHMENTS: golden.RECORDS[ESTABLISHMENTS][:1],
            MUNICIPALITIES: municipality_records,
        },
    )
    assert to_multiset(warehouse.current.read()) == to_multiset(golden.LEADS[:1])
    assert to_multiset(warehouse.history.read("2024-02")) == to_multiset(
        golden.expected_snapshots("2024-02")
    )
    assert collect_as_dict(warehouse.municipalities.read(), "codigo", "nome") == {
        "7107": "SAO PAULO",
        "6001": "RIO DE JANEIRO",
        "1": "B",
    }


def test_null_and_duplicate_keys_are_withheld_and_reported(warehouse, load):
    records = [*COLLIDING_KEY_RECORDS, "5;6;;;02", "7;8;9;;02", "78;;9;;08"]
    assert load("2024-01", {ESTABLISHMENTS: records}).withheld == 3
    assert values(warehouse.history.read(), "cnpj") == ["789"]
    assert collect_as_dict(warehouse.withheld.read(), "cnpj_basico", "reason") == {
        "1": "shared_key",
        "12": "shared_key",
        "5": "null_key",
    }


def test_release_with_missing_dataset_fails_before_writing(spark, warehouse, tmp_path):
    records = {
        dataset: rows
        for dataset, rows in golden.RECORDS.items()
        if dataset != COMPANIES
    }
    input_dir = golden.write_files(tmp_path / "input", "2024-01", records)
    with pytest.raises(IncompleteRelease, match="EMPRECSV"):
        load_month(spark, input_dir, warehouse.folder.uri, "2024-01")
    assert not warehouse.folder.exists()


@pytest.mark.parametrize(
    ("changes", "refused_by"),
    [
        (
            {ACTIVITIES: ["1;A", "1;A"], ESTABLISHMENTS: COLLIDING_KEY_RECORDS},
            "dim_cnae",
        ),
        ({MUNICIPALITIES: [";NO CODE"]}, "dim_municipio"),
        ({ESTABLISHMENTS: COLLIDING_KEY_RECORDS}, "leads"),
    ],
)
def test_strict_load_rejects_key_violations_before_writing(
    warehouse, load_strict, changes, refused_by
):
    with pytest.raises(KeyViolation) as exc_info:
        load_strict("2024-01", changes)
    assert exc_info.value.table == refused_by
    assert not warehouse.folder.exists()


def test_strict_load_ignores_invalid_codes_it_would_not_insert(warehouse, load_strict):
    load_strict("2024-01")
    load_strict("2024-02", {MUNICIPALITIES: ["7107;A", "7107;B", ";C"]})
    assert to_multiset(warehouse.history.read()) == to_multiset(
        golden.expected_snapshots("2024-01", "2024-02")
    )


@pytest.mark.parametrize("failing", ["activities", "current", "history"])
def test_interrupted_backfill_resumes_on_rerun(spark, warehouse, failing):
    def build_registry(*months):
        table_names = ["estabelecimentos", "empresas", "cnaes", "municipios"]
        dfs = (
            table(
                spark,
                name,
                [
                    {**row, MONTH_COLUMN: m}
                    for row in golden.parse_records(dataset)
                    for m in months
                ],
            )
            for name, dataset in zip(table_names, DATASETS)
        )
        establishments_df, companies_df, activities_df, municipalities_df = dfs
        new_codes_df = table(
            spark, "cnaes", [(month, "NEW", month) for month in months]
        )
        return Registry(
            establishments_df,
            companies_df,
            activities_df.union(new_codes_df),
            municipalities_df,
        )

    backfill(warehouse, build_registry("2024-01"))
    committed_files = files_under(warehouse.history.folder.uri)
    full_registry = build_registry("2024-01", "2024-02")
    with stop_before_commit(getattr(warehouse, failing)):
        backfill(warehouse, full_registry)

    reopened_warehouse = Warehouse(spark, warehouse.folder.uri)
    assert [report.month for report in backfill(reopened_warehouse, full_registry)] == [
        "2024-02"
    ]
    assert to_multiset(reopened_warehouse.history.read()) == to_multiset(
        golden.expected_snapshots("2024-01", "2024-02")
    )
    assert (
        committed_files.items()
        <= files_under(reopened_warehouse.history.folder.uri).items()
    )


def test_load_completes_partial_snapshot_and_preserves_existing_rows(
    spark, warehouse, load
):
    existing_row = ("00000001000191", *[None] * 10, "2024-01")
    for _ in range(2):
        import_history(warehouse, table(spark, "lead_history", [existing_row]))
    load("2024-01")
    assert to_multiset(warehouse.history.read()) == to_multiset(
        [existing_row, *golden.expected_snapshots("2024-01")[1:]]
    )


def build_latest_leads(spark, data_dir):
    registry = Registry.from_folder(spark, data_dir)
    latest_release = registry.release(registry.months()[-1])
    return consolidate_leads(
        latest_release.establishments,
        latest_release.companies,
        get_earliest_labels(latest_release.activities, "descricao"),
        get_earliest_labels(latest_release.municipalities, "nome"),
    )


def test_consolidation_matches_sql_without_broadcast_joins(
    spark, data_dir, no_broadcast
):
    assert_matches_sql(
        build_latest_leads(spark, data_dir), data_dir, BUILD_CURRENT_LEADS
    )


def test_consolidation_pushes_down_filters_and_prunes_columns(spark, odd_dir):
    plan = get_physical_plan(build_latest_leads(spark, odd_dir))
    assert (
        "EqualTo(situacao_cadastral,02)" in plan
        and "EqualTo(data_referencia,2026-05)" in plan
    )
    assert "logradouro" not in plan and "capital_social" not in plan
