from itertools import product

import pytest
from pyspark.sql.functions import lpad

from leadmill.operators.months import with_month
from leadmill.serving import queries, sql
from leadmill.serving.export import LeadExport
from leadmill.serving.search import LeadSearch, page
from tests import golden
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    table,
    values,
)


@pytest.fixture
def history(spark):
    return table(spark, "lead_history", golden.expected_snapshots("2024-02", "2024-01"))


def create_leads_df(spark, num_rows):
    return with_month(
        spark.range(num_rows).select(lpad("id", 14, "0").alias("cnpj")), "2024-01"
    )


def test_successive_pages_are_ordered_without_gaps_or_overlaps(history):
    pages = [LeadSearch(history).all(3, offset).collect() for offset in (0, 3, 6, 9)]
    assert [len(rows) for rows in pages] == [3, 3, 2, 0]
    assert [tuple(row) for rows in pages for row in rows] == golden.expected_snapshots(
        "2024-01", "2024-02"
    )


def test_search_requires_exact_match(history):
    search = LeadSearch(history)
    sao_paulo_cnpjs = ["00000001000191", "00000003000180"]
    assert values(search.by_cnpj("00000004000125", "2024-01"), "nome_fantasia") == [
        "ORFA"
    ]
    assert values(search.by_state("SP", "2024-01"), "cnpj") == sao_paulo_cnpjs
    market_df = search.by_activity_and_place("4721102", "SAO PAULO", "SP", "2024-01")
    assert values(market_df, "cnpj") == sao_paulo_cnpjs
    assert search.by_cnpj("00000004000125", "2024-03").isEmpty()
    assert search.by_state("sp", "2024-01").isEmpty()
    assert search.by_activity("0111301", "2024-01").isEmpty()


@pytest.mark.parametrize(
    "arguments",
    [("SP", "2024-01", 0), ("SP", "2024-01", 1, -1), ("SP", None), (None, "2024-01")],
)
def test_search_rejects_invalid_pagination_and_missing_values(history, arguments):
    with pytest.raises(ValueError):
        LeadSearch(history).by_state(*arguments)


@pytest.mark.parametrize(("limit", "size"), [(1, 1), (1000, 1000), (5000, 1000)])
def test_page_size_is_capped(spark, limit, size):
    assert page(create_leads_df(spark, 2000), limit).count() == size


def test_deep_pagination_avoids_collecting_preceding_rows(spark):
    leads_df = create_leads_df(spark, 200_000)
    page_df = page(leads_df, 3, 150_000)
    assert "TakeOrdered" not in get_physical_plan(page_df)
    assert [int(row.cnpj) for row in page_df.collect()] == [150_000, 150_001, 150_002]
    assert page(leads_df, 3, 2**63 - 1).isEmpty()


@pytest.mark.parametrize(("offset", "is_bounded"), [(0, True), (37, True), (38, False)])
def test_pagination_prefilters_large_tables(spark, monkeypatch, offset, is_bounded):
    monkeypatch.setattr("leadmill.serving.search._BYTES_PER_TASK", 1)
    leads_df = spark.range(4000, numPartitions=40).selectExpr(
        "lpad(id * 7919 % 2000, 14, '0') AS cnpj",
        "string(id DIV 2000) AS data_referencia",
    )
    page_df = page(leads_df, 3, offset)
    assert ("Filter" in get_physical_plan(page_df)) == is_bounded
    assert page_df.collect() == sorted(leads_df.collect())[offset : offset + 3]


def test_warehouse_search_prunes_partitions_and_avoids_shuffle(warehouse, history):
    warehouse.history.append(history)
    plan = get_physical_plan(
        LeadSearch(warehouse.history.read()).by_state("SP", "2024-01")
    )
    assert "= 2024-01" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "EqualTo(uf,SP)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["answer_lookup_requests", "lookup_as_of", "answer_page_requests"]
)
def test_batch_queries_match_sql_with_salted_joins(spark, odd_dir, no_broadcast, name):
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir), odd_dir, getattr(sql, name.upper())
    )


def test_export_round_trips_special_characters(spark, tmp_path):
    special_chars = ' ";\\\n\r\t#é\x00'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [
        (
            f"{text}{i}",
            text,
            "NULL",
            "X",
            "SP",
            "007",
            text,
            None,
            "\\N",
            "",
            text,
            "2024-01",
        )
        for i, text in enumerate(texts)
    ]
    export = LeadExport(spark, str(tmp_path), "2024-01")
    export.write(table(spark, "lead_history", rows))
    expected = [
        (*row, row_index + 1, row_index // 1000 + 1)
        for row_index, row in enumerate(sorted(rows))
    ]
    assert to_multiset(export.read()) == to_multiset(expected)


def test_export_overwrites_previous_output_and_partitions_by_state(
    spark, history, tmp_path
):
    def export_and_read_back(df):
        LeadExport(spark, str(tmp_path), "2024-01").write(df)
        csv_df = spark.read.csv(
            str(tmp_path), sep=";", header=True, recursiveFileLookup=True
        )
        partition_dirs = {path.parent for path in (tmp_path / "2024-01").rglob("*.csv")}
        return sorted(
            str(directory.relative_to(tmp_path)) for directory in partition_dirs
        ), values(csv_df, "cnpj")

    expected_cnpjs = sorted(lead[0] for lead in golden.LEADS if all(lead[3:6]))
    assert export_and_read_back(history) == (
        ["2024-01/state=RJ", "2024-01/state=SP"],
        expected_cnpjs,
    )
    assert export_and_read_back(history.filter("uf = 'RJ'")) == (
        ["2024-01/state=RJ"],
        ["00000001000272"],
    )


def test_export_creates_one_partition_per_path_unsafe_state(spark, tmp_path):
    states = ["", " ", "..", "a/b", "é", "}*", "X" * 3000]
    common_fields = {"cnae": "1", "municipio_nome": "A", "data_referencia": "2024-01"}
    leads = [{"cnpj": str(i), "uf": uf, **common_fields} for i, uf in enumerate(states)]
    export = LeadExport(spark, str(tmp_path), "2024-01")
    export.write(table(spark, "lead_history", leads))
    assert values(export.read(), "uf") == sorted(states)
    assert len(export.states()) == len(states)
