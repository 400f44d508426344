"""Tests that compare sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, concat, lit, when

from leadmill.markets import estimates, queries, sql
from leadmill.operators.months import with_month
from tests.support import to_multiset, collect_as_dict, run_sql


def assert_close(actual_df, exact_rows, num_exact_columns):
    estimated = {
        row[:num_exact_columns]: row[num_exact_columns:] for row in actual_df.collect()
    }
    assert estimated.keys() == {row[:num_exact_columns] for row in exact_rows}
    for row in exact_rows:
        assert estimated[row[:num_exact_columns]] == pytest.approx(
            row[num_exact_columns:], rel=0.05
        )


def test_approx_companies_and_addresses_per_segment(spark, data_dir):
    exact_rows = run_sql(data_dir, sql.EXACT_COMPANIES_PER_SEGMENT)
    assert_close(queries.approx_companies_per_segment(spark, data_dir), exact_rows, 4)


def test_approx_reach_for_all_month_ranges(spark, data_dir):
    exact_rows = run_sql(data_dir, sql.EXACT_REACH_ACROSS_MONTHS)
    assert_close(queries.approx_reach_across_months(spark, data_dir), exact_rows, 4)


def test_reach_sketches_have_bounded_size_and_are_overwritten_by_month(spark, tmp_path):
    sketches = estimates.ReachSketches(spark, str(tmp_path))
    for month, start_id in [("2024-01", 0), ("2024-02", 900_000), ("2024-02", 100_000)]:
        leads_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "string(id) AS cnpj", "'SP' AS uf"
        )
        sketches.update(with_month(leads_df, month))
    two_month_reach = sketches.all_ranges().filter("from_month < to_month").first()
    assert (two_month_reach.snapshot_rows, two_month_reach.approx_leads) == (
        400_000,
        pytest.approx(300_000, rel=0.03),
    )
    assert all(len(row.sketch) < 17_000 for row in sketches.table.read().collect())


def test_capital_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    capitals = {row[:2]: row[2] for row in run_sql(data_dir, sql.SORTED_CAPITALS)}
    actual = queries.approx_capital_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*key, len(group)) for key, group in capitals.items()
    )
    for row in actual:
        amounts = capitals[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * len(amounts)
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * len(amounts)


def test_capital_quantiles_for_group_much_larger_than_sketch(spark):
    companies_df = spark.range(200_000).selectExpr(
        "string(id) AS cnpj_basico",
        "id || ',00' AS capital_social",
        "'2062' AS natureza_juridica",
        "'01' AS porte_empresa",
    )
    amounts = [
        float(amount)
        for amount in estimates.estimate_capital_quantiles(companies_df).first()[3:]
    ]
    assert amounts == pytest.approx([100_000, 180_000, 198_000], abs=1000)


def test_frequent_domains_are_within_error_bounds(spark, data_dir):
    exact_counts = {
        row[:2]: row[2] for row in run_sql(data_dir, sql.EXACT_EMAIL_DOMAINS)
    }
    totals = Counter()
    for (month, _), lead_count in exact_counts.items():
        totals[month] += lead_count
    shares = {
        key: lead_count / totals[key[0]] for key, lead_count in exact_counts.items()
    }

    result_rows = queries.approx_frequent_email_domains(spark, data_dir).collect()
    approx_counts = {row[:2]: row[2] for row in result_rows}
    assert {key for key in shares if shares[key] >= 0.005} <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert (
            shares[key] >= 0.004
            and abs(estimate - exact_counts[key]) <= 0.001 * totals[key[0]]
        )


def test_frequent_domains_exclude_long_tail(spark):
    row_id = col("id")
    domain = when(row_id % 200 == 0, "often").when(row_id % 260 == 1, "seldom")
    email = concat(lit("a@"), coalesce(domain, row_id.cast("string")))
    history_df = with_month(spark.range(400_000).withColumn("email", email), "2024-01")
    actual = collect_as_dict(
        estimates.estimate_frequent_domains(history_df), "email_domain", "approx_leads"
    )
    assert actual == {"often": pytest.approx(2000, abs=400)}
