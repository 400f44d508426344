"""Tests for model accuracy on held-out data and for data leakage."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from leadmill.markets.sql import ACTIVITY_SEARCH_INDEX
from leadmill.models import queries
from leadmill.models.closure import backtest
from leadmill.models.lookalikes import rank_lookalikes
from leadmill.models.naming import predict_divisions
from leadmill.models.suggestions import suggest_with_holdout
from leadmill.models.territories import cluster_municipalities
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.sql import CNPJ, newest
from leadmill.sources.tables import read_table, read_tables
from tests.support import establishment, collect_as_dict, run_sql, table, values


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def compute_roc_auc(scores, labels):
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(scores) - n_positive)
    )


def test_closure_risk_ranks_lost_leads_higher(spark, large_dir):
    scores_pdf = queries.closure_risk_scores(spark, large_dir).toPandas()
    assert compute_roc_auc(scores_pdf.risk, scores_pdf.lost) >= 0.7
    assert scores_pdf.risk.mean() == pytest.approx(scores_pdf.lost.mean(), rel=0.25)


def test_closure_risk_scores_leads_active_at_cutoff_without_future_leakage(
    spark, odd_dir
):
    def get_active_cnpjs(month):
        condition = f"situacao_cadastral = '02' AND data_referencia = '{month}'"
        rows = run_sql(
            odd_dir, f"SELECT {CNPJ} FROM estabelecimentos WHERE {condition}"
        )
        return {cnpj for (cnpj,) in rows if cnpj}

    establishments_df, companies_df = read_tables(
        spark, odd_dir, "estabelecimentos", "empresas"
    )
    scores_df = backtest(establishments_df, companies_df)
    still_active_cnpjs = get_active_cnpjs("2026-05")
    expected_labels = {
        cnpj: cnpj not in still_active_cnpjs for cnpj in get_active_cnpjs("2026-02")
    }
    assert collect_as_dict(scores_df, "cnpj", "lost") == expected_labels

    up_to_cutoff = col(MONTH_COLUMN) <= "2026-02"
    future_records = [establishment("1/2/3", month) for month in ("2027-01", "2027-02")]
    altered_future_df = establishments_df.where(up_to_cutoff).union(
        table(spark, "estabelecimentos", future_records)
    )
    risks = collect_as_dict(scores_df, "cnpj", "risk")
    assert (
        collect_as_dict(
            backtest(altered_future_df, companies_df.where(up_to_cutoff)),
            "cnpj",
            "risk",
        )
        == risks
    )
    assert all(0 <= risk <= 1 for risk in risks.values())


@pytest.mark.parametrize(("months", "scored"), [(2, 0), (3, 1)])
def test_closure_risk_handles_minimal_history(spark, months, scored):
    records = [establishment("1/2/3", f"2024-0{i + 1}") for i in range(months)]
    scores_df = backtest(
        table(spark, "estabelecimentos", records), table(spark, "empresas", [])
    )
    assert (
        scores_df.count() == scores_df.where("risk BETWEEN 0 AND 1").count() == scored
    )


def test_name_classifier_predicts_division_of_unseen_companies(spark, large_dir):
    predictions_pdf = queries.activity_from_name(spark, large_dir).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="declared_division")
    assert (
        labelled_pdf.predicted_division == labelled_pdf.declared_division
    ).mean() >= 0.65
    assert predictions_pdf.confidence.between(0, 1).all()
    assert set(predictions_pdf.predicted_division) <= set(
        labelled_pdf.declared_division
    )


def test_name_classifier_predicts_division_for_every_named_lead(spark, odd_dir):
    named_leads_sql = (
        f"SELECT cnpj FROM {newest('lead_history')} WHERE nome_fantasia IS NOT NULL"
    )
    predictions_df = queries.activity_from_name(spark, odd_dir).dropna(
        subset="predicted_division"
    )
    assert values(predictions_df, "cnpj") == sorted(
        cnpj for (cnpj,) in run_sql(odd_dir, named_leads_sql)
    )


def test_name_classifier_does_not_leak_labels_within_a_company(spark):
    branches = [
        {"cnpj": f"11111111{i:06d}", "nome_fantasia": "PADARIA", "cnae": "4721102"}
        for i in range(30)
    ]
    predictions = (
        predict_divisions(table(spark, "lead_history", branches)).drop("cnpj").collect()
    )
    assert [tuple(row) for row in predictions] == [("47", None, None)] * 30


def test_suggestions_recover_held_out_activities(spark, large_dir):
    holdout_pdf = (
        queries.suggest_secondary_activities(spark, large_dir).dropna().toPandas()
    )
    assert (
        holdout_pdf.suggested_cnae == holdout_pdf.hidden_cnae
    ).sum() / holdout_pdf.cnpj.nunique() >= 0.45


def test_suggestions_return_up_to_five_distinct_new_activities(spark, data_dir):
    codes_by_cnpj = defaultdict(set)
    holdout_candidates = defaultdict(list)
    for cnae, cnpj, is_principal, *_ in run_sql(data_dir, ACTIVITY_SEARCH_INDEX):
        codes_by_cnpj[cnpj].add(cnae)
        if not is_principal:
            holdout_candidates[cnpj].append(
                (hashlib.sha256((cnpj + cnae).encode()).digest(), cnae)
            )
    held_out = {
        cnpj: min(candidates)[1]
        for cnpj, candidates in holdout_candidates.items()
        if len(candidates) >= 2
    }
    train_codes = {
        cnpj: codes - {held_out.get(cnpj)} for cnpj, codes in codes_by_cnpj.items()
    }
    all_train_codes = set().union(*train_codes.values())

    suggestions = queries.suggest_secondary_activities(spark, data_dir).collect()
    ranks_by_cnpj = defaultdict(dict)
    for cnpj, rank, cnae, held_out_cnae in suggestions:
        assert (
            held_out_cnae == held_out.get(cnpj)
            and cnae in all_train_codes - train_codes[cnpj]
        )
        ranks_by_cnpj[cnpj][cnae] = rank
    for cnpj, existing_codes in train_codes.items():
        assert (
            sorted(ranks_by_cnpj[cnpj].values())
            == [1, 2, 3, 4, 5][: len(all_train_codes - existing_codes)]
        )


def test_held_out_activity_is_excluded_from_training(spark):
    records = [
        establishment("1/1/1", cnae_fiscal_secundaria="1111111,2222222"),
        establishment("2/2/2", cnae_fiscal_principal="3333333"),
    ]
    suggestions_df = suggest_with_holdout(table(spark, "estabelecimentos", records))
    held_out_cnae = collect_as_dict(suggestions_df, "cnpj", "hidden_cnae")["111"]
    assert {
        collect_as_dict(suggestions_df, "cnpj", "suggested_cnae")["222"],
        held_out_cnae,
    } == {"1111111", "2222222"}


def test_clustering_converges_with_no_empty_clusters(spark, large_dir):
    division_counts = defaultdict(lambda: np.zeros(100))
    leads_sql = f"""SELECT uf, municipio_nome, cnae FROM {newest("lead_history")}
                WHERE uf || municipio_nome IS NOT NULL AND cnae ~ '[0-9]{{7}}'"""
    for uf, name, cnae in run_sql(large_dir, leads_sql):
        division_counts[uf, name][int(cnae[:2])] += 1

    assignments = queries.municipality_clusters(spark, large_dir).collect()
    expected_sizes = {
        (*municipality, counts.sum())
        for municipality, counts in division_counts.items()
        if counts.sum() >= 5
    }
    assert {row[:3] for row in assignments} == expected_sizes
    features = np.array(
        [division_counts[row[:2]] / row.lead_count for row in assignments]
    )
    cluster_ids = np.array([row.cluster_id for row in assignments])
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    min_distances = np.linalg.norm(features[:, None] - centroids, axis=2).min(axis=1)
    assert [row.centre_distance for row in assignments] == pytest.approx(
        min_distances, abs=1e-6
    )


@pytest.mark.parametrize("mixes", [0, 1, 6, 7])
def test_cluster_count_equals_distinct_profiles_capped_at_six(spark, mixes):
    leads = [
        {
            "uf": "SP",
            "municipio_nome": f"{division}-{copy_index}",
            "cnae": f"{division:02d}11111",
        }
        for division in range(mixes)
        for copy_index in range(200 if division == 0 else 1)
    ]
    clusters_df = cluster_municipalities(table(spark, "lead_history", leads * 5))
    assert set(values(clusters_df, "cluster_id")) == set(range(min(mixes, 6)))


def test_clustering_raises_when_not_converged(spark, large_dir, monkeypatch):
    monkeypatch.setattr("leadmill.models.territories._MOST_ITERATIONS", 2)
    monkeypatch.setattr("leadmill.models.territories._MOST_STARTS", 1)
    with pytest.raises(RuntimeError, match="converged"):
        queries.municipality_clusters(spark, large_dir)


def test_lookalikes_share_distinguishing_features_of_looked_up_leads(spark):
    leads = [
        {
            "cnpj": f"{n:014d}",
            "uf": "SP" if n % 2 else None,
            "cnae": "47" if n < 100 else "01",
        }
        for n in range(400)
    ]
    history_rows = [{**lead, MONTH_COLUMN: "2024-01"} for lead in leads]
    history_rows += [{**lead, MONTH_COLUMN: "2024-02"} for lead in leads[10:]]
    requested_cnpjs = [f"00.000.000/0000-{n:02d}" for n in range(40)] + [
        leads[399]["cnpj"],
        None,
        "x",
    ] * 500
    requests_df = table(
        spark,
        "lead_requests",
        [{"route": "cnpj", "cnpj": cnpj} for cnpj in requested_cnpjs],
    )

    ranked = rank_lookalikes(table(spark, "lead_history", history_rows), requests_df)
    ranked = ranked.orderBy("lookalike_rank").collect()
    assert [row.lookalike_rank for row in ranked] == list(range(1, len(leads[10:]) + 1))
    assert {int(row.cnpj) for row in ranked[:90]} == set(range(10, 100))
    assert {int(row.cnpj) for row in ranked if row.was_looked_up} == {
        *range(10, 40),
        399,
    }
    assert {row.top_trait for row in ranked[:90]} <= {"cnae", "division"}


def test_lookalikes_rank_held_out_lookups_above_other_leads(spark, large_dir):
    # The logged lookups carry no preference signal, so simulate users who prefer retail leads.
    rng = random.Random(1)
    leads = run_sql(
        large_dir, f"SELECT cnpj, cnae[:2] FROM {newest('lead_history')} ORDER BY 1"
    )
    requested_cnpjs = [
        cnpj
        for cnpj, division in leads
        if rng.random() < (0.3 if division == "47" else 0.03)
    ]
    train_cnpjs = requested_cnpjs[::2]
    held_out_cnpjs = requested_cnpjs[1::2]

    requests_df = table(
        spark,
        "lead_requests",
        [{"route": "cnpj", "cnpj": cnpj} for cnpj in train_cnpjs],
    )
    ranked_pdf = rank_lookalikes(
        read_table(spark, large_dir, "lead_history"), requests_df
    ).toPandas()
    assert len(ranked_pdf) == len(leads)
    ranked_pdf = ranked_pdf[~ranked_pdf.was_looked_up]
    assert (
        compute_roc_auc(ranked_pdf.resemblance, ranked_pdf.cnpj.isin(held_out_cnpjs))
        >= 0.7
    )
