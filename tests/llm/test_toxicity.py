"""Test toxicity scoring. The insults in these tests are made-up words."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.block_max import BlockMaxIndex, SparseVector
from leadmill.llm.queries import toxicity_scores
from leadmill.llm.toxicity import ToxicityScorer, ToxicitySettings
from tests.llm.corpus import generate_text, documents, read, with_clashing_columns
from tests.support import create_df

INSULTS = ["grolph", "snargle", "vexwit"]


def labels(spark, rows):
    return with_clashing_columns(create_df(spark, "doc_id long, toxic int", rows))


def judged(spark, scorer, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", scorer.judge("text")
    )
    return [result for _, result in sorted(scored_df.collect())]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 999), st.integers(1, 200), st.integers(1, 9), st.integers(1, 20))
def test_block_max_search_matches_brute_force(seed, num_vectors, block_size, k):
    rng = np.random.default_rng(seed)
    dense = rng.integers(0, 3, (num_vectors + 1, 12)) * (
        rng.random((num_vectors + 1, 12)) < 0.3
    )
    dense[dense.sum(axis=1) == 0, 0] = 1
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    query, *vectors = (SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense)

    indices, cosines = BlockMaxIndex(vectors, 12, block_size).nearest(query, k)
    exact_cosines = (dense[1:] @ dense[0]).round(12)
    expected = [
        i for i in np.argsort(-exact_cosines, kind="stable")[:k] if exact_cosines[i] > 0
    ]
    assert indices.tolist() == expected and cosines == pytest.approx(
        exact_cosines[expected]
    )


@pytest.fixture(scope="module")
def corpus():
    def make_text(n):
        return generate_text(
            n, 30 + n % 50
        ) + f" {INSULTS[n % 3]} {INSULTS[n // 5 % 3]}" * (n % 5 == 0)

    return [(n, make_text(n)) for n in range(200)]


def test_detects_insults_at_any_position_with_toxic_examples_as_evidence(spark, corpus):
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (300, 1),
        (301, 0),
        (999, 1),
    ]
    edge_case_docs = [(300, None), (301, ""), (None, "grolph"), *corpus[:9]]
    scorer = ToxicityScorer.fit(
        documents(spark, corpus + edge_case_docs),
        labels(spark, label_rows * 2 + edge_case_labels),
    )
    toxic = [
        corpus[10][1],
        "You GROLPHISH snargle, " + generate_text(-1, 40),
        generate_text(-2, 100_000) + " vexwit grolph snargle" * 3,
    ]
    clean = [generate_text(-3, 60), generate_text(-4, 100_000), "unheard of"]
    results = judged(spark, scorer, [*toxic, *clean, None, "", "1 2 !"])

    assert [result.score >= 0.7 for result in results[:6]] == [True] * 3 + [False] * 3
    assert all(
        example.doc_id % 5 == 0 for result in results[:3] for example in result.evidence
    )
    assert tuple(results[0].evidence[0]) == (10, 1.0, 1.0)
    assert tuple(results[3].evidence[0]) == (1, 1.0, 0.0)
    assert [tuple(result) for result in results[6:]] == [(0.0, [])] * 3


def test_model_respects_example_limit(spark, corpus):
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    config = ToxicitySettings(
        12, least_evidence=0, least_lift=0, neighbours=50, shown=50
    )
    (result,) = judged(
        spark,
        ToxicityScorer.fit(documents(spark, corpus), labels_df, config),
        ["ba do ki"],
    )
    assert 0 < len(result.evidence) <= 12


@pytest.mark.parametrize("rows", [[], [(1, "ba do")]])
def test_score_is_zero_without_labeled_examples(spark, rows):
    scorer = ToxicityScorer.fit(documents(spark, rows), labels(spark, []))
    assert [tuple(result) for result in judged(spark, scorer, ["grolph"])] == [
        (0.0, [])
    ]
    assert judged(spark, scorer, []) == []


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scores_pdf = toxicity_scores(spark, large_dir).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(read(large_dir, "documents").doc_id)
    assert not scores_pdf.nearest_example.isin(
        scores_pdf.doc_id[scores_pdf.held_out]
    ).any()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(read(large_dir, "labels"))
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.01
    assert ((held_out_pdf.score - held_out_pdf.toxic) ** 2).mean() <= 0.02
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.015
    )
