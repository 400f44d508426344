import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from leadmill.llm.mixing import Mixture, weights_by_source, round_robin_weights
from leadmill.llm.queries import source_mix
from tests.llm.corpus import documents, read
from tests.support import to_multiset, get_physical_plan


def reference_targets(sizes, weights, budget=1):
    """Compute per-source targets by repeatedly capping at three epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / (
            uncapped_weight or 1
        )
        targets = {source: scale * weights[source] for source in sizes} | capped
        if not (
            newly_capped := {
                s: 3 * size for s, size in sizes.items() if targets[s] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def by_language(document, words):
    return document["lang"].cast("double")


@pytest.fixture(scope="module")
def rows():
    sources = ["big"] * 12 + ["B", "b", "é", "\U0001f600", "Ａ", None]
    base_rows = [
        (n, "w " * (n % 13), str(1 + n % 3), sources[n % len(sources)])
        for n in range(700)
    ]
    edge_case_rows = [
        (700, None, "1", "blank"),
        (701, "a\x0bb\xa0c", None, "big"),
        (702, "w", "-1", "big"),
    ]
    return [
        *base_rows,
        *edge_case_rows,
        (None, "w w", "1", "b"),
        (703, "w " * 20_000, "1", "long"),
    ]


def test_allocation_matches_sequential_weighted_sampling(spark, rows):
    docs_df = documents(spark, rows + rows[:50])
    hashes = dict(docs_df.select("doc_id", xxhash64(lit(0), "doc_id")).collect())

    def sampling_key(row):
        quality = float(row[2] or 0)
        uniform = ((hashes[row[0]] % 2**64 >> 12) + 0.5) / 2**52
        return -math.log(uniform) / quality if quality > 0 else math.inf, row[0] or 0

    sorted_rows = sorted(rows + rows[:50], key=sampling_key)
    ranked_docs = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source in sorted_rows
    ]
    sizes = Counter()
    for _, size, source in ranked_docs:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    assert (
        0
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes)
    )
    expected, cumulative_sizes = [], Counter()
    for doc_id, size, source in ranked_docs:
        epochs, remainder = divmod(
            math.floor(targets[source] + 0.5), sizes[source] or 1
        )
        allocated = epochs * size + max(
            0, min(size, remainder - cumulative_sizes[source])
        )
        target = float(targets[source])
        expected.append(
            (doc_id, size, sizes[source], target, allocated, source, epochs)
        )
        cumulative_sizes[source] += size

    mixture = Mixture(round_robin_weights(1, 2, 3), quality=by_language)
    assert to_multiset(mixture.allocate(docs_df.repartition(5))) == to_multiset(
        expected
    )


def test_resample_repeats_rows_according_to_allocation(spark, rows, no_broadcast):
    docs_df = documents(spark, rows)
    mixture = Mixture(round_robin_weights(1, 2, 3))
    resampled_df = mixture.resample(docs_df)
    assert (
        resampled_df.columns == docs_df.columns
        and to_multiset(resampled_df).keys() <= to_multiset(docs_df).keys()
    )
    copy_counts = Counter(row.doc_id for row in resampled_df.collect())
    for row in mixture.allocate(docs_df).where("size > 0").collect():
        assert abs(copy_counts[row.doc_id] - row.taken / row.size) <= 0.5


def test_resample_favours_high_quality_and_excludes_unweighted_sources(spark):
    rows = [
        (n, "w", "14"[n % 2], "kept" if n < 20_000 else "other") for n in range(21_000)
    ]
    mixture = Mixture(
        weights_by_source({"kept": 1.0}), budget=0.05, quality=by_language
    )
    sample_counts = Counter(
        mixture.resample(documents(spark, rows)).select("source", "lang").collect()
    )
    assert (
        sample_counts.total()
        == sample_counts["kept", "4"] + sample_counts["kept", "1"]
        == 1050
    )
    assert 3.3 < sample_counts["kept", "4"] / sample_counts["kept", "1"] < 4.5


def test_oversized_budget_is_capped_at_three_epochs(spark, rows):
    mixture = Mixture(round_robin_weights(1, 2), budget=10)
    allocations = mixture.allocate(documents(spark, rows)).collect()
    assert all(row.taken == 3 * row.size for row in allocations)
    empty_df = documents(spark, [])
    assert (
        mixture.allocate(empty_df).collect()
        == mixture.resample(empty_df).collect()
        == []
    )


def test_source_mix_meets_targets_without_python_udfs(spark, small_dir):
    allocation_df = source_mix(spark, small_dir)
    actual = allocation_df.toPandas()
    assert sorted(actual.doc_id) == sorted(read(small_dir, "documents").doc_id)
    source_totals = actual.groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((source_totals.taken - source_totals.target).abs() <= 0.5).all()
    assert source_totals.target.sum() == pytest.approx(actual["size"].sum())
    assert not any(
        keyword in get_physical_plan(allocation_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_nan_weight_reallocates_budget_to_other_sources(spark):
    docs_df = documents(
        spark, [(1, "a b c d", None, "broken"), (2, "a b c d", None, "sound")]
    )
    allocation_df = Mixture(
        weights_by_source({"broken": float("nan"), "sound": 1.0})
    ).allocate(docs_df)
    assert dict(allocation_df.select("source", "taken").collect()) == {
        "broken": 0,
        "sound": 8,
    }
