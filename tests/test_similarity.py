import itertools
import random

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from leadmill.networks.queries import similar_company_names
from leadmill.networks.sql import ALL_SIMILAR_NAMES
from leadmill.operators import similarity
from tests.support import to_multiset, create_df, run_sql


def brute_force_similar_pairs(names, threshold):
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for name in sorted(names)
    }
    return to_multiset(
        (a, b, jaccard)
        for a, b in itertools.combinations(
            [name for name in trigrams if trigrams[name]], 2
        )
        if (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= threshold
    )


def assert_high_recall(actual, expected):
    assert expected and not actual - expected
    assert actual.total() >= 0.95 * expected.total()


def test_similar_names_have_high_recall_and_no_false_positives(spark, data_dir):
    actual = to_multiset(similar_company_names(spark, data_dir))
    assert_high_recall(actual, to_multiset(run_sql(data_dir, ALL_SIMILAR_NAMES)))


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_recall_stays_high_for_names_with_common_prefix(spark, threshold):
    suffixes = random.Random(1).sample(range(30_000), 500)
    names = [f"CONDOMINIO RESIDENCIAL {suffix:05d}" for suffix in suffixes]
    names_df = create_df(
        spark, "name string", [(name,) for name in [*names, names[0], "AB", None]]
    )
    actual = to_multiset(similarity.find_similar_names(names_df, threshold))
    assert_high_recall(actual, brute_force_similar_pairs(names, threshold))


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8])
def test_single_lsh_bucket_matches_brute_force(
    spark, no_broadcast, monkeypatch, threshold
):
    monkeypatch.setattr(
        similarity, "_band_keys", lambda threshold: array(xxhash64(lit(0)))
    )
    monkeypatch.setattr(similarity, "_NAMES_PER_TILE", 10)
    rng = random.Random(2)
    names = ["".join(rng.choices("ABC", k=i % 14)) for i in range(400)]
    names_df = create_df(spark, "name string", [(name,) for name in names])
    expected = brute_force_similar_pairs(names, threshold)
    assert (
        expected
        and to_multiset(similarity.find_similar_names(names_df, threshold)) == expected
    )


def test_long_names_are_compared_without_truncation(spark):
    text = "".join(random.Random(3).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=5000))
    names = [text[:3000], text[100:3100], text[:1500] + text[3500:]]
    names_df = create_df(spark, "name string", [(name,) for name in names])
    assert_high_recall(
        to_multiset(similarity.find_similar_names(names_df, 0.8)),
        brute_force_similar_pairs(names, 0.8),
    )
