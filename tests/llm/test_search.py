"""Test Hamming and inner-product search against brute-force references."""

import heapq
import math
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import queries, sql
from leadmill.llm.forest import ProjectionForest, largest_inner_products
from leadmill.llm.hamming import MultiIndex, nearest_codes, binarize_by_sign
from tests.llm.corpus import read, run_sql, with_clashing_columns
from tests.support import to_multiset, create_df

CODE_SCHEMA = "vec_id long, code array<long>"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_rows, k, distance_fn):
    for query_id, query in query_rows:
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        nearest = sorted(
            (distance_fn(query, point), vec_id) for vec_id, point in candidates
        )[:k]
        yield from (
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(nearest, 1)
        )


def hamming(code, other):
    return sum(((a ^ b) % 2**64).bit_count() for a, b in zip(code, other))


def top_k_by_inner_product(rows, query_rows, k):
    def negative_dot(query, point):
        return -sum(a * b for a, b in zip(query, point))

    return [
        (*fields, -dist)
        for *fields, dist in brute_force_knn(rows, query_rows, k, negative_dot)
    ]


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 99), st.integers(1, 300), st.integers(1, 2), st.integers(1, 12))
def test_multi_index_finds_all_codes_within_kth_distance(seed, num_codes, num_words, k):
    samples = np.random.default_rng(seed).integers(
        -(2**63), 2**63, (1 + seed % 4, num_codes + 1, num_words)
    )
    query, *codes = np.bitwise_and.reduce(samples)
    codes = np.unique(codes, axis=0)
    indices, distances = MultiIndex(codes, k).search(query)
    exact_distances = [hamming(query.tolist(), code) for code in codes.tolist()]
    kth_distance = sorted(exact_distances)[:k][-1]
    assert dict(zip(indices, distances)) == {
        i: dist for i, dist in enumerate(exact_distances) if dist <= kth_distance
    }


def test_hamming_search_is_exact_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    rows = [(vec_id, [int(rng.integers(-64, 64))]) for vec_id in range(150)]
    rows += [(vec_id, [7]) for vec_id in range(150, 250)] + [
        (300, [1, 2]),
        (301, [1, 3]),
        (305, [1] * 3),
    ]
    invalid_rows = [(None, [1]), (400, None), (405, []), (410, [1, None])]
    codes_df = with_clashing_columns(
        create_df(spark, CODE_SCHEMA, rows + rows[:20] + invalid_rows)
    )
    result_df = nearest_codes(
        codes_df, codes_df.filter("vec_id % 5 = 0"), 6, shard_rows=100, block_rows=40
    )
    query_rows = [row for row in rows if row[0] % 5 == 0]
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(rows, query_rows, 6, hamming)
    )


def test_binarize_by_sign_packs_64_components_per_word(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0], [1.0] * 65, None, [], [1.0, None], [math.nan]]
    codes_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors)).select(
        "vec_id", binarize_by_sign("embedding")
    )
    assert [code for _, code in sorted(codes_df.collect())] == [
        [0b1001],
        [-1, 1],
        *[None] * 4,
    ]


def test_nearest_binary_codes_matches_reference_sql(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet")
    expected = run_sql(sql.NEAREST_BINARY_CODES, embeddings=embeddings)
    assert to_multiset(queries.nearest_binary_codes(spark, large_dir)) == to_multiset(
        expected
    )


def test_small_input_is_ranked_exactly_with_ties_broken_by_lowest_id(spark):
    rows = [(vec_id, [1.0, float(vec_id % 3)]) for vec_id in range(40)] + [
        (50, [-3.0, 0.5]),
        (51, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    invalid_rows = [*enumerate(invalid_vectors, 60), (None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(
        create_df(spark, VECTOR_SCHEMA, rows + rows[:5] + invalid_rows)
    )
    for k in (4, 100):
        result_df = largest_inner_products(
            vectors_df, vectors_df, k, shard_rows=20, block_rows=30
        )
        assert to_multiset(result_df) == to_multiset(
            top_k_by_inner_product(rows, rows, k)
        )


def test_forest_scans_small_fraction_of_clustered_vectors_with_varying_norms():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 24))[rng.integers(200, size=12_000)]
    points = (points + 0.3 * rng.normal(size=points.shape)) * rng.uniform(
        0.7, 1.3, (12_000, 1)
    )
    forest = ProjectionForest(points[100:], 10, recall=0.96, trees=8, leaf_size=32)
    recalls, scan_fractions = [], []
    for query in points[:100]:
        indices, _ = forest.search(query)
        recalls.append(
            np.isin(np.argsort(-(points[100:] @ query))[:10], indices).mean()
        )
        scan_fractions.append(len(forest.candidates(query)) / len(points))
    assert np.mean(recalls) >= 0.9 and np.mean(scan_fractions) <= 0.2


def best_first_search(forest, query):
    """Collect candidate indices one split at a time, using one priority queue for all trees."""
    probe = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
    queue = [(0.0, [root]) for root in forest._roots]
    candidates = []
    while queue and len(candidates) < forest.budget:
        cost, path = heapq.heappop(queue)
        while (node := path[-1]) < forest._splits:
            margin = (
                float(forest._directions[node].dot(probe)) - forest._thresholds[node]
            )
            heapq.heappush(
                queue, (cost + margin * margin, [*path, 2 * node + (margin < 0)])
            )
            path.append(2 * node + (margin >= 0))
        candidates.extend(forest._leaves[node - forest._splits])
    return sorted(set(candidates))


@pytest.mark.parametrize("leaf_size", [1, 7, 20, 500])
@pytest.mark.parametrize("budget", [1, 30, 150, 10_000])
def test_batch_search_matches_per_query_best_first_search(leaf_size, budget):
    # Grid points produce many zero margins and tied path costs.
    grid = np.indices((5, 5, 5)).reshape(3, -1).T - 2.0
    points = grid[grid.any(axis=1)]
    forest = ProjectionForest(points, 5, recall=0, trees=4, leaf_size=leaf_size)
    forest.budget = budget
    for query, (indices, distances) in zip(
        points, forest.search_all(points), strict=True
    ):
        candidates = best_first_search(forest, query)
        assert forest.candidates(query).tolist() == candidates
        expected = sorted(zip(-(points[candidates] @ query), candidates))
        assert sorted(zip(distances, indices))[:5] == expected[:5]


def test_batch_search_calls_vecdot_once_per_tree_level():
    points = np.random.default_rng(0).normal(size=(1024, 8))
    forest = ProjectionForest(points, 5, recall=0.9, trees=8, leaf_size=32)
    with mock.patch.object(np, "vecdot", wraps=np.vecdot) as vecdot_spy:
        assert len(list(forest.search_all(points[:200]))) == 200
    assert vecdot_spy.call_count == math.log2(1024 / 32)


def test_deep_trees_skip_invalid_vectors_and_deduplicate_ids(spark):
    rows = [
        (vec_id, [float(vec_id % 7 + 1), float(vec_id % 5)]) for vec_id in range(45)
    ] + [(50, [1.0])]
    invalid_rows = [
        *enumerate([None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan]], 60),
        (None, [2.0, 2.0]),
    ]
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [*rows, *rows[:5], (3, [9.0, 9.0]), *invalid_rows]
    )
    result_df = largest_inner_products(vectors_df, vectors_df, 50, trees=3, leaf_size=2)
    assert to_multiset(result_df) == to_multiset(top_k_by_inner_product(rows, rows, 50))


def test_nearest_embeddings_has_high_recall_and_exact_scores(spark, large_dir):
    embeddings_pdf = read(large_dir, "embeddings")
    rows = list(
        zip(
            embeddings_pdf.vec_id,
            (vector.tolist() for vector in embeddings_pdf.embedding),
        )
    )
    expected = top_k_by_inner_product(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, large_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    hits = to_multiset((row[0], *row[2:]) for row in actual) & to_multiset(
        (row[0], *row[2:]) for row in expected
    )
    assert hits.total() >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("search", "schema"),
    [(nearest_codes, CODE_SCHEMA), (largest_inner_products, VECTOR_SCHEMA)],
)
def test_search_returns_no_rows_for_empty_input_and_rejects_zero_k(
    spark, search, schema
):
    empty_df = create_df(spark, schema, [])
    one_row_df = create_df(spark, schema, [(1, [1])])
    assert (
        search(empty_df, one_row_df, 3).collect()
        == search(one_row_df, empty_df, 3).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        search(one_row_df, one_row_df, 0)
