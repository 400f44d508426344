import random
from itertools import pairwise

import numpy as np
import pytest

from leadmill.operators.graph import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from tests.support import to_multiset, create_df, collect_as_dict, setting


def test_connected_components_with_long_chain_star_and_degenerate_edges(
    spark, no_broadcast
):
    edges = [
        *pairwise(random.Random(1).sample(range(300), 300)),
        *((1500, leaf) for leaf in range(1000, 1200)),
        *[(2000, 2001), (2001, 2000), (3000, 3000), (None, 2000)],
    ]
    components = [range(300), [1500, *range(1000, 1200)], [2000, 2001]]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert to_multiset(
        connected_components(create_df(spark, "a long, b long", edges))
    ) == to_multiset(expected)


def test_connected_components_spanning_multiple_batches(spark):
    rng = random.Random(2)
    chains = [[f"é{n}-{rng.random()}" for _ in range(n**3)] for n in range(2, 8)]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = create_df(spark, "a string, b string", rng.sample(edges, len(edges)))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        actual = to_multiset(connected_components(edges_df))
    assert actual == to_multiset(
        (node, min(chain), len(chain)) for chain in chains for node in chain
    )


def test_connected_components_with_empty_graph(spark):
    assert (
        connected_components(create_df(spark, "a string, b string", [])).collect() == []
    )


def test_nearest_sources_breaks_ties_by_lowest_id_and_respects_max_hops(spark):
    groups = [
        list(members) for members in ("ax", "xy", "yw", "wb", "bpq", "qr", "rs", "uv")
    ]
    reached_df = find_nearest_sources(
        create_df(spark, "members array<string>", [(members,) for members in groups]),
        create_df(spark, "node string", ["a", "b", "b", "z"]),
        max_hops=2,
    )
    actual = sorted(
        f"{node}{hops}{source}" for node, hops, source in reached_df.collect()
    )
    assert actual == ["a0a", "b0b", "p1b", "q1b", "r2b", "w1b", "x1a", "y2a", "z0z"]


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="no edges"),
        pytest.param([(0, 1, 3), (0, 2, 1), (2, 1, 5)], id="dead ends"),
        pytest.param(
            [(0, 1, 1), (1, 2, 1), (2, 0, 1), (3, 0, 2), (3, 1, 1)], id="no dead end"
        ),
    ],
)
def test_page_rank_matches_power_iteration(spark, edges):
    weights = np.zeros((4, 4))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(4, 0.25)
    for _ in range(7):
        scores = 0.15 / 4 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = create_df(spark, "source long, target long, weight long", edges)
    actual = collect_as_dict(
        page_rank(spark.range(4).toDF("node"), edges_df, 7), "node", "score"
    )
    assert actual == pytest.approx(dict(enumerate(scores)))
