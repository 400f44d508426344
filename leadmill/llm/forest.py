"""Approximate maximum inner product search (MIPS) using a random projection forest.

Each tree recursively splits the points in half along random directions. A query visits the leaves
of all trees in a single priority order, smallest crossed split margins first, until its search
budget is reached. The candidates from those leaves are then reranked by exact inner product.

An extra coordinate maps all points onto a sphere, where maximising the inner product is equivalent
to minimising distance (Bachrach et al., 2014), so vectors don't need to be normalised.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from leadmill.llm.tiles import kth_smallest, tiled_knn_join

_CALIBRATION_QUERIES = 64
_BUDGET_GROWTH = 1.25
_LEVEL_BYTES = 1 << 20
_RANKING_BATCH_SIZE = 32


def largest_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    trees: int = 32,
    leaf_size: int = 128,
    shard_rows: int = 1 << 15,
    block_rows: int = 1 << 14,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision inner product. Every
    vector is indexed. Each shard measures its recall against brute force on 64 of its own vectors,
    and searches enough leaves to reach the target ``recall``.

    Only vectors of the same dimension are compared. A query never matches its own id, and matches
    all other vectors if there are fewer than ``k``. Ties are broken by the smaller id. Rows are
    dropped if the id is null, or the vector is null, zero, or has a null or non-finite component.
    Rows are deduplicated by id, keeping the vector that sorts first. The result is empty if either
    input is empty.
    """

    def select_valid_points(df: DataFrame) -> DataFrame:
        point = col("embedding").cast("array<double>").alias("point")
        is_finite = forall("point", lambda value: F.abs(value) < math.inf)
        is_valid = is_finite & exists("point", lambda value: value != 0)
        return df.select(col("vec_id").cast("long"), point).filter(is_valid)

    build_index = partial(
        ProjectionForest, recall=recall, trees=trees, leaf_size=leaf_size
    )
    matches = tiled_knn_join(
        select_valid_points(vectors),
        select_valid_points(queries),
        k,
        build_index,
        shard_rows,
        block_rows,
    )
    return matches.select(
        "query_id", "rank", "vec_id", (0.0 - col("distance")).alias("score")
    )


class ProjectionForest:
    """Random projection trees over distinct points.

    ``budget`` is the number of leaf entries to collect per search.
    """

    def __init__(
        self, points: np.ndarray, k: int, recall: float, trees: int, leaf_size: int
    ) -> None:
        self._points = points
        self._wanted = min(k, len(points))
        self._leaf_size = leaf_size
        self._random = np.random.default_rng(0)

        norms = np.linalg.norm(points, axis=1)
        extra_coord = np.sqrt(1 - (norms / norms.max()) ** 2)
        self._sphere = np.column_stack([points / norms.max(), extra_coord]).astype(
            np.float32
        )

        # Node n has children 2n (lower half) and 2n + 1 (upper half). Leaves are numbered after the
        # internal nodes and all have the same depth: a node that reaches the leaf size early keeps
        # an infinite threshold and passes all its points to the lower child.
        self._roots = np.arange(trees, 2 * trees)
        self._depth = (math.ceil(len(points) / max(leaf_size, 1)) - 1).bit_length()
        self._splits = trees * 2**self._depth
        self._directions = np.zeros((self._splits, self._sphere.shape[1]), np.float32)
        self._thresholds = np.full(self._splits, np.inf)
        self._leaves: list[np.ndarray] = []
        for root in self._roots:
            self._grow(root, np.arange(len(points)))
        self._sizes = np.array([len(leaf) for leaf in self._leaves])
        self._least_size = self._sizes[self._sizes > 0].min()

        # This guarantees enough distinct candidates even if every tree returns the same points.
        self.budget = trees * self._wanted
        self._raise_budget(recall)

    def search_all(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run ``search`` on a batch of queries, much faster than calling it for each one."""
        return map(self.search, queries, self._shortlists(queries))

    def search(
        self, query: np.ndarray, shortlist: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top candidates and their exact distances (negated inner products).

        ``shortlist`` is computed from the query if not provided.
        """
        if shortlist is None:
            (shortlist,) = self._shortlists(np.atleast_2d(query))
        # Sum in component order so that identical vectors get identical scores in every shard.
        return shortlist, -np.cumsum(self._points[shortlist] * query, axis=1)[:, -1]

    def candidates(
        self, query: np.ndarray, leaves: list[int] | None = None
    ) -> np.ndarray:
        """Return the point indices in ``leaves``, which default to the query's nearest leaves."""
        if leaves is None:
            (leaves,) = self._reached_leaves(np.atleast_2d(query))
        return self._union([self._leaves[leaf] for leaf in leaves])

    def _union(self, id_arrays: list[np.ndarray]) -> np.ndarray:
        seen = np.zeros(len(self._points), bool)
        seen[np.concatenate(id_arrays)] = True
        return np.flatnonzero(seen)

    def _shortlists(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's top candidates, reading each point only once per query batch."""
        # Scoring uses float32, so also keep candidates within rounding error of the cutoff.
        tolerance = (queries.shape[1] + 4) * np.finfo(np.float32).eps
        candidates = map(self.candidates, queries, self._reached_leaves(queries))
        positions = np.zeros(len(self._points), int)
        for probes in _iter_query_batches(queries, _RANKING_BATCH_SIZE):
            batch = list(islice(candidates, len(probes)))
            unique_ids = self._union(batch)
            positions[unique_ids] = np.arange(len(unique_ids))
            for point_ids, scores in zip(
                batch, probes @ self._sphere.take(unique_ids, axis=0).T
            ):
                distances = -scores.take(positions.take(point_ids))
                yield point_ids[
                    distances <= kth_smallest(distances, self._wanted) + tolerance
                ]

    def _reached_leaves(self, queries: np.ndarray) -> Iterator[list[int]]:
        """Yield enough of each query's nearest leaves to reach the search budget."""
        max_leaves = math.ceil(self.budget / self._least_size)
        # Limit the batch size to bound the memory used by the split directions at each level.
        bytes_per_query = max(max_leaves, len(self._roots)) * self._sphere[0].nbytes
        for probes in _iter_query_batches(
            queries, max(1, _LEVEL_BYTES // bytes_per_query)
        ):
            nearest = self._nearest_leaves(probes, max_leaves)
            n_under_budget = (self._sizes[nearest].cumsum(axis=1) < self.budget).sum(
                axis=1
            )
            yield from (
                leaves[:n].tolist() for leaves, n in zip(nearest, n_under_budget + 1)
            )

    def _nearest_leaves(self, probes: np.ndarray, n_leaves: int) -> np.ndarray:
        """Return one row per probe with its ``n_leaves`` lowest-cost leaves, sorted by cost.

        The cost of a path is the sum of the squared margins of the splits it crosses. All trees are
        traversed together, level by level. A node's cost equals that of its cheapest leaf, so only
        the best ``n_leaves`` nodes at each level need to be expanded.
        """
        rows = np.arange(len(probes))[:, None]
        nodes = np.tile(self._roots, (len(probes), 1))
        costs = np.zeros(nodes.shape)
        # Break ties by the first leaf of the subtree that the path last crossed into.
        tiebreakers = nodes * 2**self._depth
        for levels_below in reversed(range(self._depth)):
            projections = np.vecdot(
                self._directions.take(nodes, axis=0), probes[:, None]
            )
            margins = projections - self._thresholds[nodes]
            is_above = margins >= 0
            near = 2 * nodes + is_above
            far = 2 * nodes + ~is_above
            nodes = np.hstack([near, far])
            costs = np.hstack([costs, costs + margins * margins])
            tiebreakers = np.hstack([tiebreakers, far * 2**levels_below])
            best = rows, np.lexsort((tiebreakers, costs))[:, :n_leaves]
            nodes = nodes[best]
            costs = costs[best]
            tiebreakers = tiebreakers[best]
        return nodes - self._splits

    def _grow(self, node: int, point_ids: np.ndarray) -> None:
        """Recursively build the subtree rooted at ``node`` over the given points."""
        if node >= self._splits:
            self._leaves.append(point_ids)
            return
        lower, upper = point_ids, point_ids[:0]
        if len(point_ids) > max(self._leaf_size, 1):
            points = self._sphere.take(point_ids, axis=0)
            point_a, point_b = points[
                self._random.choice(len(point_ids), 2, replace=False)
            ]
            direction = (point_a - point_b) / (np.linalg.norm(point_a - point_b) or 1)
            projections = points @ direction
            mid = len(point_ids) // 2
            order = np.argpartition(projections, [mid - 1, mid])
            self._directions[node] = direction
            self._thresholds[node] = (
                float(projections[order[mid - 1]] + projections[order[mid]]) / 2
            )
            lower = point_ids[order[:mid]]
            upper = point_ids[order[mid:]]
        self._grow(2 * node, lower)
        self._grow(2 * node + 1, upper)

    def _raise_budget(self, recall: float) -> None:
        """Increase the search budget until a sample of the points reaches the target recall."""
        sample_ids = self._random.permutation(len(self._points))[:_CALIBRATION_QUERIES]
        ground_truth = []
        for sample_id in sample_ids:
            distances = -(self._points @ self._points[sample_id])
            nearest = np.argpartition(distances, self._wanted - 1)[: self._wanted]
            ground_truth.append(nearest[nearest != sample_id])
        required_hits = min(recall, 1) * sum(len(nearest) for nearest in ground_truth)
        queries = self._points[sample_ids]

        def count_hits() -> int:
            results = map(self.candidates, queries, self._reached_leaves(queries))
            return sum(
                np.isin(true_ids, ids).sum()
                for true_ids, ids in zip(ground_truth, results)
            )

        while required_hits > count_hits():
            self.budget = math.ceil(self.budget * _BUDGET_GROWTH)


def _iter_query_batches(queries: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    for start in range(0, len(queries), batch_size):
        yield np.array(
            [
                _project_to_unit_sphere(query)
                for query in queries[start : start + batch_size]
            ]
        )


def _project_to_unit_sphere(query: np.ndarray) -> np.ndarray:
    return np.append(query / np.linalg.norm(query), 0).astype(np.float32)
