"""Nearest-neighbour search over a sharded index, with queries processed in blocks.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size. For
each (shard, block) tile, a task indexes the shard and runs the block's queries against it. Spark
then merges each query's top-k results across shards.
"""

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, size, xxhash64

from leadmill.llm.words import lengths_to_offsets, expand_ranges
from leadmill.operators.ranking import top_n_per_group

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)
_MAX_TASKS = 1 << 17


class NeighbourIndex(Protocol):
    def search_all(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's neighbour indices and distances, including ties at the cutoff."""


def tiled_knn_join(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray, int], NeighbourIndex],
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return ``rank``, ``vec_id`` and ``distance`` of the ``k`` nearest vectors per ``query_id``.

    Both inputs have a ``vec_id`` and an array column ``point``; only points of equal dimension are
    compared. ``build_index`` takes the distinct points and the number of neighbours to return.
    Self-matches are excluded, and ties go to the smaller id. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the lexicographically smallest point.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    vectors = vectors.dropna()
    queries = queries.dropna()
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumns(
            {
                "width": size("point"),
                bucket_col: pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int"),
            }
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        # Tiles are small but expensive to search, so set the partition count to stop AQE coalescing.
        tile_keys = ["width", "shard", "block"]
        return replicated.repartition(
            min(4 * num_shards * num_blocks, _MAX_TASKS), *tile_keys
        ).groupBy(*tile_keys)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        points, ids, offsets = _deduplicate_points(shard)
        # Among duplicate points only the k smallest ids can qualify, plus one for a self-match.
        candidate_counts = np.minimum(np.diff(offsets), k + 1)
        index = build_index(points, k + 1)
        query_points, query_ids, query_offsets = _deduplicate_points(block)
        results = []
        query_ids_by_point = np.split(query_ids, query_offsets[1:-1])
        for (neighbours, distances), point_query_ids in zip(
            index.search_all(query_points), query_ids_by_point
        ):
            candidate_ids = ids[
                expand_ranges(offsets[neighbours], candidate_counts[neighbours])
            ]
            distances = np.repeat(distances, candidate_counts[neighbours])
            order = np.lexsort((candidate_ids, distances))
            for query_id in point_query_ids:
                top_k = order[candidate_ids[order] != query_id][:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        candidate_ids[top_k],
                        distances[top_k],
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    tiles = group_by_tile(vectors, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, distance double"
    )
    nearest = top_n_per_group(
        candidates, ["query_id"], ["distance", "vec_id"], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "distance")


def kth_smallest(values: np.ndarray, k: int) -> float:
    """Return the kth smallest value, or the maximum if there are fewer than ``k`` values."""
    index = min(k, len(values)) - 1
    return np.partition(values, index)[index]


def _deduplicate_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct points, the ids sorted by (point, id), and each point's id offset."""
    ids = table["vec_id"].to_numpy()
    matrix = (
        table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    points, point_indices = np.unique(matrix, axis=0, return_inverse=True)
    id_order = np.lexsort((point_indices.ravel(), ids))
    ids, first_indices = np.unique(ids[id_order], return_index=True)
    point_indices = point_indices.ravel()[id_order[first_indices]]
    used_indices, counts = np.unique(point_indices, return_counts=True)
    return (
        points[used_indices],
        ids[np.argsort(point_indices, kind="stable")],
        lengths_to_offsets(counts),
    )
