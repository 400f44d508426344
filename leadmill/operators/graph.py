"""Graph algorithms built on iterative joins. Intermediate results are written to shared storage."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from leadmill.functions.columns import coalesce_zero
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5
# With Spark's default Arrow batch size, a task holds one million edges in memory at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the ``a``-``b`` edges with its component's minimum node and size.

    Uses randomized contraction: each node merges into the lowest-hash node that any task finds
    it connected to, and this repeats on the contracted graph until no edges remain. Even if no
    task sees two adjacent edges, each pass removes a constant fraction of the nodes (Bögeholz,
    Brand and Todor, 2020), so a long chain needs only O(log n) passes over shrinking data.
    """
    mappings: list[DataFrame] = []
    while not (edges := _simplify_edges(edges)).isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, edges), "b", mapping, edges
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = materialize(
            _relabel_nodes(mapping, "label", labels, mapping), "component-labels"
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, ["label"]).drop("label")


def find_nearest_sources(
    hyperedges: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nearest ``source`` and its ``hops`` for each ``node`` within ``max_hops`` of one.

    Ties go to the minimum source. Nodes are one hop apart if they are ``members`` of the same
    hyperedge. The breadth-first search expands from the frontier to its hyperedges and then to
    their members, which avoids generating pairwise edges.
    """
    hyperedges = materialize(hyperedges.distinct(), "circles")
    memberships = hyperedges.withColumn("node", explode("members"))
    initial_frontier = sources.select(
        "node", lit(0).alias("hops"), col("node").alias("source")
    )
    frontiers = [materialize(initial_frontier.distinct(), "frontier")]
    while len(frontiers) <= max_hops and not frontiers[-1].isEmpty():
        reached = (
            lookup_join(memberships, frontiers[-1], ["node"], "inner")
            .groupBy("members")
            .agg(F.min("source").alias("source"))
            .select(explode("members").alias("node"), "source")
            .groupBy("node")
            .agg(lit(len(frontiers)).alias("hops"), F.min("source").alias("source"))
        )
        unvisited = reached.join(
            reduce(DataFrame.union, frontiers), "node", "left_anti"
        )
        frontiers.append(materialize(unvisited, "frontier"))
    return reduce(DataFrame.union, frontiers)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` has one row per edge, with ``source``, ``target`` and ``weight``. A dangling node
    distributes its score uniformly over all nodes. Uniformly distributed score is tracked on a
    virtual null node, which represents the share that every node holds. Each iteration is then
    a single join and sum, with no global aggregation in between.
    """
    out_weight = F.sum("weight").over(Window.partitionBy("source"))
    normalized_edges = edges.select(
        "source", "target", (col("weight") / out_weight).alias("share")
    )
    links = materialize(
        nodes.toDF("source").join(normalized_edges, "source", "left"), "links"
    )
    nodes = links.select(col("source").alias("node")).distinct()
    uniform_share = 1 / max(nodes.count(), 1)

    null_id = lit(None).cast(nodes.schema["node"].dataType)
    virtual_node = nodes.sparkSession.range(1).select(null_id.alias("node"))
    links = links.withColumn("share", coalesce("share", lit(uniform_share)))
    virtual_links = links.groupBy("target").agg(F.sum("share").alias("share"))
    links = links.unionByName(virtual_links, allowMissingColumns=True)
    links = materialize(
        links.union(virtual_node.select("node", "node", lit(0.0))), "links"
    )

    initial_score = when(col("node").isNull(), 0.0).otherwise(uniform_share)
    scores = nodes.union(virtual_node).withColumn("score", initial_score)
    teleport_score = when(
        col("node").isNull(), (1 - damping) * uniform_share
    ).otherwise(0.0)
    for iteration in range(1, iterations + 1):
        scores = (
            links.join(scores, col("source").eqNullSafe(col("node")))
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("score") * col("share")).alias("received"))
            .select("node", (teleport_score + damping * col("received")).alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize(scores, "scores")
    base_score = scores.filter(col("node").isNull()).select("score").scalar()
    return nodes.join(scores, "node", "left").withColumn(
        "score", coalesce_zero("score") + base_score
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialize the result."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``label`` it merges into, which is a node in the same component."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, rank_a, rank_b = pa.Table.from_batches(chunk).columns
            endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate([rank_a, rank_b])
            rank_order = np.argsort(ranks)
            pairs = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)

            # Union-find: hook roots to their minimum adjacent root and compress paths until stable.
            roots = np.arange(len(ranks))
            while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
                np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                pairs = roots[pairs]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch({"node": nodes, "label": nodes.take(roots)})

    return (
        edges.withColumns({"rank_a": hash_node("a"), "rank_b": hash_node("b")})
        .mapInArrow(label_local_components, edges.toDF("node", "label").schema)
        .groupBy("node")
        .agg(min_by("label", hash_node("label")).alias("label"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, key_source: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, labels.toDF(column, "_label"), [column], key_source=key_source
    )
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
