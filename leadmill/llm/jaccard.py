"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Matches are found with count-vector R-trees (``count_tree``). A single tree over the whole corpus
would have to be probed by every text, so the corpus is first partitioned into neighbourhoods
without losing any matches. A neighbourhood is a group of texts connected by the rare shingles that
similar texts must share (prefix filtering: Xiao, Wang, Lin and Yu, 2008). Each neighbourhood is
split into blocks of bounded size, and each task indexes one block.

Exact duplicates are compared only once. A cluster of near-duplicates is connected through a pivot,
its most typical text, which is replicated to every block. Only texts not connected to the pivot
probe other blocks, and only blocks that contain one of their rare shingles, so the cost of a long
chain of revisions is linear in its length.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from leadmill.llm.count_tree import CountTree, TokenSets, meets_jaccard_threshold
from leadmill.llm.shingles import shingle_corpus
from leadmill.llm.words import lengths_to_offsets
from leadmill.operators.graph import connected_components
from leadmill.operators.joins import lookup_join
from leadmill.session import get_shuffle_partitions
from leadmill.storage.scratch import materialize

# Per-text overhead on top of its shingles, for the count vector that probes are compared against.
_LOAD_PER_TEXT = 512
_SET = ("neighbourhood", "text_id", "size", "shared")


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for a Jaccard similarity join.

    Texts match if their sets of ``width``-word shingles have a similarity of at least
    ``threshold``. ``chunk_bytes`` (bytes of text shingled at a time) and ``block_shingles``
    (approximate shingles per R-tree) limit task memory and never affect the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)
    chunk_bytes: int = 4 << 20
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"The width must be positive and the threshold in (0, 1]: {self}"
            )


class JaccardJoin:
    """A similarity self-join over documents with ``doc_id`` and ``text`` columns.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    the shingle width produces a single shingle. A null or blank text has an empty shingle set and
    matches nothing, not even its duplicates. The threshold is inclusive. Shingles are compared by
    64-bit hash. Rows with the same id must have the same text, and each gets a result row; rows
    with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self, documents: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> None:
        self._documents = documents
        self._settings = settings
        corpus = shingle_corpus(
            documents, settings.width, settings.threshold, settings.chunk_bytes
        )
        self._members = corpus.members
        self._sets = corpus.sets
        self._placed = self._place(self._sets.filter(F.size("prefix") > 0))

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``text_id`` (minimum id among exact duplicates)."""
        return self._per_document(self._sets, "text_id", col("text_id"))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id in the component)."""
        labelled = self._sets.select("text_id", "size").join(
            self._labels(), "text_id", "left"
        )
        return self._per_document(
            labelled, "component_id", coalesce("label", "text_id")
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the minimum id of each component."""
        counts = self.components().groupBy("doc_id", "component_id").count()
        is_min_id = (col("doc_id") == col("component_id")).alias("stays")
        duplicates = counts.filter(~is_min_id | (col("count") > 1)).select(
            "doc_id", is_min_id
        )
        duplicates = materialize(duplicates, "exceptions")
        documents = self._documents.select(
            "doc_id", struct("*").alias("document")
        ).dropna()
        deduplicated = lookup_join(
            documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )
        if not (repeated_ids := duplicates.filter("stays").select("doc_id")).isEmpty():
            repeated_rows = lookup_join(
                documents, repeated_ids, ["doc_id"], "left_semi"
            )
            deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["doc_id"]))
        return deduplicated.select("document.*")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts, as ``text_id`` values ``a`` < ``b``.

        The number of pairs is quadratic in the size of a near-duplicate cluster. ``components``
        avoids enumerating them.
        """
        threshold = self._settings.threshold

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            ids = tile["text_id"].to_numpy()
            probes = np.flatnonzero(tile["probing"])
            pairs = [
                (ids[probe], match_id)
                for probe, matches in _build_count_tree(tile, threshold).links(probes)
                for match_id in ids[matches]
                if ids[probe] < match_id
            ]
            return pa.table(
                list(np.array(pairs, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

        texts = self._placed.withColumn("label", col("text_id"))
        return self._tiles(texts, texts).applyInArrow(find_tile_pairs, "a long, b long")

    def _place(self, candidates: DataFrame) -> DataFrame:
        """Assign a ``neighbourhood``, with its ``blocks`` and ``pivot``, to sets that may match.

        The overlap of two texts is bounded by the number of shingles each has remaining from their
        first common shingle onwards (positional filtering). For similar texts, that shingle must
        therefore occur early enough in the smaller text to match a text of the same size, and early
        enough in both to match the smallest text that satisfies this condition.
        """
        threshold = self._settings.threshold
        postings = candidates.select(
            "text_id", "size", F.size("shared").alias("sharable"), posexplode("prefix")
        ).withColumnsRenamed({"col": "shingle"})
        size = col("size")
        remaining = (col("sharable") - col("pos")).cast("long")
        in_index_prefix = meets_jaccard_threshold(threshold, remaining, size, size)
        hubs = postings.groupBy("shingle").agg(
            F.min(when(in_index_prefix, col("text_id"))).alias("hub"),
            F.min(when(in_index_prefix, size)).alias("least_size"),
            F.count("*").alias("texts"),
        )
        hubs = hubs.filter((col("texts") > 1) & col("hub").isNotNull()).drop("texts")
        joined = lookup_join(
            postings, materialize(hubs, "shingle-hubs"), ["shingle"], "inner"
        )
        edges = joined.filter(
            meets_jaccard_threshold(threshold, remaining, size, col("least_size"))
        )
        assigned = connected_components(edges.select("text_id", "hub").toDF("a", "b"))
        assigned = assigned.select("node", "component").toDF("text_id", "neighbourhood")

        text_stats = candidates.select(
            "text_id", "typicality", _estimate_load().alias("load")
        )
        assigned = materialize(text_stats.join(assigned, "text_id"), "neighbours")
        layouts = assigned.groupBy("neighbourhood").agg(
            self._blocks(col("load")).alias("blocks"),
            max_by("text_id", struct("typicality", "text_id")).alias("pivot"),
        )
        assigned = lookup_join(
            assigned.select("text_id", "neighbourhood"), layouts, ["neighbourhood"]
        )
        assigned_sets = candidates.join(materialize(assigned, "blocks"), "text_id")
        return assigned_sets.select(*_SET, "prefix", "blocks", "pivot")

    def _labels(self) -> DataFrame:
        """Map each candidate ``text_id`` to a ``label``, the minimum id in its component."""
        threshold = self._settings.threshold

        def merge_labels(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            merged = _build_count_tree(tile, threshold).connect(
                np.flatnonzero(tile["probing"]), labels
            )
            label_changes = np.unique(
                np.stack([labels, merged])[:, labels != merged], axis=1
            )
            return pa.table(list(label_changes), ["a", "b"])

        def label_components(edges: DataFrame) -> DataFrame:
            components = connected_components(edges).select("node", "component")
            return materialize(components.toDF("text_id", "label"), "labels")

        texts = self._placed
        is_pivot = col("text_id") == col("pivot")
        blocks = when(is_pivot, _all_buckets("blocks")).otherwise(
            array(_hash_bucket("blocks"))
        )
        tiles = texts.withColumn("block", explode(blocks)).withColumn(
            "label", col("text_id")
        )
        tiles = _group_by_tile(
            _build_tile_rows(tiles.withColumn("visit", lit(0)), True, True)
        )
        labels = label_components(tiles.applyInArrow(merge_labels, "a long, b long"))

        multi_block = texts.filter(col("blocks") > 1).join(labels, "text_id", "left")
        multi_block = multi_block.withColumn("label", coalesce("label", "text_id"))
        pivot_labels = materialize(
            multi_block.filter(is_pivot).select("label"), "settled"
        )
        unresolved = materialize(
            lookup_join(multi_block, pivot_labels, ["label"], "left_anti"), "apart"
        )
        if unresolved.isEmpty():
            return labels
        cross_block_edges = self._tiles(multi_block, unresolved).applyInArrow(
            merge_labels, "a long, b long"
        )
        return label_components(cross_block_edges.union(labels))

    def _tiles(self, index_df: DataFrame, probe_df: DataFrame):
        """Group rows into tiles, each pairing a block with a bounded probe batch (``visit``)."""
        block_keys = ["neighbourhood", "block"]
        routes = materialize(_route_probes_to_blocks(index_df, probe_df), "routes")
        batch_counts = routes.groupBy(*block_keys).agg(
            self._blocks(col("load")).alias("visits")
        )
        batch_counts = materialize(batch_counts, "visits")
        index_rows = index_df.select(
            *_SET, "label", _hash_bucket("blocks").alias("block")
        )
        index_rows = lookup_join(index_rows, batch_counts, block_keys, "inner")
        index_rows = index_rows.withColumn("visit", explode(_all_buckets("visits")))
        routes = lookup_join(routes, batch_counts, block_keys, "inner")
        routes = routes.select(
            "text_id", "block", _hash_bucket("visits").alias("visit")
        )
        probe_rows = probe_df.join(routes, "text_id")
        return _group_by_tile(
            _build_tile_rows(index_rows, True, False).union(
                _build_tile_rows(probe_rows, False, True)
            )
        )

    def _blocks(self, load: Column) -> Column:
        return ceil(F.sum(load) / self._settings.block_shingles)

    def _per_document(self, texts: DataFrame, name: str, group: Column) -> DataFrame:
        texts = materialize(
            texts.select("text_id", "size", group.alias("group")), "text-groups"
        )
        joined = lookup_join(materialize(self._members, "members"), texts, ["text_id"])
        group_id = when(col("size") > 0, col("group")).otherwise(col("doc_id"))
        return joined.select(
            "doc_id", col("size").alias("n_shingles"), group_id.alias(name)
        )


def _route_probes_to_blocks(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Pair each probe text with every ``block`` containing a text that shares a prefix shingle."""
    join_keys = ["neighbourhood", "shingle"]
    shingle = explode("prefix").alias("shingle")
    shingle_blocks = index_df.select(
        "neighbourhood", _hash_bucket("blocks").alias("block"), shingle
    )
    shingle_blocks = materialize(shingle_blocks.distinct(), "shingle-blocks")
    # Shingles from one passage occur in the same blocks, so look up only one per block set.
    block_sets = shingle_blocks.groupBy(*join_keys).agg(
        bit_xor(xxhash64("block")).alias("block_set")
    )

    texts = probe_df.select(
        "neighbourhood", "text_id", _estimate_load().alias("load"), "prefix"
    )
    text_cols = ["neighbourhood", "text_id", "load"]
    lookups = lookup_join(
        texts.select(*text_cols, shingle), block_sets, join_keys, "inner"
    )
    lookups = lookups.groupBy(*text_cols, "block_set").agg(
        F.min("shingle").alias("shingle")
    )
    routes = lookup_join(
        materialize(lookups, "followed-shingles"), shingle_blocks, join_keys, "inner"
    )
    return routes.select(*text_cols, "block").distinct()


def _estimate_load() -> Column:
    return F.size("shared") + _LOAD_PER_TEXT


def _hash_bucket(count: str) -> Column:
    return pmod(xxhash64("text_id"), col(count))


def _all_buckets(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _build_tile_rows(df: DataFrame, is_indexed: bool, is_probe: bool) -> DataFrame:
    role_flags = lit(is_indexed).alias("indexed"), lit(is_probe).alias("probing")
    return df.select(*_SET, "label", "block", "visit", *role_flags)


def _group_by_tile(df: DataFrame):
    tile_keys = ["neighbourhood", "block", "visit"]
    return df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys).groupBy(
        *tile_keys
    )


def _build_count_tree(tile: pa.Table, threshold: Fraction) -> CountTree:
    shared_shingles = tile["shared"].combine_chunks()
    offsets = lengths_to_offsets(pc.list_value_length(shared_shingles).to_numpy())
    sets = TokenSets(
        shared_shingles.flatten().to_numpy(), offsets, tile["size"].to_numpy()
    )
    return CountTree(sets, np.flatnonzero(tile["indexed"]), threshold)
