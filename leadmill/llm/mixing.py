"""Mix sources to target weights using weighted sampling without replacement.

Each source's target is filled with complete epochs first. To fill the remainder, every document is
assigned an exponentially distributed sampling key divided by its quality weight, and documents are
selected in key order until the word budget is reached (Efraimidis and Spirakis, 2006). Keys are
derived from hashes, so results are deterministic.

Only built-in functions are used, texts are never shuffled, and no task sorts a whole source.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    char_length,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from leadmill.functions.columns import ColumnOrName, coalesce_zero
from leadmill.operators.evaluation import compute_once
from leadmill.operators.joins import lookup_join
from leadmill.session import get_shuffle_partitions
from leadmill.storage.scratch import materialize

# Quality weights are clamped to within this factor of 1, so that every key is finite and positive.
_MAX_QUALITY = 1e200


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return coalesce_zero(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def prose_quality(document: Column, words: Column) -> Column:
    """Return a weight up to 1, penalizing texts under 50 words or with unusual mean word length."""
    avg_word_length = try_divide(char_length(document["text"]) + 1, words) - 1
    return least(words / 50, lit(1.0)) * when(
        avg_word_length.between(3, 10), 1.0
    ).otherwise(0.25)


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight_map = create_map(
        *[lit(item) for name in weights for item in (name, weights[name])]
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(lit(list(weights)), source_index % len(weights))


@dataclass(frozen=True, eq=False)
class Mixture:
    """Sampling configuration for documents with ``doc_id``, ``text`` and ``source`` columns.

    The total word budget is ``budget`` times the corpus word count. It is split across sources by
    ``source_weight``, an expression over the table of distinct ``source`` values. Each source is
    capped at ``most_epochs`` times its own word count, and the excess is redistributed to the
    others by weight. ``quality`` computes a document's weight from a struct of its columns and its
    word count.

    Null is treated as a regular source. Sources with a null, NaN or non-positive weight get no
    budget, and documents with such a quality are sampled last. Null text has zero words. Key ties
    are broken by ``doc_id``, nulls first, and duplicate rows are counted separately. Additional
    columns may have any name. Empty input produces empty output.
    """

    source_weight: Column
    budget: float = 1.0
    most_epochs: float = 3.0
    quality: Callable[[Column, Column], Column] = prose_quality
    seed: int = 0

    def allocate(self, documents: DataFrame) -> DataFrame:
        """Return each document's word count (``size``) and number of sampled words (``taken``).

        Per source, ``taken`` sums to ``target`` rounded to the nearest word, because the document
        that crosses the budget is counted partially. ``epochs`` is the number of complete passes
        over the source and ``source_size`` is its word count.
        """
        ranked = self._ranked(documents)
        sampled_words = greatest(least("size", col("rest") - col("before")), lit(0))
        allocated_words = (col("epochs") * col("size") + sampled_words).alias("taken")
        return ranked.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            allocated_words,
            "origin.source",
            "epochs",
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return the input rows unchanged, each repeated as many times as it is sampled.

        Documents are never split. The one that crosses the budget is included if over half fits.
        """
        is_sampled = 2 * col("before") + col("size") < 2 * col("rest")
        sort_key = struct("key", "doc_id")
        cutoffs = (
            self._ranked(documents)
            .groupBy("origin")
            .agg(
                F.max("epochs").alias("epochs"),
                F.max(when(is_sampled, sort_key)).alias("last"),
            )
        )
        joined = lookup_join(
            self._keyed(documents), materialize(cutoffs, "mix-cuts"), ["origin"]
        )
        num_copies = col("epochs") + when(sort_key <= col("last"), 1).otherwise(0)
        repeats = explode(array_repeat(lit(0), num_copies.cast("int")))
        return joined.select("document", repeats).select("document.*")

    def _keyed(self, documents: DataFrame) -> DataFrame:
        # Null struct fields compare as equal, so wrapping the source makes the join key null-safe.
        df = documents.select(
            struct("*").alias("document"), "doc_id", struct("source").alias("origin")
        )
        df = compute_once(df, size=word_count("document.text"))
        quality = nanvl(
            self.quality(col("document"), col("size")).cast("double"), lit(0.0)
        )
        quality = least(greatest(quality, lit(1 / _MAX_QUALITY)), lit(_MAX_QUALITY))
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), "doc_id"), 12) + 0.5
        ) / 2**52
        return df.withColumn("key", -log(uniform) / quality)

    def _ranked(self, documents: DataFrame) -> DataFrame:
        """Add each document's source budgets and the running word count ``before`` it in key order.

        Keys are bucketed into log-scale ranges, so each range is likely to hold only a small
        fraction of a source regardless of the weights. The running sum within a source is the
        running sum within the range plus the total of the source's preceding ranges.
        """
        keys = materialize(self._keyed(documents).drop("document"), "mix-keys")
        keys = keys.withColumn(
            "range", floor(get_shuffle_partitions(keys.sparkSession) * log("key"))
        )

        range_sizes = keys.groupBy("origin", "range").agg(F.sum("size").alias("size"))
        range_sizes = materialize(range_sizes, "mix-ranges")
        range_offsets = range_sizes.join(
            self._targets(range_sizes), "origin"
        ).withColumn(
            "start",
            _exclusive_running_sum(
                "size", Window.partitionBy("origin").orderBy("range")
            ),
        )
        range_window = Window.partitionBy("origin", "range").orderBy(
            "key", "doc_id", "size"
        )
        joined = keys.join(range_offsets.drop("size"), ["origin", "range"])
        return joined.withColumn(
            "before", col("start") + _exclusive_running_sum("size", range_window)
        )

    def _targets(self, range_sizes: DataFrame) -> DataFrame:
        """Compute each source's ``target``, split into full ``epochs`` and ``rest`` extra words.

        Uses water-filling: sources reach their cap in order of limit / weight. For each prefix of
        capped sources, splitting the remaining budget among the others gives a candidate level in
        words per unit of weight, and the true level is the maximum. This is the only step that
        runs in a single task, on one row per source.
        """
        sources = range_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        raw_weight = nanvl(self.source_weight.cast("double"), lit(0.0))
        sources = sources.select("*", "origin.source").withColumns(
            {
                "weight": greatest(raw_weight, lit(0.0)),
                "limit": col("source_size") * float(self.most_epochs),
            }
        )
        cap_order = Window.orderBy(
            try_divide("limit", "weight").asc_nulls_last(), "origin"
        )
        full_window = cap_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        remaining_words = self.budget * F.sum("source_size").over(
            full_window
        ) - _exclusive_running_sum("limit", cap_order)
        remaining_weight = F.sum("weight").over(full_window) - _exclusive_running_sum(
            "weight", cap_order
        )
        level = when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
        levels = sources.withColumn("level", level)
        allocation = col("weight") * coalesce_zero(F.max("level").over(full_window))
        targets = levels.select(
            "origin", "source_size", least("limit", allocation).alias("target")
        )
        target_words = F.round("target").cast("long")
        source_words = greatest("source_size", lit(1))
        return targets.withColumns(
            {
                "epochs": floor(target_words / source_words),
                "rest": target_words % source_words,
            }
        )


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return coalesce_zero(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
