"""Scorecard model in which each feature value adds points to the log-odds of a binary outcome.

This is naive Bayes in the form used in credit scoring. Fitting is one aggregation and scoring is
one lookup join per feature. The model uses only counts, so results don't depend on partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    lit,
    log,
    struct,
    when,
)

from leadmill.functions.columns import unpivot_values, coalesce_zero
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

# Smoothing strength: a value's observed rate gets 50% weight at this expected minority-class count.
_PRIOR_EVENTS = 8


@dataclass(frozen=True)
class Scorecard:
    """A fitted model: base log-odds and a table of ``points`` by feature (``trait``) and ``value``."""

    traits: Sequence[str]
    base_points: float
    table: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label_column: str
    ) -> "Scorecard":
        """Fit on a boolean ``label_column``, smoothing rare values toward the overall rate."""
        values = unpivot_values({feature: _value(feature) for feature in features})
        counts = (
            train_df.select(label_column, values.alias("trait", "value"))
            .groupBy("trait", "value")
            .agg(
                count_if(label_column).alias("hits"),
                count_if(~col(label_column)).alias("misses"),
            )
        )
        counts = materialize(counts, "scorecard")
        totals = counts.filter(col("trait") == features[0]).agg(
            F.sum("hits"), F.sum("misses")
        )
        positives, negatives = (1 + (total or 0) for total in totals.first())
        prior_weight = _PRIOR_EVENTS / min(positives, negatives)
        odds = (col("hits") + prior_weight * positives) / (
            col("misses") + prior_weight * negatives
        )
        base_points = math.log(positives / negatives)
        points = (log(odds) - base_points).alias("points")
        return cls(features, base_points, counts.select("trait", "value", points))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` and the feature that raises it most (``top_trait``), if any."""
        keyed = df.withColumns(
            {f"{feature}_value": _value(feature) for feature in self.traits}
        )
        scored = keyed
        for feature in self.traits:
            points_lookup = self.table.filter(col("trait") == feature).select(
                "value", "points"
            )
            points_lookup = points_lookup.toDF(f"{feature}_value", f"{feature}_points")
            scored = lookup_join(
                scored, points_lookup, [f"{feature}_value"], key_source=keyed
            )

        points = {
            feature: coalesce_zero(f"{feature}_points") for feature in self.traits
        }
        log_odds = reduce(add, points.values(), lit(self.base_points))
        positive_contributions = [
            when(value > 0, struct(value.alias("points"), lit(feature).alias("trait")))
            for feature, value in points.items()
        ]
        return scored.select(
            *df.columns,
            (1 / (1 + exp(-log_odds))).alias("probability"),
            array_max(array(positive_contributions))["trait"].alias("top_trait"),
        )


def _value(feature: str) -> Column:
    """Encode a feature value as a string, treating null as its own category."""
    return coalesce(concat(lit("="), col(feature).cast("string")), lit("missing"))
