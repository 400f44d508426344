"""Tests for pruning name variants within each location. All names are synthetic."""

import random

import pytest
from pyspark.sql.functions import collect_set, explode

from leadmill.functions.matching import build_name_key, build_fuzzy_name_keys
from leadmill.networks import spellings
from leadmill.storage.scratch import materialize
from tests.support import create_df


def collect_id_groups(variants_df):
    groups_df = variants_df.groupBy("place", "spelling").agg(
        collect_set("id").alias("ids")
    )
    return {frozenset(row.ids) for row in groups_df.collect()}


@pytest.mark.parametrize("most_gathered", [0, 50, 1000])
def test_pruning_name_variants_preserves_match_groups(
    spark, monkeypatch, most_gathered
):
    monkeypatch.setattr(spellings, "_MOST_GATHERED", most_gathered)
    rng = random.Random(1)
    place_ids = [0] * 300 + [rng.randrange(1, 100) for _ in range(400)]
    records = [
        (record_id, place_id, "".join(rng.choices("ABCDEFЖ1", k=rng.randint(1, 7))))
        for record_id, place_id in enumerate(place_ids)
    ]
    names_df = create_df(spark, "id int, place int, name string", records)
    names_df = materialize(names_df.withColumn("name", build_name_key("name")), "names")
    all_variants_df = names_df.withColumn(
        "spelling", explode(build_fuzzy_name_keys("name"))
    )
    pruned_variants_df = spellings.with_name_variants(names_df, ["place"])
    assert collect_id_groups(pruned_variants_df) == collect_id_groups(all_variants_df)
    assert pruned_variants_df.count() < 0.7 * all_variants_df.count()
