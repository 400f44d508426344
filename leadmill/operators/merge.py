"""Operators for merging incoming leads with stored leads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from leadmill.schemas import DESCRIPTIVE_COLUMNS


def find_new_snapshot_rows(leads: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the leads whose key is not in the month's stored snapshot."""
    return leads.join(snapshot.select("cnpj"), "cnpj", "left_anti")


def merge_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return each lead with the ``merge_action`` needed to make ``target`` match ``source``.

    The action is ``insert``, ``update``, ``keep`` or ``delete``. Deleted leads retain their last
    stored values.
    """
    values = struct(*DESCRIPTIVE_COLUMNS)
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old == new, "keep")
        .otherwise("update")
    )
    return (
        target.select("cnpj", values.alias("old"))
        .join(source.select("cnpj", values.alias("new")), "cnpj", "full")
        .select("cnpj", coalesce(new, old).alias("lead"), action.alias("merge_action"))
        .select("cnpj", "lead.*", "merge_action")
    )
