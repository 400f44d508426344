"""Edge case tests for the change feed. All leads and corrupt strings are synthetic."""

from itertools import permutations

from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from leadmill.history.changes import build_change_feed
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.tables import read_table
from tests.support import to_multiset, setting, table

CHANGE_COLUMNS = "change_kind", "changed_columns"


def lead(cnpj, month, **fields):
    return {"cnpj": cnpj, MONTH_COLUMN: f"2024-0{month}", **fields}


def get_shuffle_write_bytes(df):
    """Return the bytes written by the final shuffle. Assumes the plan has no joins."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleBytesWritten").value()


def test_change_feed_shuffles_fewer_bytes_than_repartitioning_history(spark, folders):
    history_df = read_table(spark, folders["sample"], "lead_history")
    assert get_shuffle_write_bytes(
        build_change_feed(history_df)
    ) < 0.8 * get_shuffle_write_bytes(history_df.repartition("cnpj"))


def test_strings_are_compared_and_returned_without_normalization(spark):
    strings = [
        None,
        "",
        " ",
        "null",
        '","',
        "\\",
        "\\n",
        "\n",
        "\0",
        "01",
        "1",
        "[]",
        "\U0001f600",
    ]
    strings += ["ã", "a\N{COMBINING TILDE}", "\ufeff"]
    pairs = [*permutations(strings, 2), *zip(strings, strings)]
    rows = [
        lead(str(i), n + 1, email=pair[n])
        for i, pair in enumerate(pairs)
        for n in (0, 1)
    ]
    feed_df = build_change_feed(table(spark, "lead_history", rows))
    assert to_multiset(feed_df.select("cnpj", "email", *CHANGE_COLUMNS)) == to_multiset(
        (str(i), new, "changed", "email")
        for i, (old, new) in enumerate(pairs)
        if old != new
    )


def test_invalid_utf8_bytes_are_preserved(spark):
    pairs = {
        "A": ("FE", "FF"),
        "B": ("FF", "FF"),
        "C": ("FF", "EFBFBD"),
        "D": ("41", "C3"),
    }
    rows = [
        lead(key, n + 1, uf=pair[n], cnae="1")
        for key, pair in pairs.items()
        for n in (0, 1)
    ]
    history_df = table(spark, "lead_history", rows).withColumn(
        "uf", unhex("uf").cast("string")
    )
    assert to_multiset(
        build_change_feed(history_df).select(
            "cnpj", F.hex("uf"), "cnae", *CHANGE_COLUMNS
        )
    ) == to_multiset((key, pairs[key][1], "1", "changed", "uf") for key in "ACD")


def test_handles_null_fields_null_keys_duplicates_and_reappearing_leads(spark):
    rows = [
        lead("empty", 1),
        lead("empty", 3),
        lead(None, 2, uf="SP"),
        lead(None, 3, uf="SP"),
    ]
    rows += [
        lead("moved", 1, uf="X"),
        lead("moved", 2, cnae="X"),
        *[lead("twice", 3)] * 2,
    ]
    feed_df = build_change_feed(table(spark, "lead_history", rows))
    assert to_multiset(
        feed_df.select("cnpj", MONTH_COLUMN, "uf", "cnae", *CHANGE_COLUMNS)
    ) == to_multiset(
        [
            ("empty", "2024-02", None, None, "removed", None),
            ("empty", "2024-03", None, None, "added", None),
            (None, "2024-02", "SP", None, "added", None),
            ("moved", "2024-02", None, "X", "changed", "uf,cnae"),
            ("moved", "2024-03", None, "X", "removed", None),
            *[("twice", "2024-03", None, None, "added", None)] * 2,
        ]
    )
    assert build_change_feed(table(spark, "lead_history", [])).collect() == []
