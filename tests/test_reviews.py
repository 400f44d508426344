"""Tests for comparing manual reviews with entity resolution results. All identifiers are synthetic."""

from datetime import datetime

from leadmill.networks.filings import compare_with_reviews
from tests.support import to_multiset, setting, table


def get_shuffle_write_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        get_shuffle_write_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_unreviewed_establishments_are_not_shuffled(spark, no_broadcast):
    identities_df = spark.range(10_000).selectExpr(
        "string(id) cnpj", "string(id div 2) business_id"
    )
    labelled_pairs = [
        ("0", "1", False),
        ("1", "0", True),
        ("1", "2", True),
        ("3", "unknown", False),
        ("4", None, True),
        ("4", "5", None),
    ]
    reviews = [
        (n, datetime(2024, 1, n + 1), *pair) for n, pair in enumerate(labelled_pairs)
    ]
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        comparison_df = compare_with_reviews(
            identities_df, table(spark, "identity_reviews", reviews)
        )
        assert to_multiset(comparison_df) == to_multiset(
            [
                ("0", "1", True, True),
                ("1", "2", True, False),
                ("3", "unknown", False, None),
            ]
        )
        assert (
            0
            < get_shuffle_write_rows(comparison_df._jdf.queryExecution().executedPlan())
            < 100
        )
