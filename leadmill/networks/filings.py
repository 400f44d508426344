"""Compare pending filings and manual reviews with entity resolution results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, max_by, struct, when

from leadmill.functions.identifiers import build_cnpj_key
from leadmill.networks.identities import resolve_identities
from leadmill.operators.evaluation import fits_broadcast
from leadmill.operators.joins import lookup_join, apply_bloom_filter
from leadmill.operators.months import with_month
from leadmill.operators.records import filter_complete_identifiers
from leadmill.schemas import COMPANY_ID_COLUMN, MONTH_COLUMN
from leadmill.storage.scratch import materialize

# This sentinel sorts after every month, so a filing is the latest record for its establishment.
_PENDING = "pending"


def resolve_identities_with_filings(
    establishments: DataFrame, companies: DataFrame, filings: DataFrame
) -> DataFrame:
    """Run entity resolution on the union of releases and filings, and materialize the result."""
    pending_filings = with_month(filings, _PENDING)
    company_columns = [COMPANY_ID_COLUMN, "razao_social", MONTH_COLUMN]
    identities = resolve_identities(
        establishments.unionByName(pending_filings, allowMissingColumns=True),
        companies.select(company_columns).union(
            pending_filings.select(company_columns)
        ),
    )
    return materialize(identities, "identities")


def screen_filings(
    establishments: DataFrame, companies: DataFrame, filings: DataFrame
) -> DataFrame:
    """Assign each filing a ``verdict`` so that only new businesses are treated as new leads.

    The verdict is ``registered`` if the business is already in the releases (``registered_cnpj``
    is one of its identifiers); ``repeated`` if an earlier filing, ``first_filing_id``, is for the
    same business; ``unidentified`` if the identifier is incomplete; and ``new`` otherwise.
    """
    identities = resolve_identities_with_filings(establishments, companies, filings)
    keyed_filings = filings.select("filing_id", build_cnpj_key().alias("cnpj"))
    keyed_filings = lookup_join(
        keyed_filings, identities.select("cnpj", "business_id", "evidence"), ["cnpj"]
    )
    keyed_filings = materialize(keyed_filings, "filings")
    registered = identities.join(
        filter_complete_identifiers(establishments).select("cnpj").distinct(), "cnpj"
    )
    min_ids_by_business = (
        keyed_filings.select("business_id", "filing_id")
        .unionByName(registered.select("business_id", "cnpj"), allowMissingColumns=True)
        .groupBy("business_id")
        .agg(
            F.min("cnpj").alias("registered_cnpj"),
            F.min("filing_id").alias("first_filing_id"),
        )
        .dropna(subset="first_filing_id")
    )
    verdict = (
        when(col("cnpj").isNull(), "unidentified")
        .when(col("registered_cnpj").isNotNull(), "registered")
        .when(col("first_filing_id") < col("filing_id"), "repeated")
        .otherwise("new")
    )
    return lookup_join(keyed_filings, min_ids_by_business, ["business_id"]).select(
        "filing_id",
        "cnpj",
        verdict.alias("verdict"),
        "registered_cnpj",
        "first_filing_id",
        "evidence",
    )


def compare_with_reviews(identities: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each reviewed pair's latest non-null review decision and the resolver's prediction.

    ``resolved_same`` is null if either identifier is unknown. Pairs where the two disagree need
    another review, and their counts are used to measure the resolver's precision and recall.
    """
    latest_decision = max_by("same_business", struct("reviewed_at", "review_id"))
    pairs = (
        reviews.dropna(subset=["cnpj_a", "cnpj_b", "same_business"])
        .groupBy(
            least("cnpj_a", "cnpj_b").alias("cnpj_a"),
            greatest("cnpj_a", "cnpj_b").alias("cnpj_b"),
        )
        .agg(latest_decision.alias("reviewed_same"))
    )
    pairs = reviewed_pairs = materialize(pairs, "reviewed-pairs")
    for side in "ab":
        join_keys = [f"cnpj_{side}"]
        business_lookup = identities.select("cnpj", "business_id").toDF(
            *join_keys, f"business_{side}"
        )
        if not fits_broadcast(business_lookup):
            business_lookup = apply_bloom_filter(
                business_lookup, reviewed_pairs, join_keys
            )
        pairs = lookup_join(
            pairs, business_lookup, join_keys, key_source=reviewed_pairs
        )
    resolved_same = (col("business_a") == col("business_b")).alias("resolved_same")
    return pairs.select("cnpj_a", "cnpj_b", "reviewed_same", resolved_same)
