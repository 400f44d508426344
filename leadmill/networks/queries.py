"""Entry points that run the network reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.functions.text import tidy_name
from leadmill.networks import contacts, filings
from leadmill.networks.hubs import compute_hub_scores
from leadmill.networks.identities import resolve_identities
from leadmill.operators.similarity import find_similar_names
from leadmill.sources.tables import read_latest_month, read_table, read_tables

_FILING_INPUT_TABLES = "estabelecimentos", "empresas", "pending_registrations"


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts shared by many companies, usually an accountant's or a placeholder."""
    return contacts.find_shared_contacts(
        read_latest_month(spark, data_dir, "estabelecimentos")
    )


def company_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that are linked, directly or transitively, by shared contacts."""
    return contacts.build_contact_groups(
        read_latest_month(spark, data_dir, "lead_history")
    )


def irregular_company_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-contact hops from each company to the nearest suspended or unfit one."""
    return contacts.compute_exposure(
        read_latest_month(spark, data_dir, "estabelecimentos")
    )


def municipality_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score municipalities by PageRank over the edges from branches to their head offices."""
    return compute_hub_scores(read_latest_month(spark, data_dir, "estabelecimentos"))


def similar_company_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate legal names, such as misspellings, imitations or related companies."""
    companies = read_latest_month(spark, data_dir, "empresas")
    return find_similar_names(
        companies.select(tidy_name("razao_social").alias("name")), threshold
    )


def resolve_business_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each establishment to its resolved business across registrations."""
    return resolve_identities(
        *read_tables(spark, data_dir, "estabelecimentos", "empresas")
    )


def screen_pending_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending filing as a new, known or already filed business."""
    return filings.screen_filings(*read_tables(spark, data_dir, *_FILING_INPUT_TABLES))


def identity_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manual review decision with the resolver's result for each reviewed pair."""
    identities = filings.resolve_identities_with_filings(
        *read_tables(spark, data_dir, *_FILING_INPUT_TABLES)
    )
    return filings.compare_with_reviews(
        identities, read_table(spark, data_dir, "identity_reviews")
    )
