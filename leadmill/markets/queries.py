"""Market report queries over the lead history and releases in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.markets import accounts, activities, campaigns, estimates, segments
from leadmill.sources.tables import read_latest_month, read_latest_release, read_table
from leadmill.storage.scratch import create_scratch_folder


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and contact coverage of each market per month, with subtotals."""
    return segments.compute_segment_sizes(read_table(spark, data_dir, "lead_history"))


def top_activities_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's top five activities with their location quotients."""
    return segments.find_top_activities(
        read_latest_month(spark, data_dir, "lead_history")
    )


def underserved_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's top three underserved activities relative to its size."""
    return segments.find_market_gaps(read_latest_month(spark, data_dir, "lead_history"))


def activity_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index active establishments by each of their declared activities."""
    return activities.build_search_index(
        read_latest_month(spark, data_dir, "estabelecimentos")
    )


def activity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of activities that establishments declare together."""
    return activities.find_related_activities(
        read_latest_month(spark, data_dir, "estabelecimentos")
    )


def company_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company with its footprint across states and municipalities."""
    return accounts.compute_company_footprints(*read_latest_release(spark, data_dir))


def capital_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the declared capital of active companies by head-office state and activity."""
    return accounts.aggregate_capital_by_head_office(
        *read_latest_release(spark, data_dir)
    )


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one recipient per usable e-mail address in the latest snapshot."""
    return campaigns.deduplicate_recipients(
        read_latest_month(spark, data_dir, "lead_history")
    )


def lead_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the e-mail and phone of each lead in the latest snapshot and pick the best channel."""
    return campaigns.classify_contacts(
        read_latest_month(spark, data_dir, "lead_history")
    )


def stratified_lead_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of the latest snapshot for a trial campaign."""
    return campaigns.stratified_sample(
        read_latest_month(spark, data_dir, "lead_history")
    )


def approx_companies_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and e-mail addresses per month, state and division."""
    return estimates.estimate_segment_reach(read_table(spark, data_dir, "lead_history"))


def approx_reach_across_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct leads per state for every range of months."""
    sketches = estimates.ReachSketches(
        spark, output or create_scratch_folder(spark, "reach")
    )
    sketches.update(read_table(spark, data_dir, "lead_history"))
    return sketches.all_ranges()


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of declared capital by legal form and size class."""
    return estimates.estimate_capital_quantiles(
        read_latest_month(spark, data_dir, "empresas")
    )


def approx_frequent_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent e-mail domains in each snapshot."""
    return estimates.estimate_frequent_domains(
        read_table(spark, data_dir, "lead_history")
    )
