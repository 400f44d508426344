"""Historical reports over the lead history and release tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadmill.history import changes, lifecycle, trends
from leadmill.sources.tables import read_latest_month, read_table


def lead_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads added, removed and changed between consecutive snapshots."""
    return changes.build_change_feed(read_table(spark, data_dir, "lead_history"))


def lead_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the snapshots into SCD Type 2 validity ranges, one row per lead version."""
    return changes.build_validity_ranges(read_table(spark, data_dir, "lead_history"))


def new_leads_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads first seen in the latest snapshot, flagged as new companies or new branches."""
    return changes.find_new_leads(read_table(spark, data_dir, "lead_history"))


def lead_churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's monthly change in leads into additions, removals and relocations."""
    return trends.compute_churn_by_state(read_table(spark, data_dir, "lead_history"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead retention by first-seen month and size class."""
    return trends.compute_cohort_retention(read_table(spark, data_dir, "lead_history"))


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lead relocations between municipalities."""
    return trends.count_relocations(read_table(spark, data_dir, "lead_history"))


def fastest_growing_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten activities that gained the most leads in each state."""
    return trends.rank_activities_by_growth(read_table(spark, data_dir, "lead_history"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishment transitions between registration statuses."""
    return lifecycle.count_status_transitions(
        read_table(spark, data_dir, "estabelecimentos")
    )


def late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments that first appear in a later release than their opening date implies."""
    return lifecycle.find_late_arrivals(read_table(spark, data_dir, "estabelecimentos"))


def survival_by_activity(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 5, 1)
) -> DataFrame:
    """Compute establishment survival curves by activity division."""
    return lifecycle.compute_survival_curves(
        read_latest_month(spark, data_dir, "estabelecimentos"), as_of
    )


def successor_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active establishments that opened at an address where another had recently closed."""
    return lifecycle.find_successors(
        read_latest_month(spark, data_dir, "estabelecimentos")
    )
