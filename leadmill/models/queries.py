"""Queries that train and apply the models using the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.models.closure import backtest
from leadmill.models.lookalikes import rank_lookalikes
from leadmill.models.naming import predict_divisions
from leadmill.models.suggestions import suggest_with_holdout
from leadmill.models.territories import cluster_municipalities
from leadmill.sources.tables import read_latest_month, read_tables


def closure_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's closure risk as of two releases ago, with the observed outcome."""
    return backtest(*read_tables(spark, data_dir, "estabelecimentos", "empresas"))


def activity_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict divisions from names in the latest snapshot to flag potentially miscoded leads."""
    return predict_divisions(read_latest_month(spark, data_dir, "lead_history"))


def municipality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into six clusters of similar markets for territory planning."""
    return cluster_municipalities(read_latest_month(spark, data_dir, "lead_history"))


def suggest_secondary_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five undeclared activities per establishment, with a held-out code for evaluation."""
    return suggest_with_holdout(read_latest_month(spark, data_dir, "estabelecimentos"))


def lookalike_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leads in the latest snapshot by similarity to those that users have looked up."""
    return rank_lookalikes(
        *read_tables(spark, data_dir, "lead_history", "lead_requests")
    )
