"""Score municipalities as business hubs using weighted edges from branch to head-office locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadmill.functions.fields import is_head_office
from leadmill.operators.graph import page_rank
from leadmill.operators.records import filter_active
from leadmill.schemas import COMPANY_ID_COLUMN, IDENTIFIER_COLUMNS


def compute_hub_scores(establishments: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each municipality's PageRank in the branch-to-head-office graph, without self-loops.

    Companies are deduplicated per municipality, so even the largest contributes at most one row
    per municipality to the join.
    """
    active_establishments = filter_active(establishments).dropna(
        subset=[*IDENTIFIER_COLUMNS, "municipio"]
    )
    company_locations = active_establishments.select(
        COMPANY_ID_COLUMN, col("municipio").alias("source")
    ).distinct()
    head_offices = (
        active_establishments.filter(is_head_office())
        .groupBy(COMPANY_ID_COLUMN)
        .agg(F.max("municipio").alias("target"))
    )
    edges = (
        company_locations.join(head_offices, COMPANY_ID_COLUMN)
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    nodes = active_establishments.select(col("municipio").alias("node")).distinct()
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "municipio")
