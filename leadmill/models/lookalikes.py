"""Rank leads by similarity to those that users have looked up."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, max_by, regexp_replace, struct

from leadmill.functions.fields import extract_division
from leadmill.models.scorecard import Scorecard
from leadmill.operators.months import get_latest_month
from leadmill.operators.ranking import with_row_number
from leadmill.schemas import MONTH_COLUMN
from leadmill.serving.requests import LOOKUP_ROUTE
from leadmill.storage.scratch import materialize

FEATURE_COLUMNS = (
    "division",
    "cnae",
    "uf",
    "municipality",
    "porte_empresa",
    "natureza_juridica",
    "has_email",
    "has_phone",
)
_OUTPUT_COLUMNS = ("cnpj", "razao_social", "municipio_nome", "uf", "cnae")


def rank_lookalikes(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank all leads in the latest snapshot by lookalike score, with a ``was_looked_up`` flag.

    A scorecard is trained to separate looked-up (seed) leads from the rest. Each seed counts once
    regardless of its request count and uses its last known values if it has left the registry.
    ``resemblance`` ranges from 0 to 1, and ``top_trait`` is the feature that increases it most.
    """
    seed_ids = requests.filter(col("route") == LOOKUP_ROUTE).select(
        regexp_replace("cnpj", "[^0-9A-Za-z]+", "").alias("cnpj")
    )
    seed_ids = seed_ids.distinct()
    snapshots = history.withColumns(
        {
            "division": extract_division("cnae"),
            "municipality": concat("municipio_nome", lit("/"), "uf"),
            "has_email": col("email").isNotNull(),
            "has_phone": col("telefone").isNotNull(),
        }
    )
    seeds = (
        snapshots.join(seed_ids, "cnpj", "left_semi")
        .groupBy("cnpj")
        .agg(max_by(struct(*FEATURE_COLUMNS), MONTH_COLUMN).alias("latest"))
        .select("latest.*", lit(True).alias("is_seed"))
    )
    latest_leads = (
        snapshots.filter(col(MONTH_COLUMN) == get_latest_month(history))
        .join(seed_ids.withColumn("was_looked_up", lit(True)), "cnpj", "left")
        .fillna({"was_looked_up": False})
    )
    train_df = seeds.union(
        latest_leads.filter(~col("was_looked_up")).select(*FEATURE_COLUMNS, lit(False))
    )
    scored = Scorecard.fit(train_df, FEATURE_COLUMNS, "is_seed").score(latest_leads)
    resemblance = col("probability").alias("resemblance")
    scored = scored.select(*_OUTPUT_COLUMNS, "was_looked_up", resemblance, "top_trait")
    order_by = [-col("resemblance"), "cnpj"]
    return with_row_number(
        materialize(scored, "lookalikes"), [], order_by, "lookalike_rank"
    )
