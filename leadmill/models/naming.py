"""Predict a lead's activity division from the tokens in its trade and legal names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    split,
    struct,
)

from leadmill.functions.fields import parse_activity_code, extract_division
from leadmill.functions.identifiers import extract_company_id
from leadmill.functions.text import plain_name
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

NUM_FOLDS = 5


def predict_divisions(leads: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the declared division, predicted division and confidence for leads with a trade name.

    The model is a decision list (Yarowsky, 1994): the token with the highest confidence sets the
    prediction. Every name also includes an empty token as a fallback to the most frequent division.
    Companies are hashed into folds and predictions are out-of-fold, which prevents a miscoded
    company's label from leaking into its own prediction.
    """
    tokens = split(plain_name(concat_ws(" ", "nome_fantasia", "razao_social")), " ")
    tokenized = leads.filter(col("nome_fantasia").isNotNull()).select(
        "cnpj",
        extract_division(parse_activity_code("cnae")).alias("declared_division"),
        pmod(F.hash(extract_company_id()), lit(num_folds)).alias("fold"),
        array_union(array(lit("")), coalesce(tokens, array())).alias("words"),
    )
    lead_tokens = (
        materialize(tokenized, "names")
        .withColumn("word", explode("words"))
        .drop("words")
    )
    rules = materialize(_fit_decision_rules(lead_tokens, num_folds), "name-rules")
    return (
        lookup_join(lead_tokens, rules, ["word", "fold"])
        .groupBy("cnpj", "declared_division")
        .agg(F.max("rule").alias("rule"))
        .select(
            "cnpj", "declared_division", "rule.predicted_division", "rule.confidence"
        )
    )


def _fit_decision_rules(lead_tokens: DataFrame, num_folds: int) -> DataFrame:
    """For each token and fold, select the division with the highest out-of-fold company count.

    Most tokens are unique to one company. They don't generalize, so they get no rule.
    """
    out_of_fold_counts = [count_if(col("fold") != fold) for fold in range(num_folds)]
    # Smoothing lowers the confidence of rare tokens that a few companies share by chance.
    confidence = (col("best.votes") - 0.5) / (col("all_votes") + 2)
    division = col("best.division")
    rule = struct(confidence.alias("confidence"), division.alias("predicted_division"))
    return (
        lead_tokens.filter(col("declared_division").isNotNull())
        .select(
            "word",
            col("declared_division").alias("division"),
            extract_company_id(),
            "fold",
        )
        .distinct()
        .groupBy("word", "division")
        .agg(array(out_of_fold_counts).alias("outside"))
        .select("word", "division", posexplode("outside").alias("fold", "votes"))
        .filter(col("votes") > 0)
        .groupBy("word", "fold")
        .agg(
            F.max(struct("votes", "division")).alias("best"),
            F.sum("votes").alias("all_votes"),
        )
        .filter((col("all_votes") > 1) | (col("word") == ""))
        .select("word", "fold", rule.alias("rule"))
    )
