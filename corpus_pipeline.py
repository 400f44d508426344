"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, then documents with no identifiable language, then near duplicates.
The remaining documents are resampled to the target source weights and packed into sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from leadmill.llm.jaccard import JaccardJoin
from leadmill.llm.language import LanguageIdentifier
from leadmill.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_documents,
    build_training_mixture,
)
from leadmill.llm.toxicity import ToxicityScorer
from leadmill.operators.evaluation import spread
from leadmill.storage.scratch import materialize

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score at or above the toxicity threshold.

    Documents with no words are kept. If there are no labels, all documents are kept.
    """
    scorer = ToxicityScorer.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return spread(docs).filter(scorer.judge("text")["score"] < TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified by a model trained on ``lang``.

    Text that is null or has no letters is dropped. Rows with a null ``lang`` are scored as usual.
    """
    prediction = LanguageIdentifier.fit(docs).identify("text")
    return spread(docs).filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster.

    Documents with no words form singleton clusters.
    """
    return JaccardJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the training mixture. Each appears zero to three times."""
    return build_training_mixture().resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, including repeats, into sequences and return each chunk's position."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
