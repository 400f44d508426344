"""Queries that run the operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    char_length,
    col,
    crc32,
    get,
    lit,
    size,
)

from leadmill.llm.forest import largest_inner_products
from leadmill.llm.hamming import nearest_codes, binarize_by_sign
from leadmill.llm.jaccard import JaccardJoin
from leadmill.llm.language import LanguageIdentifier
from leadmill.llm.language_model import LanguageModel
from leadmill.llm.licences import build_licence_catalogue, scan_licences
from leadmill.llm.mixing import Mixture, round_robin_weights
from leadmill.llm.packing import pack_sequences, make_turn
from leadmill.llm.templates import extract_main_text
from leadmill.llm.toxicity import ToxicityScorer
from leadmill.operators.evaluation import spread

TOXICITY_THRESHOLD = 0.7

_TOKENIZER_FILE = "word_bpe_49k.json"
_END_TOKEN_ID = 2
_QUERY_STRIDE = 20


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the placement of each piece."""
    return pack_documents(_read_parquet(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out for testing."""
    documents = _read_parquet(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = LanguageIdentifier.fit(documents.filter(~held_out)).identify("text")
    return spread(documents).select(
        "doc_id",
        held_out,
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def nearest_binary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance on sign bits."""
    vectors = _read_parquet(spark, data_dir, "embeddings")
    codes = vectors.select("vec_id", binarize_by_sign("embedding").alias("code"))
    return nearest_codes(codes, codes.filter(_is_query()), k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, holding out a third of labels."""
    documents = _read_parquet(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    scorer = ToxicityScorer.fit(
        documents, _read_parquet(spark, data_dir, "labels").filter(~held_out)
    )
    scored = spread(documents).select(
        "doc_id", held_out, scorer.judge("text").alias("judged")
    )
    nearest = get("judged.evidence", 0)
    return scored.select(
        "doc_id",
        "held_out",
        "judged.score",
        (col("judged.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text with the site template removed."""
    texts = extract_main_text(_read_parquet(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.75 on word 5-grams."""
    return JaccardJoin(_read_parquet(spark, data_dir, "documents")).components()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 neighbours with the largest inner product for every 20th embedding."""
    vectors = _read_parquet(spark, data_dir, "embeddings")
    return largest_inner_products(vectors, vectors.filter(_is_query()), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mixture."""
    return build_training_mixture().allocate(
        spread(_read_parquet(spark, data_dir, "documents"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences detected in each document as a comma-separated string."""
    scanned = scan_licences(
        _read_parquet(spark, data_dir, "documents"), build_licence_catalogue(spark)
    )
    return scanned.select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        size("licences").alias("n_licences"),
        "is_licence_text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability. A tenth of the documents are held out for testing."""
    documents = _read_parquet(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = LanguageModel(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def build_training_mixture() -> Mixture:
    """Build a corpus-sized mixture with round-robin source weights of 1, 2 and 3."""
    return Mixture(round_robin_weights(1, 2, 3), budget=1.0, most_epochs=3)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    pieces = pack_sequences(
        documents, array(make_turn("text")), tokenizer_path, _END_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def _read_parquet(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _is_query() -> Column:
    return col("vec_id") % _QUERY_STRIDE == 0
