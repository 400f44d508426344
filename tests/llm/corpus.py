"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names used internally by the operators, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "size count key score start length label token row digest chunk document origin quality range "
    "toxic host template point rank distance turns lines part epochs text_id shard block width"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    return with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def generate_text(
    seed: int, num_words: int, syllables: str = "ba do ki lu me na po ri su te"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def read(directory: str | Path, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{directory}/{table_name}.parquet")


def run_sql(statement: str, **tables) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df)
    return connection.execute(statement).fetchall()
