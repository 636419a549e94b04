"""Helpers for building small synthetic corpora and running reference SQL queries."""

import random
import re
import string
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, texts: list, clashing: tuple[str, ...] = ()
) -> DataFrame:
    """Create documents with IDs from 0, plus a dummy string column per `clashing` name to test name collisions."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumns(dict.fromkeys(clashing, F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def random_words(
    rng: random.Random, count: int, vocabulary_size: int = 5000
) -> list[str]:
    return [f"w{int(vocabulary_size ** rng.random())}" for _ in range(count)]


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(
            (files("spyhop.llm") / "sql" / f"{query_name}.sql").read_text(
                encoding="utf-8"
            )
        )
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
