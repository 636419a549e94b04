"""Training data pipeline: language filtering, near-deduplication, PII redaction, data mixing and sequence packing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes the session, the previous stage's output and the data directory. All but the last
return only the columns in `DOCUMENT_COLUMNS`. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spyhop.llm.jaccard import cluster_near_duplicates
from spyhop.llm.language import identify_languages, train_language_profiles
from spyhop.llm.mixing import (
    calibrate_mixture,
    add_token_counts_and_topics,
    sample_mixture,
)
from spyhop.llm.packing import tokenize_and_split, pack_pieces
from spyhop.llm.pii import find_personal_data, redact
from spyhop.llm.queries import read_corpus_table
from spyhop.operators.lineage import materialize
from spyhop.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the labelled languages, and fill in missing labels.

    Documents whose text is null or has no letters are dropped. If no document is labelled, all are dropped.
    """
    identified = identify_languages(docs, train_language_profiles(docs)).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and blank texts never count as duplicates. Rows are also deduplicated by id, and null ids are dropped.
    """
    canonical_ids = (
        cluster_near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    )
    canonical_docs = docs.select(*DOCUMENT_COLUMNS).join(
        canonical_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(*DOCUMENT_COLUMNS))
    )
    return (
        canonical_docs.withColumn("place", row_number).filter("place = 1").drop("place")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    redacted = find_personal_data(docs).withColumn(
        "text", redact(F.col("text"), F.col("spans"))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def rebalance_data_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample half of the tokens to rebalance sources, languages and topics. A null source or language is its own group."""
    annotated = materialize(add_token_counts_and_topics(docs.select(*DOCUMENT_COLUMNS)))
    return (
        sample_mixture(annotated, calibrate_mixture(annotated))
        .filter("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence. Null text is treated as empty."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", rebalance_data_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
