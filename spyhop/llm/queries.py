"""Queries that run each corpus operator with its standard settings on a full table in a data directory."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spyhop.llm.chat import format_conversations, parse_turns, unescape
from spyhop.llm.extraction import extract_main_text
from spyhop.llm.graph_search import search_neighbours
from spyhop.llm.inner_product import quantize, find_top_inner_products
from spyhop.llm.jaccard import cluster_near_duplicates
from spyhop.llm.kneser_ney import score_documents, train_language_model
from spyhop.llm.language import identify_languages, train_language_profiles
from spyhop.llm.mixing import (
    DIMENSIONS,
    calibrate_mixture,
    add_token_counts_and_topics,
    sample_mixture,
)
from spyhop.llm.neighbour_graph import build_neighbour_index
from spyhop.llm.packing import tokenize_and_split, pack_pieces
from spyhop.llm.pii import find_personal_data
from spyhop.llm.pii_rules import RULE_KINDS
from spyhop.operators.lineage import materialize

_CHAT_DIGEST_FIELDS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on the corpus, holding out a fifth of it."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(1, folds=5)
    )
    model = train_language_model(documents.where("NOT held_out"))
    scored = score_documents(documents, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("embedding"))
    return find_top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic, returning each document's probability and draw."""
    annotated = add_token_counts_and_topics(
        read_corpus_table(spark, data_dir, "documents")
    )
    documents = materialize(annotated.select("doc_id", *DIMENSIONS, "n_tokens"))
    return sample_mixture(documents, calibrate_mixture(documents))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and the text in its loss spans."""
    windows = format_conversations(turns).select(
        "conv_id", "first_turn", "repeated_turns", "text", "loss_spans"
    )
    schema = StructType(
        [windows.schema["conv_id"], *StructType.fromDDL(_CHAT_DIGEST_FIELDS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["conv_id"],
        )
        for digests in batched(
            (_compute_chat_digest(*conversation) for conversation in conversations),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(digests), arrow_schema)

    return (
        windows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(compute_digests, schema)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the labels of three quarters of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(2, folds=4)
    )
    predictions = identify_languages(
        documents, train_language_profiles(documents.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th embedding by searching the neighbour graph."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_neighbours(
        build_neighbour_index(embeddings), embeddings.where("vec_id % 100 = 0"), k=10
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts by kind, a hash of those spans, and a serialized list of all spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans_by_kind(*RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _is_held_out(fold: int, folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _compute_chat_digest(conv_id: object, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for window in windows:
        turns = parse_turns(window["text"])[window["repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(window["text"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
