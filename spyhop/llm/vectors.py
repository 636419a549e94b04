"""Helpers for embedding tables, shared by both vector search implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.llm.arrays import flatten_lists


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `id`, `vector` and `norm` for the rows (`vec_id`, `embedding`) with a non-null id and a finite norm.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors_df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    valid_df = vectors_df.filter(F.col("id").isNotNull() & (squared_norm < 1e300))
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )


def to_matrix(
    vectors: pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `width` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == width).all():
        return (
            flatten_lists(vectors)
            .astype(dtype, copy=False)
            .reshape(len(vectors), width)
        )
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = flatten_lists(vectors)
    return matrix


def select_top_k_hits(hits_df: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top `k` hits (`query_id`, `vec_id`, `score`) with their `rank`. Ties go to the smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
