"""Exact top-k maximum inner product search with pruning (based on Li, Chan, Yiu and Mamoulis, 2017).

Candidates are scanned in descending norm order, so a query terminates early once no remaining norm is large enough
to beat its k-th score. After an SVD rotation, most other pairs are pruned by an upper bound: the inner product of the
leading components plus the Cauchy-Schwarz bound on the residual. Exact inner products are computed only for the
remaining pairs, using the original vectors.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spyhop.llm.arrays import positions_within_runs
from spyhop.llm.runtime import block_count, assign_block, ship_package
from spyhop.llm.vectors import select_top_k_hits, to_matrix, filter_valid_vectors
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, collect_aggregates
from spyhop.operators.ranking import with_row_number

# Inner products of integer vectors up to this norm do not overflow int64.
MAX_INTEGER_NORM = 3e9

_COMPONENTS_PER_BLOCK = 2_000_000
_MIN_BLOCK_SIZE = 256
_PAIRS_PER_TILE = 2_000_000

# Keep enough leading components to cover this fraction of the sum of squared singular values.
_LEADING_ENERGY_RATIO = 0.9

# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(`scale` * x). Non-finite or out-of-range values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) <= MAX_INTEGER_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Self-matches by id are excluded. Ties are
    broken by the smaller id, and if there are fewer than `k` candidates, all are returned. Scores are exact integers
    if both inputs hold integer vectors, and doubles otherwise.

    A row is dropped if its id or vector is null, if any component is null or non-finite, or, for integer inputs, if
    its norm exceeds `MAX_INTEGER_NORM`. Vectors with fewer dimensions, including empty ones, are zero-padded.
    Duplicate ids keep the greatest vector. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    ship_package(spark)
    valid_dfs = [filter_valid_vectors(queries), filter_valid_vectors(candidates)]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in valid_dfs
    )
    queries, candidates = (
        df.filter(F.col("norm") <= MAX_INTEGER_NORM) if is_integral else df
        for df in valid_dfs
    )
    queries, candidates = materialize(queries), with_row_number(
        candidates, [F.desc("norm"), "id"], "place"
    )

    shapes = [
        collect_aggregates(df, rows=F.count("*"), width=F.max(F.size("vector")))
        for df in (queries, candidates)
    ]
    dim = max(shape.width or 1 for shape in shapes)
    max_block_size = max(_COMPONENTS_PER_BLOCK // dim, _MIN_BLOCK_SIZE)
    num_groups, num_blocks = (
        block_count(spark, shape.rows, _MIN_BLOCK_SIZE, max_block_size)
        for shape in shapes
    )
    queries = queries.withColumn("group", assign_block("id", num_groups))
    candidates = candidates.withColumn(
        "block", F.expr(f"(place - 1) DIV {max(1, ceil(shapes[1].rows / num_blocks))}")
    )

    def search_blocks(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        candidate_df = candidate_df.withColumn(
            "group", F.explode(F.expr(f"sequence(0L, {num_groups - 1}L)"))
        )
        cogrouped = query_df.groupBy("group", "block").cogroup(
            candidate_df.groupBy("group", "block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _search_block(
                left, right, k, dim, np.int64 if is_integral else np.float64
            ),
            f"query_id long, vec_id long, score {'long' if is_integral else 'double'}",
        )

    # Search the highest-norm block first. Each query's k-th score is its pruning threshold (`floor`) for later blocks.
    first_pass_queries = queries.withColumns(
        {"block": F.lit(0).cast("long"), "floor": F.lit(-np.inf)}
    )
    hits = materialize(
        search_blocks(first_pass_queries, candidates.filter("block = 0"))
    )
    if num_blocks > 1:
        threshold = F.when(F.count("*") >= k, F.min("score").cast("double"))
        thresholds = hits.groupBy(F.col("query_id").alias("id")).agg(
            threshold.alias("floor")
        )
        second_pass_queries = queries.join(thresholds, "id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(-np.inf))
        )
        second_pass_queries = second_pass_queries.withColumn(
            "block", F.explode(F.expr(f"sequence(1L, {num_blocks - 1}L)"))
        )
        max_norms = materialize(
            candidates.groupBy("block").agg(F.max("norm").alias("longest"))
        )
        active_queries = join_lookup(second_pass_queries, max_norms, "block").filter(
            f"norm * longest * {1 + _BOUND_TOLERANCE}D >= floor"
        )
        hits = hits.unionByName(
            search_blocks(active_queries, candidates.filter("block > 0"))
        )
    return select_top_k_hits(hits, F.desc("score"), k)


def compute_upper_bound_vectors(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return reduced-dimension vectors whose inner products are upper bounds on the exact ones.

    Each holds the leading components in the SVD basis of `candidates`, the residual norm, and a rounding slack term.
    """
    candidates = candidates.astype(np.float64)
    basis, energy, _ = np.linalg.svd(candidates.T @ candidates, hermitian=True)
    num_leading = (
        np.searchsorted(np.cumsum(energy), _LEADING_ENERGY_RATIO * energy.sum()) + 1
    )

    def reduce_dimensions(vectors: np.ndarray) -> np.ndarray:
        rotated = vectors @ basis
        residual = np.linalg.norm(rotated[:, num_leading:], axis=1)
        slack = np.linalg.norm(rotated, axis=1) * _BOUND_TOLERANCE**0.5
        return np.column_stack([rotated[:, :num_leading], residual, slack])

    return reduce_dimensions(queries), reduce_dimensions(candidates)


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, dim: int, dtype: type
) -> pa.Table:
    """Return each query's top `k` candidates in one block, excluding scores below its `floor` threshold."""
    candidates = candidates.sort_by("place")
    query_matrix = to_matrix(queries["vector"], dim, dtype)
    candidate_matrix = to_matrix(candidates["vector"], dim, dtype)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_norms = queries["norm"].to_numpy() * (1 + _BOUND_TOLERANCE)
    candidate_norms = candidates["norm"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    query_bounds, candidate_bounds = compute_upper_bound_vectors(
        query_matrix, candidate_matrix
    )

    top_hits = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)]
    start = 0
    while start < len(candidate_ids) and len(
        active_idx := np.flatnonzero(query_norms * candidate_norms[start] >= thresholds)
    ):
        end = start + min(max(start, 2 * k), max(1, _PAIRS_PER_TILE // len(active_idx)))
        query_idx, candidate_idx = np.nonzero(
            query_bounds[active_idx] @ candidate_bounds[start:end].T
            >= thresholds[active_idx, None]
        )
        query_idx, candidate_idx = active_idx[query_idx], candidate_idx + start
        scores = _compute_exact_products(
            query_matrix, candidate_matrix, query_idx, candidate_idx
        )
        is_hit = (scores >= thresholds[query_idx]) & (
            query_ids[query_idx] != candidate_ids[candidate_idx]
        )
        query_idx, hit_ids, scores = (
            np.concatenate([old, new[is_hit]])
            for old, new in zip(
                top_hits, (query_idx, candidate_ids[candidate_idx], scores)
            )
        )
        order = np.lexsort((hit_ids, -scores, query_idx))
        ranks = positions_within_runs(query_idx[order])
        thresholds[query_idx[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        top_hits = [column[order[ranks < k]] for column in (query_idx, hit_ids, scores)]
        start = end
    return pa.table(
        {
            "query_id": query_ids[top_hits[0]],
            "vec_id": top_hits[1],
            "score": top_hits[2],
        }
    )


def _compute_exact_products(
    query_matrix: np.ndarray,
    candidate_matrix: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_idx), query_matrix.dtype)
    chunk_size = max(1, _PAIRS_PER_TILE // query_matrix.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (
            query_matrix[query_idx[chunk]] * candidate_matrix[candidate_idx[chunk]]
        ).sum(axis=1)
    return scores
