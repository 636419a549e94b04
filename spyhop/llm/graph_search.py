"""Approximate nearest neighbour search using greedy beam search on a neighbour graph. Queries advance in lockstep."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spyhop.folders import Folder, scratch_scope
from spyhop.llm.arrays import (
    build_list_array,
    flatten_lists,
    list_parent_indices,
    positions_within_runs,
)
from spyhop.llm.neighbour_graph import (
    COMPONENTS_PER_BLOCK,
    NeighbourIndex,
    top_k_distinct_indices,
)
from spyhop.llm.runtime import (
    block_count,
    assign_block,
    eager_shuffle_cleanup,
    ship_package,
)
from spyhop.llm.vectors import select_top_k_hits, to_matrix, filter_valid_vectors
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, collect_aggregates, write_and_read

# Per-query search state: the nearest `nodes` found so far, their `distances`, their `expanded` flags, and the
# `frontier` of nodes to expand in the next hop.
_SEARCH_STATE_TYPES = {
    "nodes": "long",
    "distances": "double",
    "expanded": "boolean",
    "frontier": "long",
}

_COMPONENTS_PER_STEP = 250_000


def search_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int = 10, beam: int = 160
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id` and `score` (distance).

    Each query starts from `beam` fixed entry points, plus its own node if its id is in the index. It keeps the `beam`
    nearest nodes seen so far and expands the closest ones until all have been expanded. A wider beam improves recall.

    Self-matches by id are excluded. Ties are broken by the smaller id, and if there are fewer than `k` rows, all are
    returned. `queries` (`vec_id`, `embedding`) are validated in the same way as indexed vectors.
    """
    spark = queries.sparkSession
    ship_package(spark)
    beam = max(beam, k + 1)
    output_folder = Folder.scratch(spark, "neighbours") / "rows"
    with scratch_scope(), eager_shuffle_cleanup(spark):
        state = materialize(
            filter_valid_vectors(queries)
            .filter("norm > 0")
            .selectExpr("id AS query_id", "vector")
        )
        query_stats = collect_aggregates(
            state, rows=F.count("*"), width=F.max(F.size("vector"))
        )
        dim = max(index.width, query_stats.width or 1)
        num_blocks = block_count(
            spark,
            query_stats.rows,
            4,
            max(1, COMPONENTS_PER_BLOCK // (beam * index.degree * dim)),
        )

        candidates = _select_entry_points(index, state.select("query_id"), beam)
        state = state.withColumns(
            {
                name: F.array().cast(f"array<{dtype}>")
                for name, dtype in _SEARCH_STATE_TYPES.items()
            }
        )
        while True:
            state = materialize(
                _run_search_hop(state, candidates, index.graph, beam, dim, num_blocks)
            )
            frontier = state.select("query_id", F.explode("frontier").alias("node"))
            if frontier.isEmpty():
                break
            frontier_links = join_lookup(
                frontier, index.graph.select("node", "links"), "node"
            )
            candidates = frontier_links.select(
                "query_id", F.explode("links").alias("node")
            )
        return write_and_read(
            _expand_nodes_to_vectors(state, index.members, k), output_folder.location
        )


def _select_entry_points(
    index: NeighbourIndex, queries: DataFrame, num_entry_points: int
) -> DataFrame:
    fixed_nodes = [
        row.node
        for row in index.graph.select("node")
        .orderBy(F.xxhash64("node"))
        .take(num_entry_points)
    ]
    query_nodes = queries.join(
        index.members.withColumnRenamed("vec_id", "query_id"), "query_id"
    )
    return queries.withColumn(
        "node", F.explode(F.lit(np.array(fixed_nodes, np.int64)))
    ).unionByName(query_nodes)


def _run_search_hop(
    state: DataFrame,
    candidates: DataFrame,
    graph: DataFrame,
    beam: int,
    dim: int,
    num_blocks: int,
) -> DataFrame:
    """Advance all queries by one hop. Each node's vector is shuffled only once per query block that visits it."""
    grouped_candidates = candidates.groupBy(
        assign_block("query_id", num_blocks).alias("block"), "node"
    )
    candidate_vectors = join_lookup(
        grouped_candidates.agg(F.collect_set("query_id").alias("visitors")),
        graph.drop("links"),
        "node",
    )
    grouped_queries = state.withColumn(
        "block", assign_block("query_id", num_blocks)
    ).groupBy("block")
    return grouped_queries.cogroup(candidate_vectors.groupBy("block")).applyInArrow(
        lambda query_block, candidate_block: _update_beams(
            query_block, candidate_block, beam, dim
        ),
        state.schema.simpleString(),
    )


def _update_beams(
    queries: pa.Table, candidates: pa.Table, beam: int, dim: int
) -> pa.Table:
    queries = queries.sort_by("query_id")
    query_matrix = to_matrix(queries["vector"], dim)
    candidate_matrix = to_matrix(candidates["vector"], dim)
    query_idx = np.searchsorted(
        queries["query_id"].to_numpy(), flatten_lists(candidates["visitors"])
    )
    candidate_idx = list_parent_indices(candidates["visitors"])
    new_distances = np.empty(len(candidate_idx))
    chunk_size = max(1, _COMPONENTS_PER_STEP // dim)
    for start in range(0, len(candidate_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        new_distances[chunk] = np.linalg.norm(
            query_matrix[query_idx[chunk]] - candidate_matrix[candidate_idx[chunk]],
            axis=1,
        )

    query_rows = np.concatenate([list_parent_indices(queries["nodes"]), query_idx])
    nodes = np.concatenate(
        [flatten_lists(queries["nodes"]), candidates["node"].to_numpy()[candidate_idx]]
    )
    distances = np.concatenate([flatten_lists(queries["distances"]), new_distances])
    expanded = np.concatenate(
        [flatten_lists(queries["expanded"]), np.zeros(len(candidate_idx), bool)]
    )
    # (distance, node) is a total order, so a node evicted from the beam never re-enters it and the search terminates.
    beam_idx = top_k_distinct_indices(query_rows, nodes, distances, len(nodes))
    beam_idx = beam_idx[
        np.lexsort((nodes[beam_idx], distances[beam_idx], query_rows[beam_idx]))
    ]
    beam_idx = beam_idx[positions_within_runs(query_rows[beam_idx]) < beam]
    unexpanded_idx = beam_idx[~expanded[beam_idx]]
    frontier_idx = unexpanded_idx[
        positions_within_runs(query_rows[unexpanded_idx]) < (beam + 1) // 2
    ]
    expanded[frontier_idx] = True

    def group_by_query(values: np.ndarray, indices: np.ndarray) -> pa.Array:
        return build_list_array(
            values[indices], np.bincount(query_rows[indices], minlength=len(queries))
        )

    state_columns = [
        group_by_query(nodes, beam_idx),
        group_by_query(distances, beam_idx),
        group_by_query(expanded, beam_idx),
        group_by_query(nodes, frontier_idx),
    ]
    return pa.table(
        {
            "query_id": queries["query_id"],
            "vector": queries["vector"],
            **dict(zip(_SEARCH_STATE_TYPES, state_columns)),
        }
    )


def _expand_nodes_to_vectors(state: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Map nodes to vector ids and return the top `k`. Among duplicates, only the `k` + 1 smallest ids can qualify."""
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    top_members = members.withColumn("place", member_rank).filter(
        F.col("place") <= k + 1
    )
    node_hits = state.select(
        "query_id", F.inline(F.arrays_zip("nodes", "distances")).alias("node", "score")
    )
    return select_top_k_hits(
        join_lookup(node_hits, top_members, "node").filter("vec_id != query_id"),
        F.col("score"),
        k,
    )
