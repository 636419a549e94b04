"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely also a neighbour. Each iteration joins every node's forward
and reverse neighbours with their vectors, compares them pairwise, and merges the candidates into the adjacency lists.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spyhop.folders import Folder, scratch_scope
from spyhop.llm.arrays import (
    build_list_array,
    flatten_lists,
    list_parent_indices,
    positions_within_runs,
    find_run_starts,
)
from spyhop.llm.runtime import (
    block_count,
    assign_block,
    eager_shuffle_cleanup,
    ship_package,
)
from spyhop.llm.vectors import to_matrix, filter_valid_vectors
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, collect_aggregates, write_and_read

# Approximate upper bound on the number of vector components sent to a task at once.
COMPONENTS_PER_BLOCK = 20_000_000

# Number of random neighbourhoods each node starts in. Each supplies an equal share of the node's initial neighbours.
_RANDOM_NEIGHBOURHOODS = 4

_COMPONENTS_PER_STEP = 250_000
_ADJACENCY_FIELDS = "neighbours array<long>, distances array<float>"


class NeighbourIndex(NamedTuple):
    """`graph` has one row per distinct vector (`node`, `vector`, `links`); `members` maps each `vec_id` to its `node`."""

    graph: DataFrame
    members: DataFrame
    width: int
    degree: int


def build_neighbour_index(
    vectors: DataFrame,
    degree: int = 32,
    max_iterations: int = 12,
    min_change: float = 0.05,
) -> NeighbourIndex:
    """Build a graph linking each of `vectors` (`vec_id`, `embedding`) to about `degree` neighbours by Euclidean distance.

    Iteration stops once the fraction of new edges is at most `min_change`. A node's `links` also include up to `degree`
    reverse neighbours and a few long-range edges, which keep separate clusters connected. Identical vectors are
    deduplicated into one node so that they cannot fill up the adjacency lists.

    Rows are dropped if the id or vector is null, the vector is empty or zero, or a component is null or not finite.
    Shorter vectors are zero-padded. For duplicate ids, the greatest vector is used.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = Folder.scratch(spark, "index")
    with scratch_scope(), eager_shuffle_cleanup(spark):
        valid_vectors = materialize(filter_valid_vectors(vectors).filter("norm > 0"))
        nodes = materialize(
            valid_vectors.groupBy("vector").agg(F.min("id").alias("node"))
        )
        members = join_lookup(valid_vectors, nodes, "vector").selectExpr(
            "id AS vec_id", "node"
        )
        shape = collect_aggregates(
            nodes, rows=F.count("*"), width=F.max(F.size("vector"))
        )
        width = shape.width or 1
        num_blocks = block_count(
            spark, shape.rows, 256, max(1, COMPONENTS_PER_BLOCK // (2 * degree * width))
        )

        empty_adjacency = {
            "neighbours": F.array().cast("array<long>"),
            "distances": F.array().cast("array<float>"),
        }
        random_neighbourhoods = _build_random_neighbourhoods(
            nodes, max(1, shape.rows // (2 * degree))
        )
        graph = initial_graph = materialize(
            _run_nn_descent_iteration(
                nodes.withColumns(empty_adjacency),
                random_neighbourhoods,
                degree,
                width,
                num_blocks,
            )
        )
        for seed in range(max_iterations):
            num_new_edges = (
                collect_aggregates(
                    graph, n=F.sum(F.size(F.array_remove("fresh", False)))
                ).n
                or 0
            )
            if num_new_edges <= min_change * shape.rows * degree:
                break
            graph = materialize(
                _run_nn_descent_iteration(
                    graph,
                    _build_neighbourhoods(graph, degree, seed),
                    degree,
                    width,
                    num_blocks,
                )
            )
        return NeighbourIndex(
            write_and_read(
                _add_search_links(graph, initial_graph, degree),
                (folder / "graph").location,
            ),
            write_and_read(members, (folder / "members").location),
            width,
            degree,
        )


def top_k_distinct_indices(
    sources: np.ndarray, targets: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's `k` nearest targets, by source and distance. Duplicate pairs keep the first."""
    targets = np.unique(targets, return_inverse=True)[1]
    pair_keys = sources.astype(np.int64) << 32 | targets
    order = np.argsort(pair_keys)
    indices = np.minimum.reduceat(order, find_run_starts(pair_keys[order]))
    # Non-negative floats sort in the same order as their bit patterns.
    indices = indices[
        np.argsort(
            sources[indices].astype(np.int64) << 32
            | _to_float32(distances[indices]).view(np.uint32)
        )
    ]
    return indices[positions_within_runs(sources[indices]) < k]


def _to_float32(distances: np.ndarray) -> np.ndarray:
    return np.minimum(distances, np.finfo(np.float32).max).astype(np.float32)


def _build_random_neighbourhoods(nodes: DataFrame, num_buckets: int) -> DataFrame:
    seeds = range(_RANDOM_NEIGHBOURHOODS)
    centres = (
        assign_block(F.xxhash64(F.lit(seed), "node"), num_buckets) + seed * num_buckets
        for seed in seeds
    )
    return nodes.select(
        F.explode(F.array(*centres)).alias("centre"), "node", F.lit(True).alias("fresh")
    )


def _arcs(graph: DataFrame) -> DataFrame:
    edges = F.inline(F.arrays_zip("neighbours", "distances", "fresh")).alias(
        "neighbour", "distance", "fresh"
    )
    return graph.select("node", edges)


def _limit_incoming_edges(graph: DataFrame, limit: int, *order_by) -> DataFrame:
    """Keep up to `limit` incoming edges per node. Spark also applies the limit before the shuffle, reducing hub skew."""
    rank = F.row_number().over(Window.partitionBy("neighbour").orderBy(*order_by))
    return _arcs(graph).withColumn("rank", rank).filter(F.col("rank") <= limit)


def _build_neighbourhoods(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return the members of each `centre`'s neighbourhood: itself, its neighbours and a sample of reverse neighbours."""
    forward_edges = _arcs(graph).selectExpr(
        "node AS centre", "neighbour AS node", "fresh"
    )
    reverse_edges = _limit_incoming_edges(
        graph, degree, F.desc("fresh"), F.xxhash64(F.lit(seed), "node", "neighbour")
    )
    self_edges = graph.selectExpr("node AS centre", "node", "false AS fresh")
    return forward_edges.unionByName(
        reverse_edges.selectExpr("neighbour AS centre", "node", "fresh")
    ).unionByName(self_edges)


def _run_nn_descent_iteration(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    degree: int,
    width: int,
    num_blocks: int,
) -> DataFrame:
    """Run one NN-descent iteration, shuffling a node's vector once per block of neighbourhoods that contains it."""
    memberships = neighbourhoods.groupBy(
        assign_block("centre", num_blocks).alias("block"), "node"
    )
    memberships = memberships.agg(
        F.collect_list(F.struct("centre", "fresh")).alias("seats")
    )
    radius = F.coalesce(F.get("distances", degree - 1), F.lit(np.inf))
    member_vectors = join_lookup(
        memberships, graph.select("node", "vector", radius.alias("radius")), "node"
    )
    candidates = member_vectors.groupBy("block").applyInArrow(
        lambda block: _run_local_join(block, degree, width),
        f"node long, {_ADJACENCY_FIELDS}",
    )
    current, candidates = (
        df.withColumn("home", assign_block("node", num_blocks)).groupBy("home")
        for df in (graph, candidates)
    )
    schema = f"node long, vector {graph.schema['vector'].dataType.simpleString()}, {_ADJACENCY_FIELDS}, fresh array<boolean>"
    return current.cogroup(candidates).applyInArrow(
        lambda nodes, block_candidates: _merge_candidate_neighbours(
            nodes, block_candidates, degree
        ),
        schema,
    )


def _build_member_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each neighbourhood's member indices into `block` as a row padded with -1, and a mask of the new members."""
    memberships = pc.list_flatten(block["seats"]).combine_chunks()
    centres = np.unique(memberships.field("centre").to_numpy(), return_inverse=True)[1]
    is_old = ~memberships.field("fresh").to_numpy(zero_copy_only=False)
    keys = np.sort(
        (centres * len(block) + list_parent_indices(block["seats"])) << 1 | is_old
    )
    keys = keys[find_run_starts(keys >> 1)]
    centres, node_indices = np.divmod(keys >> 1, len(block))
    columns = positions_within_runs(centres)
    members = np.full((centres[-1] + 1, columns.max() + 1), -1)
    is_new = np.zeros(members.shape, bool)
    members[centres, columns], is_new[centres, columns] = node_indices, keys & 1 == 0
    return members, is_new


def _run_local_join(block: pa.Table, degree: int, width: int) -> pa.Table:
    """Return each node's nearest candidates within its radius, from neighbourhood pairs with at least one new member."""
    block = block.sort_by("node")
    ids = block["node"].to_numpy()
    vectors = to_matrix(block["vector"], width)
    radii = block["radius"].to_numpy()
    all_members, all_is_new = _build_member_matrix(block)
    max_members = all_members.shape[1]
    k = min(max(1, degree // _RANDOM_NEIGHBOURHOODS), max_members)
    batch_size = max(1, _COMPONENTS_PER_STEP // (max_members * max(max_members, width)))
    candidates = []
    for start in range(0, len(all_members), batch_size):
        members = all_members[start : start + batch_size]
        is_new = all_is_new[start : start + batch_size]
        points = vectors[members] - vectors[members[:, :1]]
        squared_norms = np.where(
            members >= 0, np.einsum("nsd,nsd->ns", points, points), np.inf
        )
        squared_distances = points @ (-2 * points).transpose(0, 2, 1)
        squared_distances += squared_norms[:, :, None]
        squared_distances += squared_norms[:, None, :]
        np.putmask(
            squared_distances,
            ~(is_new[:, :, None] | is_new[:, None, :])
            | np.eye(max_members, dtype=bool),
            np.inf,
        )
        nearest = np.argpartition(squared_distances, k - 1)[:, :, :k]
        distances = np.sqrt(np.abs(np.take_along_axis(squared_distances, nearest, 2)))
        row, column, _ = within_radius = np.nonzero(
            distances < radii[members][:, :, None]
        )
        candidates.append(
            (
                members[row, column],
                members[row, nearest[within_radius]],
                _to_float32(distances[within_radius]),
            )
        )
    sources, targets, distances = map(np.concatenate, zip(*candidates))
    top_indices = top_k_distinct_indices(sources, targets, distances, degree)
    nodes, counts = np.unique(sources[top_indices], return_counts=True)
    adjacency = {
        "neighbours": build_list_array(ids[targets[top_indices]], counts),
        "distances": build_list_array(distances[top_indices], counts),
    }
    return pa.table({"node": ids[nodes], **adjacency})


def _merge_candidate_neighbours(
    nodes: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Keep each node's `degree` nearest current or candidate neighbours, marking newly added ones as `fresh`."""
    nodes = nodes.sort_by("node")
    current_sources = list_parent_indices(nodes["neighbours"])
    candidate_sources = np.searchsorted(
        nodes["node"].to_numpy(), candidates["node"].to_numpy()
    )[list_parent_indices(candidates["neighbours"])]
    sources = np.concatenate([current_sources, candidate_sources])
    neighbours, distances = (
        np.concatenate([flatten_lists(nodes[name]), flatten_lists(candidates[name])])
        for name in ("neighbours", "distances")
    )
    top_indices = top_k_distinct_indices(sources, neighbours, distances, degree)
    counts = np.bincount(sources[top_indices], minlength=len(nodes))
    adjacency = {
        "neighbours": neighbours[top_indices],
        "distances": distances[top_indices],
        "fresh": top_indices >= len(current_sources),
    }
    adjacency = {
        name: build_list_array(values, counts) for name, values in adjacency.items()
    }
    return pa.table({"node": nodes["node"], "vector": nodes["vector"], **adjacency})


def _add_search_links(
    graph: DataFrame, initial_graph: DataFrame, degree: int
) -> DataFrame:
    incoming_edges = _limit_incoming_edges(graph, degree, "distance", "node")
    reverse_links = (
        incoming_edges.groupBy("neighbour")
        .agg(F.collect_list("node").alias("reverse"))
        .toDF("node", "reverse")
    )
    long_range_links = initial_graph.select(
        "node", F.slice(F.reverse("neighbours"), 1, _RANDOM_NEIGHBOURHOODS).alias("far")
    )
    links = F.array_distinct(
        F.concat("neighbours", F.coalesce("reverse", F.array()), "far")
    )
    return (
        graph.join(long_range_links, "node")
        .join(reverse_links, "node", "left")
        .select("node", "vector", links.alias("links"))
    )
