"""Community detection by a parallel form of the Louvain method (Blondel et al., J. Stat. Mech. 2008)."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.operators.graphs.adjacency import Adjacency
from spyhop.operators.graphs.components import connected_components
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, collect_aggregates

logger = logging.getLogger(__name__)

# A level is contracted once an iteration adds less than this fraction of the level's modularity gain so far.
# Optimization then continues at the next level.
_MIN_MODULARITY_GAIN = 0.02

# Nodes move synchronously, so two neighbours could swap communities forever. To prevent this, moves towards the
# heavier community are always applied, and other moves only with this probability.
_DOWNHILL_PROBABILITY = 0.4


def find_communities(nodes_df: DataFrame, arcs_df: DataFrame) -> DataFrame:
    """Assign each node a high-modularity `community`, treating (`src`, `dst`, integer `weight`) arcs as undirected.

    Nodes move to the neighbouring community with the best modularity gain, then communities are contracted into
    nodes and the process repeats until a level merges nothing. Every community is connected and is labelled with its
    smallest node id. Scores are integers and sampling is hash-based, so the result is deterministic.
    """
    edges_df = original_edges_df = _merge_parallel_arcs(
        arcs_df.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )
    strengths_df = materialize(
        edges_df.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
    )
    (total_weight,) = collect_aggregates(strengths_df, weight=F.sum("strength"))

    assignments_df = strengths_df.selectExpr("node", "node AS community")
    while not edges_df.isEmpty():
        with Adjacency(edges_df) as adjacency:
            level_df, gain = _move_nodes(adjacency, strengths_df, total_weight)
        logger.info("another level added %.4f to modularity", gain)
        if gain <= 0:
            break
        assignments_df = _relabel(assignments_df, level_df, "community")
        strengths_df = level_df.groupBy(F.col("community").alias("node")).agg(
            F.sum("strength").alias("strength")
        )
        edges_df = _merge_parallel_arcs(
            _relabel(_relabel(edges_df, level_df, "src"), level_df, "dst")
        )

    # A community becomes disconnected when a bridging node leaves it. Splitting it can only increase modularity.
    assignments_df = materialize(assignments_df)
    endpoints_df = original_edges_df.selectExpr(
        "src", "dst", "src AS src_home", "dst AS dst_home"
    ).filter("src < dst")
    internal_edges_df = _relabel(
        _relabel(endpoints_df, assignments_df, "src_home"), assignments_df, "dst_home"
    ).filter("src_home = dst_home")
    return connected_components(nodes_df, internal_edges_df).withColumnRenamed(
        "component", "community"
    )


def _merge_parallel_arcs(arcs_df: DataFrame) -> DataFrame:
    return materialize(
        arcs_df.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _relabel(df: DataFrame, assignments_df: DataFrame, column: str) -> DataFrame:
    """Replace the node in `column` with its community."""
    lookup_df = assignments_df.selectExpr(f"node AS {column}", "community AS _home")
    return (
        join_lookup(df, lookup_df, column)
        .withColumn(column, F.col("_home"))
        .drop("_home")
    )


def _move_nodes(
    adjacency: Adjacency, strengths_df: DataFrame, total_weight: int
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities. Return the best assignment and its modularity gain."""
    assignments_df = strengths_df.withColumn("community", F.col("node"))
    best_df, best_score, retries = None, 0, 0
    for iteration in count():
        scored_df = materialize(
            _score_candidate_moves(adjacency, assignments_df, total_weight)
        )
        max_gain_move = F.max(F.struct(F.expr("offered - held AS gain"), "node"))
        scores = collect_aggregates(
            scored_df, held=F.sum("held"), keenest=max_gain_move
        )
        is_stalled = best_df is not None and float(scores.held) <= float(best_score) * (
            1 + _MIN_MODULARITY_GAIN
        )
        if best_df is None or scores.held > best_score:
            best_df = scored_df
            best_score = scores.held
            best_move = scores.keenest
        if best_move.gain <= 0 or (is_stalled and best_score > 0):
            return best_df, float(best_score) / total_weight**2

        # If moves cancel out, retry with half as many, down to the single best move, whose gain is guaranteed.
        retries += is_stalled
        move_probability = (
            f"IF(uphill, 1, {_DOWNHILL_PROBABILITY if iteration else 0}) / {2**retries}"
        )
        should_move = F.expr(
            f"pmod(xxhash64({iteration}, node), 1000) + 1 <= 1000 * {move_probability}"
        ) | (F.col("node") == best_move.node)
        community = F.when(should_move, F.col("target")).otherwise(F.col("community"))
        assignments_df = best_df.select(
            "node", "strength", community.alias("community")
        )


def _score_candidate_moves(
    adjacency: Adjacency, assignments_df: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's current score (`held`), best candidate community (`target`) and score there (`offered`).

    A score is the modularity that the node adds by belonging to a community, times the squared total weight.
    """
    neighbour_weights_df = (
        adjacency.send(assignments_df.selectExpr("node", "community AS option"))
        .selectExpr("dst AS node", "option", "weight")
        .union(assignments_df.selectExpr("node", "community", "0L"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("tie"))
    )
    community_strengths_df = assignments_df.groupBy(
        F.col("community").alias("option")
    ).agg(F.sum("strength").alias("mass"))
    score_expr = f"""
        cast(tie AS decimal(16,0)) * {total_weight}L
        - cast(strength AS decimal(16,0)) * (mass - IF(option = community, strength, 0))
    """
    return (
        join_lookup(
            join_lookup(neighbour_weights_df, community_strengths_df, "option"),
            assignments_df,
            "node",
        )
        .selectExpr(
            "node",
            "strength",
            "community",
            f"struct({score_expr} AS score, option = community AS is_own, xxhash64(option) AS lot, option, mass) AS choice",
        )
        .groupBy("node", "strength", "community")
        .agg(
            F.max("choice").alias("best"),
            F.expr("max(choice) FILTER (WHERE choice.is_own) AS own"),
        )
        .selectExpr(
            "node",
            "strength",
            "community",
            "own.score AS held",
            "best.score AS offered",
            "best.option AS target",
            "best.mass > own.mass OR (best.mass = own.mass AND best.lot > own.lot) AS uphill",
        )
    )
