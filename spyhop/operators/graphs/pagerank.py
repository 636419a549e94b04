"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.operators.graphs.adjacency import Adjacency
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize

# Virtual node that holds the base score shared by all real nodes.
_TELEPORT_NODE = -1

_CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s `score` over directed (`src`, `dst`, `weight`) edges.

    Node IDs must be non-negative integers. Scores start uniform and are updated for a fixed number of iterations.
    In each, every node distributes the fraction `damping` of its score over its outgoing edges in proportion to
    their weights. The remainder, including the entire score of dangling nodes, is spread evenly over all nodes.
    This base score is modelled as a virtual teleport node, so an iteration is one join and one aggregation, with
    no total to collect on the driver in between.
    """
    node_count = max(nodes.count(), 1)

    def build_teleport_row(mass: float) -> DataFrame:
        return (
            nodes.sparkSession.range(_TELEPORT_NODE, 0, 1, 1)
            .toDF("node")
            .withColumn("held", F.lit(mass / node_count))
        )

    state = build_teleport_row(1)
    restart = build_teleport_row(1 - damping)
    with Adjacency(_build_transitions(nodes, edges, node_count, damping)) as adjacency:
        for iteration in range(1, iterations + 1):
            contributions = adjacency.send(state).selectExpr(
                "dst AS node", "held * share AS held"
            )
            state = (
                contributions.union(restart)
                .groupBy("node")
                .agg(F.sum("held").alias("held"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                state = materialize(state)

    base_score = state.filter(F.col("node") == _TELEPORT_NODE).first()["held"]
    return nodes.join(state, "node", "left").select(
        "node", (F.coalesce("held", F.lit(0)) + base_score).alias("score")
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition matrix, where `share` is the fraction of `src`'s score sent to `dst` per iteration."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    edge_transitions = join_lookup(edges, out_weights, "src").select(
        "src", "dst", F.expr("weight / outflow") * damping
    )
    dangling_nodes = nodes.selectExpr("node AS src").join(out_weights, "src", "anti")
    dangling_transitions = dangling_nodes.select(
        "src", F.lit(_TELEPORT_NODE), F.lit(damping / node_count)
    )
    node_transitions = materialize(
        edge_transitions.union(dangling_transitions).toDF("src", "dst", "share")
    )
    # Every node has the base score, so the teleport node propagates it along all edges at once.
    teleport_transitions = (
        node_transitions.groupBy("dst")
        .agg(F.sum("share").alias("share"))
        .withColumn("src", F.lit(_TELEPORT_NODE))
    )
    return node_transitions.unionByName(materialize(teleport_transitions))
