"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` to `nodes`: the smallest `node` reachable over undirected (`src`, `dst`) edges.

    Each iteration maps every node to a leader, the node with the lowest priority value in its neighbourhood, and
    contracts the graph to the edges between leaders. The number of iterations is logarithmic in component size
    and does not depend on the diameter.
    """
    edges = materialize(_normalize_edges(edges))
    leader_maps = []
    while not edges.isEmpty():
        min_priority = F.least(
            _priority("src", len(leader_maps)), _priority("dst", len(leader_maps))
        )
        candidates = edges.select(
            F.explode(F.array("src", "dst")).alias("node"), min_priority.alias("offer")
        )
        leaders = materialize(
            candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
        )
        for endpoint in ("src", "dst"):
            joined = join_lookup(
                edges, leaders.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        edges = materialize(_normalize_edges(edges))
        leader_maps.append(leaders)
    if not leader_maps:
        return nodes.withColumn("component", F.col("node"))

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        resolved = join_lookup(
            leaders,
            labels.selectExpr("node AS leader", "leader AS final"),
            "leader",
            "left",
        )
        labels = resolved.selectExpr("node", "coalesce(final, leader) AS leader")
    labels = materialize(labels) if leader_maps else labels
    components = join_lookup(
        labels, labels.groupBy("leader").agg(F.min("node").alias("component")), "leader"
    )
    return nodes.join(components.drop("leader"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _priority(node_col: str, iteration: int) -> Column:
    """Return the sort key used to choose leaders.

    Ordering by node ID contracts stars and cliques immediately but converges slowly on a sorted chain, so every
    third iteration orders by hash instead.
    """
    rank = F.xxhash64(F.lit(iteration), node_col) if iteration % 3 == 2 else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))
