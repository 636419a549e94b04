"""Multi-source breadth-first search over a bipartite graph of nodes and groups."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.folders import Folder
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, write_and_read


def find_nearest_sources(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each reachable `node` with its minimum `hops` to `sources` and the smallest `source` at that distance.

    Two nodes are one hop apart if they share a group in `memberships` (`node`, `group`). The search traverses
    from node to group to node, so a group of any size costs one row per member and is never expanded into pairs.
    Visited groups are pruned periodically.
    """
    shared_groups = (
        memberships.groupBy("group")
        .agg(F.expr("min(node) != max(node) AS is_shared"))
        .filter("is_shared")
    )
    memberships = materialize(
        join_lookup(memberships, shared_groups, "group", "semi").distinct()
    )

    levels_path = Folder.scratch(sources.sparkSession, "levels").location
    recent_levels = [
        write_and_read(
            sources.selectExpr("node", "0 AS hops", "node AS source").distinct(),
            f"{levels_path}/0",
        )
    ]
    levels_reader = sources.sparkSession.read.schema(recent_levels[0].schema).option(
        "recursiveFileLookup", True
    )
    for hops in count(1):
        if recent_levels[-1].isEmpty():
            return levels_reader.parquet(levels_path)
        if hops >= 4 and hops.bit_count() == 1:
            visited = join_lookup(
                memberships,
                levels_reader.parquet(levels_path).filter(F.col("hops") < hops - 1),
                "node",
            )
            memberships = materialize(
                join_lookup(
                    memberships, visited.select("group").distinct(), "group", "anti"
                )
            )
        groups = (
            join_lookup(memberships, recent_levels[-1], "node")
            .groupBy("group")
            .agg(F.min("source").alias("source"))
        )
        candidates = join_lookup(memberships, groups, "group").select(
            "node", F.lit(hops).alias("hops"), "source"
        )
        # The graph is undirected, so any visited neighbour of the frontier is in one of the last two levels.
        frontier = (
            reduce(DataFrame.union, recent_levels, candidates)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("source").alias("source"))
            .filter(F.col("hops") == hops)
        )
        recent_levels = [
            recent_levels[-1],
            write_and_read(frontier, f"{levels_path}/{hops}"),
        ]
