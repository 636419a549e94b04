"""Detect groups of parties that repeatedly co-occur, without generating all pairs within a cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.operators.encounters import HOT_GROUP_SIZE, find_repeated_cooccurrences
from spyhop.operators.graphs.components import connected_components
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.sets import group_identical_sets

_PAIR_COLUMNS = ["src", "dst"]
_CLUSTER_PAIR_COLUMNS = ["src_fleet", "dst_fleet"]


def find_lockstep_groups(
    events: DataFrame,
    venue_col: str,
    detail_cols: Sequence[str],
    min_venues: int,
    hot_group_size: int = HOT_GROUP_SIZE,
) -> DataFrame:
    """Return each linked `party` with its `group`, the group's `size` and the party's number of `links`.

    Two parties are linked if they share a join key (`venue_col` plus `detail_cols`) in at least `min_venues`
    venues. A group is a connected component of these links, identified by its smallest party.

    A key is hot if more than `hot_group_size` parties share it. Parties with the same set of hot keys form a
    cluster (the `fleet` columns), regardless of their other keys. Links established by hot keys alone are found
    and counted between clusters. Individual parties are paired only on the remaining cold keys, which yields fewer
    than `hot_group_size` pairs per event. The result is exact.
    """
    join_keys = [venue_col, *detail_cols]
    events = events.select("party", *join_keys).dropna().distinct()
    party_counts = (
        events.groupBy(*join_keys)
        .agg(F.count("*").alias("parties"))
        .filter("parties > 1")
    )
    events = materialize(join_lookup(events, party_counts, join_keys))
    cold_events = events.filter(F.col("parties") <= hot_group_size).drop("parties")
    hot_events = events.filter(F.col("parties") > hot_group_size).drop("parties")
    cooccurrences = cold_events.withColumnRenamed("party", "src").join(
        cold_events.withColumnRenamed("party", "dst"), join_keys
    )
    cooccurrences = cooccurrences.filter("src < dst").select(*_PAIR_COLUMNS, venue_col)

    if hot_events.isEmpty():
        edges = materialize(
            _filter_by_min_venues(cooccurrences, _PAIR_COLUMNS, venue_col, min_venues)
        )
        degrees = _explode_link_endpoints(edges)
    else:
        edges, degrees = _build_links_with_clusters(
            materialize(cooccurrences.distinct()),
            hot_events,
            join_keys,
            min_venues,
            hot_group_size,
        )

    nodes = degrees.groupBy("node").agg(F.sum("links").alias("links"))
    components = materialize(connected_components(nodes, edges))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return join_lookup(components, sizes, "component").selectExpr(
        "node AS party", "component AS group", "size", "links"
    )


def _filter_by_min_venues(
    cooccurrences: DataFrame, keys: Sequence[str], venue_col: str, min_venues: int
) -> DataFrame:
    venue_counts = cooccurrences.groupBy(*keys).agg(
        F.count_distinct(venue_col).alias("venues")
    )
    return venue_counts.filter(F.col("venues") >= min_venues).drop("venues")


def _explode_link_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(src, dst)) AS node", "1L AS links")


def _build_links_with_clusters(
    cooccurrences: DataFrame,
    hot_events: DataFrame,
    join_keys: Sequence[str],
    min_venues: int,
    hot_group_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a reduced edge set that preserves connectivity, and partial counts that sum to each node's degree."""
    venue_col, *detail_cols = join_keys
    members = materialize(
        group_identical_sets(hot_events, "party", join_keys).withColumnRenamed(
            "representative", "fleet"
        )
    )
    clusters = members.filter("party = fleet").select("party", "copies")
    cluster_events = materialize(join_lookup(hot_events, clusters, "party", "semi"))

    cluster_cooccurrences = find_repeated_cooccurrences(
        cluster_events,
        cluster_events,
        venue_col,
        detail_cols,
        min_venues,
        hot_group_size,
        once=True,
    )
    self_links = _filter_by_min_venues(
        cluster_events, ["party"], venue_col, min_venues
    ).select("party", "party")
    cluster_links = materialize(
        cluster_cooccurrences.select("left", "right")
        .distinct()
        .union(self_links)
        .toDF(*_CLUSTER_PAIR_COLUMNS)
    )
    degrees_by_cluster = (
        cluster_links.selectExpr(
            "stack(2, src_fleet, dst_fleet, dst_fleet, src_fleet) AS (fleet, party)"
        )
        .distinct()
        .transform(join_lookup, clusters, "party")
        .groupBy("fleet")
        .agg(F.sum(F.expr("copies - int(party = fleet)")).alias("links"))
    )
    linked_members = materialize(
        join_lookup(members, degrees_by_cluster.filter("links > 0"), "fleet")
    )

    # The remaining pairs that share a cold key may still reach `min_venues` once their hot keys are counted.
    pairs = cooccurrences.select(*_PAIR_COLUMNS).distinct()
    for endpoint in _PAIR_COLUMNS:
        pairs = join_lookup(
            pairs,
            members.selectExpr(f"party AS {endpoint}", f"fleet AS {endpoint}_fleet"),
            endpoint,
            "left",
        )
    symmetric_links = cluster_links.union(
        cluster_links.select(*reversed(_CLUSTER_PAIR_COLUMNS))
    )
    pairs = materialize(
        join_lookup(pairs, symmetric_links, _CLUSTER_PAIR_COLUMNS, "anti")
    )
    cluster_pairs = pairs.select(*_CLUSTER_PAIR_COLUMNS).distinct()
    shared_venues = (
        join_lookup(
            cluster_pairs,
            cluster_events.withColumnRenamed("party", "src_fleet"),
            "src_fleet",
        )
        .join(
            cluster_events.withColumnRenamed("party", "dst_fleet"),
            ["dst_fleet", *join_keys],
            "semi",
        )
        .select(*_CLUSTER_PAIR_COLUMNS, venue_col)
        .distinct()
    )
    hot_cooccurrences = join_lookup(pairs, shared_venues, _CLUSTER_PAIR_COLUMNS).select(
        *_PAIR_COLUMNS, venue_col
    )
    all_cooccurrences = cooccurrences.join(pairs, _PAIR_COLUMNS, "semi").union(
        hot_cooccurrences
    )
    party_links = materialize(
        _filter_by_min_venues(all_cooccurrences, _PAIR_COLUMNS, venue_col, min_venues)
    )

    edges = party_links.union(cluster_links).union(
        linked_members.select("party", "fleet")
    )
    return edges, _explode_link_endpoints(party_links).union(
        linked_members.select("party", "links")
    )
