"""Graph analysis of markets, linked by wallet transitions and shared events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.functions.trades import HAS_TIMESTAMP, WALLET_TRADE_ORDER
from spyhop.operators.graphs.communities import find_communities
from spyhop.operators.graphs.components import connected_components
from spyhop.operators.graphs.pagerank import pagerank
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.ranking import with_row_number
from spyhop.operators.sets import find_similar_sets
from spyhop.operators.timelines import with_previous
from spyhop.sources.tables import read_trades

_IN_NETWORK_CONDITION = f"slug IS NOT NULL AND {HAS_TIMESTAMP}"


def count_transitions(trades: DataFrame) -> DataFrame:
    """Count transitions between a wallet's consecutive trades for each ordered pair of distinct slugs."""
    valid_trades = trades.filter(_IN_NETWORK_CONDITION).select(
        "proxy_wallet", *WALLET_TRADE_ORDER, "slug", "event_slug"
    )
    return (
        with_previous(
            valid_trades, ["proxy_wallet"], WALLET_TRADE_ORDER, ["slug", "event_slug"]
        )
        .filter("previous.slug != slug")
        .groupBy(
            F.col("previous.slug").alias("from_slug"), F.col("slug").alias("to_slug")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("proxy_wallet").alias("wallets"),
            F.expr("count_if(previous.event_slug = event_slug) AS same_event_moves"),
        )
    )


def slug_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed edge list of wallet transitions from one market to the next."""
    return count_transitions(read_trades(spark, data_dir))


def build_transition_graph(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the graph's nodes (`node`, `slug`, `moves_in`, `moves_out`) and edges (`src`, `dst`, `weight`).

    Node IDs are assigned in slug order, so iterations shuffle integers and the minimum ID maps to the minimum slug.
    """
    transitions = materialize(
        count_transitions(trades).select("from_slug", "to_slug", "moves")
    )
    slug_degrees = (
        transitions.selectExpr(
            "stack(2, from_slug, 0L, moves, to_slug, moves, 0L) AS (slug, moves_in, moves_out)"
        )
        .union(trades.filter(_IN_NETWORK_CONDITION).selectExpr("slug", "0L", "0L"))
        .groupBy("slug")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    nodes = with_row_number(slug_degrees, ["slug"], "node")
    edges = join_lookup(
        transitions, nodes.selectExpr("slug AS from_slug", "node AS src"), "from_slug"
    )
    edges = join_lookup(
        edges, nodes.selectExpr("slug AS to_slug", "node AS dst"), "to_slug"
    )
    return nodes, edges.selectExpr("src", "dst", "moves AS weight")


def rank_by_flow(
    trades: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each slug's PageRank in the transition graph."""
    nodes, edges = build_transition_graph(trades)
    scores = pagerank(nodes, edges, iterations, damping)
    return nodes.join(scores, "node").select("slug", "score", "moves_in", "moves_out")


def slug_network_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score markets by their centrality in the wallet transition graph."""
    return rank_by_flow(read_trades(spark, data_dir), iterations, damping)


def find_flow_communities(trades: DataFrame) -> DataFrame:
    """Assign each slug to a community in the undirected transition graph, labeled by its minimum slug."""
    nodes, edges = build_transition_graph(trades)
    assignments = find_communities(nodes, edges)
    communities = assignments.groupBy("community").agg(
        F.min("slug").alias("name"), F.count("*").alias("community_size")
    )
    return join_lookup(assignments, communities, "community").selectExpr(
        "slug",
        "moves_in + moves_out AS strength",
        "name AS community",
        "community_size",
    )


def slug_network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into communities with few wallet transitions between them."""
    return find_flow_communities(read_trades(spark, data_dir))


def group_by_shared_events(trades: DataFrame) -> DataFrame:
    """Assign each slug to a `family`: its connected component in the graph of shared events."""
    market_events = materialize(
        trades.filter("slug IS NOT NULL").select("slug", "event_slug").distinct()
    )
    # Link each market to its event's minimum slug, which connects them all without generating every pair.
    anchors = (
        market_events.filter("event_slug IS NOT NULL")
        .groupBy("event_slug")
        .agg(F.min("slug").alias("anchor"))
    )
    market_anchors = join_lookup(market_events, anchors, "event_slug", "left")
    nodes = market_anchors.groupBy(F.col("slug").alias("node")).agg(
        F.expr("count_if(slug = anchor) AS anchored_events")
    )

    assignments = connected_components(
        nodes, market_anchors.selectExpr("slug AS src", "anchor AS dst")
    )
    component_stats = assignments.groupBy("component").agg(
        F.count("*").alias("family_markets"),
        F.sum("anchored_events").alias("family_events"),
    )
    return join_lookup(assignments, component_stats, "component").selectExpr(
        "node AS slug", "component AS family", "family_markets", "family_events"
    )


def slug_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into connected components based on shared events."""
    return group_by_shared_events(read_trades(spark, data_dir))


def find_similar_audiences(
    trades: DataFrame, min_jaccard: float = 0.5, min_wallets: int = 10
) -> DataFrame:
    """Find slug pairs whose wallet sets have a Jaccard similarity of at least `min_jaccard`. The result is exact."""
    market_wallets = trades.selectExpr("slug AS owner", "proxy_wallet AS member")
    return (
        find_similar_sets(market_wallets, min_jaccard, min_wallets)
        .toDF("slug_a", "slug_b", "wallets_a", "wallets_b", "shared_wallets")
        .withColumn(
            "jaccard",
            F.expr("shared_wallets / (wallets_a + wallets_b - shared_wallets)"),
        )
    )


def similar_markets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = 0.5,
    min_wallets: int = 10,
) -> DataFrame:
    """Find pairs of markets traded by largely the same wallets, as candidates for hedging and arbitrage."""
    return find_similar_audiences(
        read_trades(spark, data_dir), min_jaccard, min_wallets
    )
