"""Test graph algorithms and their jobs against reference implementations and edge-case topologies."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from spyhop import jobs
from spyhop.operators.graphs.adjacency import Adjacency
from spyhop.operators.graphs.communities import find_communities
from spyhop.operators.graphs.components import connected_components
from spyhop.operators.graphs.forests import resolve_forest
from spyhop.operators.graphs.reach import find_nearest_sources
from tests.support import naive_graphs
from tests.support.rows import (
    assert_same_rows,
    load,
    collect_rows,
    run_reference_sql,
    make_trade,
    collect_values,
    write_tables,
)


def load_slug_network(data_dir):
    slugs = {
        row["slug"] for row in load(data_dir, "trades") if row["timestamp"] is not None
    } - {None}
    return slugs, [
        (row["from_slug"], row["to_slug"], row["moves"])
        for row in run_reference_sql("slug_network_edges", data_dir)
    ]


def assert_good_communities(edges, community_by_node):
    graph = naive_graphs.build_undirected_graph(edges)
    members = defaultdict(set)
    for node, community_id in community_by_node.items():
        members[community_id].add(node)
    for community_id, nodes in members.items():
        assert community_id == min(nodes)
        assert naive_graphs.find_reachable_nodes(graph, community_id, nodes) == nodes
    assert (
        naive_graphs.modularity(graph, community_by_node)
        >= naive_graphs.louvain_modularity(graph) - 0.05
    )


def test_market_centrality(spark, data_dir):
    slugs, edges = load_slug_network(data_dir)
    moves_in, moves_out = Counter(), Counter()
    for src, dst, weight in edges:
        moves_out[src] += weight
        moves_in[dst] += weight
    expected = [
        {
            "slug": slug,
            "score": score,
            "moves_in": moves_in[slug],
            "moves_out": moves_out[slug],
        }
        for slug, score in naive_graphs.pagerank(slugs, edges).items()
    ]
    assert_same_rows(jobs.slug_network_rank(spark, data_dir), expected)


def test_pagerank_redistributes_dangling_node_scores(spark, tmp_path):
    trades = [
        make_trade(slug="a"),
        make_trade(slug="b"),
        make_trade(slug="dead end"),
        make_trade(proxy_wallet="loner", slug="island"),
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    scores = dict(
        collect_values(
            jobs.slug_network_rank(spark, data_dir, iterations=7), "slug", "score"
        )
    )
    assert scores == pytest.approx(
        naive_graphs.pagerank(*load_slug_network(data_dir), iterations=7), rel=1e-12
    )


def test_market_communities(spark, data_dir):
    slugs, edges = load_slug_network(data_dir)
    rows = collect_rows(jobs.slug_network_communities(spark, data_dir))
    community_by_node = {row["slug"]: row["community"] for row in rows}
    graph = naive_graphs.build_undirected_graph(edges)

    assert sorted(row["slug"] for row in rows) == sorted(slugs)
    assert_good_communities(edges, community_by_node)
    sizes = Counter(community_by_node.values())
    for row in rows:
        assert (row["strength"], row["community_size"]) == (
            graph[row["slug"]].total(),
            sizes[row["community"]],
        )


GRAPH_TOPOLOGIES = {
    "one edge": [(0, 1, 3)],
    "star": [(20, leaf, 1) for leaf in range(40) if leaf != 20],
    "chain": [(node, node + 1, 1) for node in range(60)],
    "ring of cliques": [
        (a, b, 1)
        for a, b in combinations(range(40), 2)
        if a // 5 == b // 5 or b - a in (1, 39)
    ],
}


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_communities_on_standard_topologies(spark, shape):
    edges_df = spark.createDataFrame(
        GRAPH_TOPOLOGIES[shape], "src bigint, dst bigint, weight bigint"
    )
    community_by_node = dict(
        collect_values(
            find_communities(spark.range(100).toDF("node"), edges_df),
            "node",
            "community",
        )
    )
    assert_good_communities(GRAPH_TOPOLOGIES[shape], community_by_node)
    assert community_by_node[99] == 99


@pytest.mark.parametrize(
    ("size", "inside", "between"),
    [(150, 1, 0), (60, 0.8, 0.1)],
    ids=["cliques", "planted"],
)
def test_communities_on_dense_graphs(spark, size, inside, between):
    rng = random.Random(1)
    pairs = combinations(range(300), 2)
    pairs = [
        (a, b)
        for a, b in pairs
        if rng.random() < (between, inside)[a // size == b // size]
    ]
    edges = [(*pair, 1) for pair in (*pairs, (0, 299))]
    edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")
    result_df = find_communities(spark.range(300).toDF("node"), edges_df)
    assert_good_communities(edges, dict(collect_values(result_df, "node", "community")))


def test_nearest_sources_on_long_chain_has_no_union_in_plan(spark):
    memberships_df = spark.range(12).selectExpr(
        "id AS node", "explode(array(id, id + 1)) AS group"
    )
    result_df = find_nearest_sources(spark.range(1).toDF("node"), memberships_df)
    assert sorted(collect_values(result_df, "node", "hops", "source")) == [
        (node, node, 0) for node in range(12)
    ]
    assert "Union" not in result_df._jdf.queryExecution().toString()


def test_communities_do_not_depend_on_partitioning(spark, awkward_dir, sql_settings):
    baseline = collect_rows(jobs.slug_network_communities(spark, awkward_dir))
    sql_settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(jobs.slug_network_communities(spark, awkward_dir), baseline)


def test_connected_components_on_long_sorted_chains(spark):
    edges_df = (
        spark.range(399).filter("id != 199").selectExpr("id + 1 AS src", "id AS dst")
    )
    result_df = connected_components(spark.range(401).toDF("node"), edges_df)
    assert dict(collect_values(result_df, "node", "component")) == {
        node: node // 200 * 200 for node in range(401)
    }


def test_resolve_forest_handles_deep_chain_and_long_cycle(spark):
    chain_df = spark.range(300).selectExpr(
        "id AS node", "id - 1 AS parent", "2 AS amount"
    )
    cycle_with_tail_df = spark.range(1000, 1100).selectExpr(
        "id", "IF(id = 1000, 1070, id - 1)", "1"
    )
    result_df = resolve_forest(chain_df.union(cycle_with_tail_df)).orderBy("node")
    assert collect_values(
        result_df, "root", "depth", "descendants", "tree_amount", "in_cycle"
    ) == [
        *((0, depth, 299 - depth, 2 * (300 - depth), False) for depth in range(300)),
        *[(None, None, None, None, True)] * 100,
    ]


def test_high_degree_node_is_sharded_when_graph_is_too_large_to_broadcast(
    spark, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = spark.range(1000).selectExpr("IF(id < 900, 0, id) AS src", "id AS dst")
    with Adjacency(edges_df, arcs_per_task=50) as adjacency:
        messages_df = adjacency.send(
            spark.range(1000).selectExpr("id AS node", "-id AS state")
        )
        rows = collect_values(
            messages_df.selectExpr("*", "spark_partition_id() AS task"),
            "dst",
            "src",
            "state",
            "task",
        )
    assert sorted(dst for dst, *_ in rows) == list(range(1000))
    assert all(state == -src for _, src, state, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 300


def test_insider_reach(spark, data_dir):
    wallets_by_tx = defaultdict(set)
    txs_by_wallet = defaultdict(set)
    for row in load(data_dir, "trades"):
        wallets_by_tx[row["transaction_hash"]].add(row["proxy_wallet"])
        txs_by_wallet[row["proxy_wallet"]].add(row["transaction_hash"])
    reviews = sorted(
        load(data_dir, "wallet_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    labels = {
        row["proxy_wallet"]: row["insider"]
        for row in reviews
        if row["insider"] is not None
    }

    visited = {
        wallet: (0, wallet) for wallet in sorted(txs_by_wallet) if labels.get(wallet)
    }
    queue = list(visited)
    for wallet in queue:
        hops, source = visited[wallet]
        for neighbor in {
            neighbor
            for tx_hash in txs_by_wallet[wallet]
            for neighbor in wallets_by_tx[tx_hash]
        } - visited.keys():
            visited[neighbor] = hops + 1, source
            queue.append(neighbor)

    expected = [
        {"proxy_wallet": w, "hops": hops, "nearest_insider": source}
        for w, (hops, source) in visited.items()
    ]
    assert_same_rows(jobs.insider_reach(spark, data_dir), expected)


def test_identical_wallets_form_one_ring_without_join_explosion(spark, tmp_path):
    bot_trades = [
        make_trade(proxy_wallet=f"bot{i:05d}", condition_id=c)
        for i in range(20_000)
        for c in "abc"
    ]
    linked_trades = [
        make_trade(proxy_wallet=wallet, condition_id=c)
        for wallet in ("bot00007", "friend")
        for c in "xyz"
    ]
    unlinked_trades = [
        make_trade(proxy_wallet="passer-by", condition_id=c) for c in "ab"
    ]
    rings_df = jobs.wallet_rings(
        spark,
        write_tables(tmp_path, trades=bot_trades + linked_trades + unlinked_trades),
    )
    assert Counter(collect_values(rings_df, "ring_id", "ring_size", "links")) == {
        ("bot00000", 20_001, 19_999): 19_999,
        ("bot00000", 20_001, 20_000): 1,
        ("bot00000", 20_001, 1): 1,
    }
