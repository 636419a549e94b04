"""In-memory reference implementations of standard graph algorithms, used to verify the distributed versions."""

from collections import Counter, defaultdict

WeightedEdges = list[tuple[object, object, int]]


def build_undirected_graph(edges: WeightedEdges) -> dict[object, Counter]:
    graph = defaultdict(Counter)
    for src, dst, weight in edges:
        graph[src][dst] += weight
        graph[dst][src] += weight
    return graph


def find_reachable_nodes(graph: dict, start, allowed_nodes=None) -> set:
    visited, queue = {start}, [start]
    for node in queue:
        unvisited = {
            neighbour
            for neighbour in graph.get(node, ())
            if neighbour not in visited
            and (allowed_nodes is None or neighbour in allowed_nodes)
        }
        visited |= unvisited
        queue.extend(unvisited)
    return visited


def pagerank(nodes: set, edges: WeightedEdges, iterations: int = 20) -> dict:
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst, weight in edges:
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores


def modularity(graph: dict[object, Counter], membership: dict) -> float:
    community_degrees, internal_weight = Counter(), 0
    for node, neighbours in graph.items():
        community_degrees[membership[node]] += neighbours.total()
        internal_weight += sum(
            weight
            for neighbour, weight in neighbours.items()
            if membership[neighbour] == membership[node]
        )
    return internal_weight / community_degrees.total() - sum(
        (degree / community_degrees.total()) ** 2
        for degree in community_degrees.values()
    )


def louvain_modularity(graph: dict[object, Counter]) -> float:
    """Return the modularity achieved by the sequential Louvain algorithm."""
    membership = {node: node for node in graph}
    community_degrees = Counter(
        {node: neighbours.total() for node, neighbours in graph.items()}
    )
    total_degree = community_degrees.total()
    converged = False
    while not converged:
        converged = True
        for node, neighbours in graph.items():
            degree, weight_to_community = neighbours.total(), Counter(
                {membership[node]: 0}
            )
            for neighbour in neighbours.keys() - {node}:
                weight_to_community[membership[neighbour]] += neighbours[neighbour]
            community_degrees[membership[node]] -= degree
            best_community = max(
                (
                    weight * total_degree - degree * community_degrees[c],
                    c == membership[node],
                    c,
                )
                for c, weight in weight_to_community.items()
            )[-1]
            converged &= best_community == membership[node]
            membership[node] = best_community
            community_degrees[best_community] += degree
    if len(set(membership.values())) == len(graph):
        return modularity(graph, membership)

    community_graph = defaultdict(Counter)
    for node, neighbours in graph.items():
        for neighbour, weight in neighbours.items():
            community_graph[membership[node]][membership[neighbour]] += weight
    return louvain_modularity(community_graph)
