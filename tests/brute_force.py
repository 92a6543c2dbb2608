"""Python reference implementations used to verify the iterative Spark algorithms."""

import heapq
import statistics
from collections import defaultdict

import numpy as np


def compute_pagerank(
    nodes: list[int], weights: dict[tuple, int], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving the linear system for the random walk's stationary distribution."""
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, teleport_vector
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def find_shortest_paths(edge_costs: dict[tuple, int]) -> list[tuple]:
    """Return (source, destination, cost, hops) for all shortest paths using Dijkstra's algorithm."""
    neighbours = defaultdict(list)
    for (src, dst), cost in edge_costs.items():
        neighbours[src].append((dst, cost))
    paths = []
    for origin in list(neighbours):
        distances, queue = {}, [(0, 0, origin)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = (cost, hops)
                for dst, edge_cost in neighbours[node]:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, dst))
        paths.extend(
            (origin, node, *distance)
            for node, distance in distances.items()
            if node != origin
        )
    return paths


def find_connected_components(edges: dict[int, int]) -> dict[int, frozenset]:
    """Map each node to its connected component, treating edges as undirected."""
    components = {node: frozenset([node]) for node in edges}
    for node, neighbour in edges.items():
        merged = components[node] | components[neighbour]
        components.update(dict.fromkeys(merged, merged))
    return components


def compute_sigma_clipped_stats(values: list[float], sigmas: float = 3.0) -> tuple:
    """Return the input count, retained count, clipping iterations, and retained mean, min and max."""
    retained, iterations = values, 0
    while True:
        mean, max_deviation = statistics.mean(retained), sigmas * statistics.pstdev(
            retained
        )
        inliers = [value for value in retained if abs(value - mean) <= max_deviation]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                iterations,
                mean,
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1
