"""Brute-force reference implementations of graph metrics, for small in-memory graphs."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

Edges = Iterable[tuple[int, int]]
Adjacency = dict[int, set[int]]


def build_adjacency(edges: Edges) -> Adjacency:
    graph = {vertex: set() for edge in edges for vertex in edge}
    for source, target in edges:
        graph[source].add(target)
    return graph


def build_undirected_adjacency(edges: Edges) -> Adjacency:
    return build_adjacency([*edges, *((target, source) for source, target in edges)])


def bfs_distances(
    graph: Adjacency, start: int, excluded_vertex: int | None = None
) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbor in graph[vertex]:
            if neighbor not in distances and neighbor != excluded_vertex:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def mutual_groups(graph: Adjacency) -> list[tuple[int, int, int]]:
    """Return each vertex with the minimum vertex ID and the size of its strongly connected component."""
    reachable = {vertex: bfs_distances(graph, vertex) for vertex in graph}
    components = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in graph
    }
    return [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    ]


def core_numbers(graph: Adjacency) -> dict[int, int]:
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        peeled = {vertex for vertex in remaining if len(graph[vertex] & remaining) <= k}
        cores |= dict.fromkeys(peeled, k)
        remaining -= peeled
        k += not peeled
    return cores


def cut_vertices(graph: Adjacency) -> list[tuple[int, int, int]]:
    results = []
    for vertex, neighbors in graph.items():
        unvisited, component_sizes = set(neighbors), []
        while unvisited:
            component = bfs_distances(graph, unvisited.pop(), vertex)
            unvisited -= component.keys()
            component_sizes.append(len(component))
        if len(component_sizes) > 1:
            results.append(
                (
                    vertex,
                    len(component_sizes),
                    sum(component_sizes) - max(component_sizes),
                )
            )
    return results


def _adjacency_matrix(ids: list[int], edges: Edges) -> np.ndarray:
    index = {vertex: i for i, vertex in enumerate(ids)}
    counts = np.zeros((len(ids), len(ids)))
    for source, target in edges:
        counts[index[source], index[target]] += 1
    return counts


def pagerank(ids: list[int], edges: Edges) -> dict[int, float]:
    counts = _adjacency_matrix(ids, edges)
    counts[counts.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * counts / counts.sum(axis=1, keepdims=True)
    return dict(
        zip(
            ids,
            np.linalg.solve(
                np.eye(len(ids)) - damped_transitions.T,
                np.full(len(ids), 0.15 / len(ids)),
            ),
        )
    )


def betweenness(edges: Edges) -> dict[int, float]:
    ids = sorted(build_adjacency(edges))
    adjacency = _adjacency_matrix(ids, set(edges))
    n = len(ids)
    path_counts = np.eye(n)
    frontier = np.eye(n)
    distances = np.where(np.eye(n), 0, np.nan)
    while frontier.any():
        frontier = (frontier @ adjacency) * (path_counts == 0)
        distances[frontier > 0] = np.nanmax(distances) + 1
        path_counts += frontier
    np.fill_diagonal(distances, np.nan)
    centrality = {}
    for i, vertex in enumerate(ids):
        sources, targets = np.nonzero(
            distances[:, [i]] + distances[[i], :] == distances
        )
        pair_dependencies = (
            path_counts[sources, i]
            * path_counts[i, targets]
            / path_counts[sources, targets]
        )
        centrality[vertex] = pair_dependencies.sum() / ((n - 1) * (n - 2))
    return centrality


def modularity(graph: Adjacency, communities: Mapping[int, object]) -> float:
    degrees = Counter()
    internal_degrees = defaultdict(int)
    for vertex, neighbors in graph.items():
        degrees[communities[vertex]] += len(neighbors)
        internal_degrees[communities[vertex]] += sum(
            communities[other] == communities[vertex] for other in neighbors
        )
    return sum(
        internal_degrees[label] / degrees.total() - (degree / degrees.total()) ** 2
        for label, degree in degrees.items()
    )


def unit_vectors(coordinates: Iterable[tuple[float, float]]) -> np.ndarray:
    latitude, longitude = np.radians(np.array(list(coordinates), dtype=float)).T
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


def distances_km(
    origins: Iterable[tuple[float, float]], destinations: Iterable[tuple[float, float]]
) -> np.ndarray:
    """Return the matrix of great-circle distances from ``origins`` to ``destinations``."""
    chords = np.linalg.norm(
        unit_vectors(origins)[:, None] - unit_vectors(destinations), axis=2
    )
    return 2 * 6371 * np.arcsin(np.minimum(chords / 2, math.nextafter(1, 0)))
