"""Brute-force reference implementations of graph metrics, for validating results on small graphs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

Edges = set[tuple[int, int]]


def get_vertices(edges: Edges) -> set[int]:
    return {vertex for edge in edges for vertex in edge}


def reverse_edges(edges: Edges) -> Edges:
    return {(followee, follower) for follower, followee in edges}


def build_adjacency_sets(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for follower, followee in edges:
        adjacency[follower].add(followee)
    return adjacency


def search(
    adjacency: dict[int, set[int]], source: int
) -> tuple[dict[int, int], Counter]:
    """Run BFS from ``source`` and return the distance and shortest-path count for each reachable vertex."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[vertex] + 1:
                path_counts[neighbour] += path_counts[vertex]
    return distances, path_counts


def compute_all_pairs_distances(edges: Edges) -> dict[int, dict[int, int]]:
    adjacency = build_adjacency_sets(edges)
    return {vertex: search(adjacency, vertex)[0] for vertex in get_vertices(edges)}


def compute_converged_ranks(
    edges: Edges, tolerance: float
) -> tuple[dict[int, float], int]:
    vertices = get_vertices(edges)
    adjacency = build_adjacency_sets(edges)
    ranks, iterations, delta = dict.fromkeys(vertices, 1 / len(vertices)), 0, math.inf
    while delta >= tolerance:
        dangling_mass = sum(
            ranks[vertex] for vertex in vertices if not adjacency[vertex]
        )
        next_ranks = dict.fromkeys(
            vertices, (0.15 + 0.85 * dangling_mass) / len(vertices)
        )
        for follower, followee in edges:
            next_ranks[followee] += 0.85 * ranks[follower] / len(adjacency[follower])
        delta = sum(abs(next_ranks[vertex] - ranks[vertex]) for vertex in vertices)
        ranks, iterations = next_ranks, iterations + 1
    return ranks, iterations


def _frequency_sort_key(freq: float) -> tuple[bool, float]:
    return (True, 0.0) if math.isnan(freq) else (False, freq)


def candidates(
    edges: Edges, profiles: list[tuple], max_hops: float
) -> dict[int, list[tuple[int, float]]]:
    """Map each interested vertex to every ``(origin, freq)`` that reaches it in any topic, highest frequency first."""
    vertices = get_vertices(edges)
    candidates_by_vertex = defaultdict(list)
    for topic_index in (1, 2, 3):
        topic_freqs = [
            (row[0], row[topic_index])
            for row in profiles
            if row[0] in vertices and row[topic_index] is not None
        ]
        interested = {
            vertex: freq
            for vertex, freq in sorted(
                topic_freqs, key=lambda pair: _frequency_sort_key(pair[1])
            )
            if not freq < 3
        }
        adjacency = build_adjacency_sets(
            edge for edge in edges if edge[0] in interested and edge[1] in interested
        )
        for origin, freq in interested.items():
            for vertex, hops in search(adjacency, origin)[0].items():
                if hops <= max_hops:
                    candidates_by_vertex[vertex].append((origin, freq))
    for vertex_candidates in candidates_by_vertex.values():
        vertex_candidates.sort(
            key=lambda candidate: (_frequency_sort_key(candidate[1]), candidate[0]),
            reverse=True,
        )
    return candidates_by_vertex


def compute_core_numbers(edges: Edges) -> dict[int, int]:
    neighbours = build_adjacency_sets(
        edge for edge in edges | reverse_edges(edges) if edge[0] != edge[1]
    )
    remaining, core_numbers, k = get_vertices(edges), {}, 0
    while remaining:
        to_remove = {
            vertex for vertex in remaining if len(neighbours[vertex] & remaining) <= k
        }
        core_numbers.update(dict.fromkeys(to_remove, k))
        remaining, k = remaining - to_remove, k + (not to_remove)
    return core_numbers


def compute_betweenness(edges: Edges, sources: set[int]) -> Counter:
    adjacency = build_adjacency_sets(edges)
    betweenness = Counter()
    bfs_results = {vertex: search(adjacency, vertex) for vertex in get_vertices(edges)}
    for source in sources:
        distances, path_counts = bfs_results[source]
        for via in distances.keys() - {source}:
            via_distances, via_path_counts = bfs_results[via]
            for target, hops in via_distances.items():
                if hops and distances[via] + hops == distances[target]:
                    betweenness[via] += (
                        path_counts[via] * via_path_counts[target] / path_counts[target]
                    )
    return betweenness


def compute_modularity(edges: Edges, community: dict[int, int]) -> float:
    volumes = Counter(community[vertex] for edge in edges for vertex in edge)
    num_internal_edges = sum(
        community[follower] == community[followee] for follower, followee in edges
    )
    return num_internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )
