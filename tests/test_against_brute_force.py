"""Check graph algorithms that iterate to convergence against brute-force and known results."""

import math

from kithgraph import Graph
from kithgraph.operators import components
from tests import brute_force
from tests.support import assert_rows, rows_of


def brute_force_strong_components(edges):
    distances = brute_force.compute_all_pairs_distances(edges)
    for user, reachable in distances.items():
        members = {other for other in reachable if user in distances[other]}
        is_closed = members == reachable.keys() and (
            len(members) > 1 or (user, user) in edges
        )
        yield user, min(members), len(members), is_closed


def test_weak_components_on_long_chain(spark):
    chain = spark.range(2000).selectExpr("id AS follower", "id + 1 AS followee")
    assert_rows(
        components.weak_components(Graph(chain)),
        ((user, 0, 2001) for user in range(2001)),
    )


def test_strong_components_on_chain_of_cycles(spark):
    cycle_edges = {
        (3 * cycle + i, 3 * cycle + (i + 1) % 3) for cycle in range(6) for i in range(3)
    }
    edges = (
        cycle_edges
        | {(3 * cycle, 3 * cycle + 4) for cycle in range(5)}
        | {(100, 0), (7, 101), (101, 12)}
    )
    graph = Graph(spark.createDataFrame(list(edges), "follower long, followee long"))
    assert_rows(
        components.strong_components(graph), brute_force_strong_components(edges)
    )
