"""Tests for reach, follow origins and interest cascades against reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from kithgraph import Graph
from kithgraph.operators import cascades, origins, reach
from kithgraph.sources.dataset import SCHEMAS
from tests import brute_force
from tests.odd_data import START
from tests.support import assert_rows, rows_of


def make_graph(spark, edges) -> Graph:
    return Graph(spark.createDataFrame(list(edges), SCHEMAS["follow_edges"]))


def select_reference_greedy_seeds(
    edges: brute_force.Edges, num_seeds: int
) -> list[tuple]:
    followers, covered, rows = (
        brute_force.build_adjacency_sets(brute_force.reverse_edges(edges)),
        set(),
        [],
    )
    while len(rows) < num_seeds:
        best_user = max(
            followers, key=lambda user: (len(followers[user] - covered), -user)
        )
        if not (newly_covered := followers[best_user] - covered):
            break
        covered |= newly_covered
        rows.append(
            (
                len(rows) + 1,
                best_user,
                len(followers[best_user]),
                len(newly_covered),
                len(covered),
            )
        )
    return rows


@pytest.fixture
def passes(monkeypatch):
    """Count passes over the edges during maximum-coverage seed selection, keyed by function name."""
    calls = Counter()
    for name in ("_audience_groups", "_all_gains"):

        def count_calls(*args, name=name, function=getattr(reach, name)):
            calls[name] += 1
            return function(*args)

        monkeypatch.setattr(reach, name, count_calls)
    return calls


def test_long_cascade_uses_logarithmic_number_of_joins(spark, monkeypatch):
    join_calls, original_join = [], cascades.skew_join
    monkeypatch.setattr(
        cascades,
        "skew_join",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    chain_rows = [
        (user, "games", START + timedelta(seconds=user)) for user in range(200)
    ]
    other_rows = [
        (500, "games", chain_rows[4][2]),
        (501, "games", chain_rows[9][2]),
        (3, "music", START),
        (900, "games", START),
    ]
    edges = [(user + 1, user) for user in range(199)] + [
        (500, 4),
        (501, 4),
        (501, 500),
        (501, 2),
        (501, 9),
    ]
    adoptions = spark.createDataFrame(
        chain_rows + other_rows, "user_id long, topic string, adopted_at timestamp"
    )
    expected = [
        (user, "games", user - 1 if user else None, 0, user, 200) for user in range(200)
    ]
    expected += [(500, "games", None, 500, 0, 2), (501, "games", 500, 500, 1, 2)]
    expected += [(3, "music", None, 3, 0, 1), (900, "games", None, 900, 0, 1)]
    assert_rows(
        cascades.interest_cascades(make_graph(spark, edges), adoptions).drop(
            "adopted_at"
        ),
        expected,
    )
    assert len(join_calls) == 8
