"""Tests on small graphs with hand-computed results, one example per rule."""

import math

import pytest

from kithgraph import Graph, graph_size, pagerank, top_followed
from kithgraph.operators import ranking
from kithgraph.operators.compare import compare_results
from kithgraph.sources.dataset import SCHEMAS, read_table
from tests.support import assert_rows, rows_of

DIAMOND_EDGES = [(0, 2), (1, 0), (1, 2), (1, 3), (2, 3)]


@pytest.fixture
def follows(spark):
    return lambda *edges: spark.createDataFrame(list(edges), SCHEMAS["follow_edges"])


def make_profiles_df(spark, rows):
    typed_rows = [
        (user, *(None if freq is None else float(freq) for freq in freqs))
        for user, *freqs in rows
    ]
    return spark.createDataFrame(typed_rows, SCHEMAS["topic_profiles"])


def test_size_counts_distinct_edges(follows):
    assert_rows(graph_size(follows((1, 2), (2, 3), (1, 2), (4, None))), [(3, 2)])


def test_top_followed_breaks_ties_by_smallest_id(follows):
    assert_rows(top_followed(follows((1, 3), (1, 2)), count=1), [(2, 1, 1)])


@pytest.mark.parametrize(
    ("edges", "iterations", "expected"),
    [
        pytest.param([(1, 1)], 2, {1: 1.0}, id="self-loop"),
        pytest.param([(1, 2), (2, 1)], 2, {1: 0.5, 2: 0.5}, id="nobody dangles"),
        pytest.param([(1, 2)], 1, {1: 0.2875, 2: 0.7125}, id="dangling rank is shared"),
        pytest.param(
            DIAMOND_EDGES, 0, dict.fromkeys(range(4), 0.25), id="no iteration"
        ),
        pytest.param(
            DIAMOND_EDGES,
            1,
            {0: 0.16145833333, 1: 0.090625, 2: 0.37395833333, 3: 0.37395833333},
            id="one",
        ),
    ],
)
def test_pagerank_matches_expected_ranks(follows, edges, iterations, expected):
    assert_rows(pagerank(Graph(follows(*edges)), iterations), expected.items())


def test_pagerank_rejects_invalid_parameters(follows):
    graph = Graph(follows(*DIAMOND_EDGES))
    with pytest.raises(ValueError, match="iterations"):
        pagerank(graph, iterations=-1)
    with pytest.raises(ValueError, match="damping"):
        pagerank(graph, damping=1.0)


def test_initial_ranks_are_normalized_for_extreme_and_invalid_scores(spark, follows):
    graph = Graph(follows((1, 2)))
    for scores, initial_rank in (
        ([(1, 1e308), (2, 1e308)], 0.5),
        ([(1, -1.0), (2, math.nan)], 0.5),
        ([(1, 1e-300)], 1.0),
    ):
        ranks = ranking.pagerank_from_scores(
            graph, spark.createDataFrame(scores, SCHEMAS["user_scores"]), 0
        )
        assert_rows(
            ranks,
            [(1, initial_rank, initial_rank), (2, 1 - initial_rank, 1 - initial_rank)],
        )


def test_compare_results_reports_mismatches(spark):
    schema = "user_id long, rec_id long, score double"
    expected = [
        (1, 1, 0.5),
        (2, None, None),
        (3, 1, 0.5),
        (4, 1, 0.5),
        (5, 1, 0.5),
        (6, 1, 0.5),
        (8, 1, math.nan),
    ]
    actual = [
        (1, 1, 0.55),
        (2, None, None),
        (3, 2, 0.5),
        (4, 1, 0.7),
        (5, 1, 0.5),
        (5, 1, 0.5),
        (7, 1, 0.5),
    ]
    input_dfs = (
        spark.createDataFrame(rows, schema)
        for rows in ([*actual, (8, 1, math.nan)], expected)
    )
    expected_mismatches = [
        (3, "differs"),
        (4, "differs"),
        (5, "repeated"),
        (6, "missing"),
        (7, "extra"),
    ]
    assert_rows(
        compare_results(*input_dfs, ["user_id"], tolerance=0.1), expected_mismatches
    )
