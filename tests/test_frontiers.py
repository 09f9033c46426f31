"""Frontier iteration over a long chain in a large graph: late hops read few rows and stay correct."""

import pytest
from pyspark.sql import functions as F

from kithgraph import Graph
from kithgraph.operators import components, cores
from kithgraph.operators.graph import explode_endpoints
from kithgraph.plans import buckets, links
from tests.support import assert_rows

BULK, CHAIN = 20_000, 9


@pytest.fixture
def graph(spark, monkeypatch):
    """Build a graph of triangles sharing user 0, plus the chain 0 -> -1 -> -2 and so on."""
    monkeypatch.setattr(links, "MANY_LINKS", 1_000)
    monkeypatch.setattr(links, "SPARSE_RATIO", 500)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 3_000)
    users = spark.range(1, BULK + 1)
    star = users.selectExpr("0L", "id")
    rims = users.filter("id % 2 = 1").selectExpr("id", "id + 1")
    return Graph(
        star.union(rims)
        .union(spark.range(CHAIN).selectExpr("-id", "-id - 1"))
        .toDF("follower", "followee")
    )


@pytest.fixture
def passes(monkeypatch):
    """Record each full pass, i.e. each hop that joins the state with all links."""
    calls, deliver = [], links.Links.deliver
    monkeypatch.setattr(
        links.Links,
        "deliver",
        lambda self, state: (calls.append(1), deliver(self, state))[1],
    )
    return calls


def test_core_numbers_peels_chain_without_extra_full_passes(graph, passes):
    actual = (
        cores.core_numbers(graph).groupBy(F.col("user_id") < 0, "core_number").count()
    )
    assert_rows(actual, [(True, 1, CHAIN), (False, 2, BULK + 1)])
    assert len(passes) == links.HOPS_PER_SNAPSHOT


def test_cycle_forms_single_strong_component(graph):
    cyclic_graph = Graph(
        graph.edges.union(graph.spark.range(1).selectExpr(f"{-CHAIN}L", "0L"))
    )
    actual = components.strong_components(cyclic_graph).filter("component_size > 1")
    assert_rows(
        actual.select("user_id", "component_id"),
        [(-step, -CHAIN) for step in range(CHAIN + 1)],
    )


def test_acyclic_tail_is_trimmed_without_extra_full_passes(graph, passes):
    back_edge = graph.spark.range(1).selectExpr("-1L", "0L")
    cyclic_graph = Graph(graph.edges.union(back_edge))
    arcs = explode_endpoints(cyclic_graph.edges).withColumnRenamed("other", "target")
    user_directions = components._explode_directions(cyclic_graph.vertices)
    with links.Links(
        links.with_self_links(arcs, user_directions), cyclic_graph.hot, ["outgoing"]
    ) as bidirectional:
        assert_rows(
            components._trim_acyclic_users(bidirectional, cyclic_graph.vertices),
            [(0,), (-1,)],
        )
    assert len(passes) == 1 + links.HOPS_PER_SNAPSHOT


def test_user_lookup_prunes_bucket_partitions(spark, graph):
    snapshot = buckets.UserIndexedSnapshot(graph.arcs(), 100_000)
    actual = snapshot.rows_of(spark.createDataFrame([(-3,)], "user_id long"))
    assert actual.collect() == [(-3, -4)]
    scan = next(
        line
        for line in actual._jdf.queryExecution().executedPlan().toString().splitlines()
        if "bucket" in line
    )
    assert "PartitionFilters: [isnotnull(bucket" in scan
