"""Weakly and strongly connected components.

Both algorithms are exact and run to convergence, with no iteration limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.graph import (
    EDGE_KEY,
    Graph,
    to_bidirectional_links,
    explode_endpoints,
)
from kithgraph.plans.links import (
    HOPS_PER_SNAPSHOT,
    LabelPropagation,
    Links,
    propagate_until_converged,
    with_self_links,
)
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import skew_join, with_group_totals


def _hashed_label() -> Column:
    """Hash ``user_id`` into a label. XXH64 is a bijection on longs, so labels are unique but pseudorandomly ordered."""
    return F.xxhash64("user_id")


def _init_labels(users: DataFrame) -> DataFrame:
    return LabelPropagation.start(users.withColumn("label", _hashed_label()))


def _join_endpoint_labels(graph: Graph, labels: DataFrame) -> DataFrame:
    """Inner-join ``(user_id, label)`` to both endpoints, adding ``follower_label`` and ``followee_label``."""
    edges = graph.edges
    for endpoint in EDGE_KEY:
        edges = graph.attach(
            edges, endpoint, labels.toDF("user_id", f"{endpoint}_label")
        )
    return edges


def _weak_component_labels(graph: Graph) -> DataFrame:
    """Return ``(user_id, depth, label)``, where ``(depth, label)`` identifies the weak component.

    Each user takes the maximum label within a few hops, then the graph is contracted by label and
    processed recursively. Each level shrinks a chain by a constant factor, so the recursion depth
    is logarithmic in the chain's length.
    """
    undirected_links = with_self_links(
        to_bidirectional_links(graph.edges.toDF("user_a", "user_b")), graph.vertices
    )
    with Links(undirected_links, graph.hot) as links:
        labels = LabelPropagation(links).run(
            _init_labels(graph.vertices), HOPS_PER_SNAPSHOT
        )
    labels = labels.select("user_id", "label")
    label_edges = _join_endpoint_labels(graph, labels).select(
        "follower_label", "followee_label"
    )
    contracted = Graph(
        label_edges.filter("follower_label != followee_label").toDF(*EDGE_KEY)
    )
    if not contracted.edge_count:
        return labels.select("user_id", F.lit(0).alias("depth"), "label")
    contracted_labels = _weak_component_labels(contracted).toDF(
        "label", "depth", "deeper_label"
    )
    return skew_join(labels, contracted_labels, "label", "left").selectExpr(
        "user_id",
        "coalesce(depth + 1, 0) AS depth",
        "coalesce(deeper_label, label) AS label",
    )


def weak_components(graph: Graph) -> DataFrame:
    """Return ``(user_id, component_id, component_size)`` for connected components, ignoring edge direction."""
    users = materialize(
        _weak_component_labels(graph).select(
            "user_id", F.struct("depth", "label").alias("component")
        )
    )
    components = with_group_totals(
        users,
        "component",
        component_id=(F.min, "user_id"),
        component_size=(F.sum, F.lit(1)),
    )
    return components.select("user_id", "component_id", "component_size")


def _explode_directions(users: DataFrame) -> DataFrame:
    return users.withColumn("outgoing", F.explode(F.lit([True, False])))


def _trim_acyclic_users(links: Links, users: DataFrame) -> DataFrame:
    """Trim chains and trees, keeping users that both reach a cycle and are reachable from one.

    Each user tracks its remaining in-degree and out-degree, and is trimmed when either reaches 0.
    Only newly trimmed users message their neighbours, so trimming the tail of a long chain needs
    no full passes.
    """
    is_self_link = F.col("target") == F.col("user_id")
    receiver = F.col("target").alias("user_id")
    directions = {"along": F.col("outgoing"), "against": ~F.col("outgoing")}
    message_counts = {
        name: F.count_if(~is_self_link & direction)
        for name, direction in directions.items()
    }
    is_active = F.least(*directions) > 0

    def decrement_degrees(messages: DataFrame) -> DataFrame:
        remaining = (
            (F.max(F.when(is_self_link, F.col(name))) - removed).alias(name)
            for name, removed in message_counts.items()
        )
        updated = (
            messages.filter(is_self_link | F.col("fresh"))
            .groupBy(receiver)
            .agg(*remaining, F.max(is_self_link & is_active).alias("stayed"))
        )
        return _explode_directions(
            updated.select(
                "user_id", *directions, (F.col("stayed") & ~is_active).alias("fresh")
            )
        )

    by_receiver = links.deliver(_explode_directions(users)).groupBy(receiver)
    degrees = by_receiver.agg(
        *(count.alias(name) for name, count in message_counts.items())
    )
    final_state = propagate_until_converged(
        links,
        decrement_degrees,
        _explode_directions(degrees.withColumn("fresh", ~is_active)),
        F.col("fresh"),
    )
    return final_state.filter(is_active & F.col("outgoing")).select("user_id")


def _select_pivot(graph: Graph) -> DataFrame:
    """Select the user with the highest in-degree times out-degree, who is likely in the largest component."""
    degree_product = F.col("followers").cast("double") * F.col("followees")
    return materialize(
        graph.degrees.orderBy(degree_product.desc(), "user_id")
        .limit(1)
        .select("user_id")
    )


def _strong_component_labels(graph: Graph) -> DataFrame:
    """Return ``(user_id, label)``, covering at least every user who shares a cycle with another.

    Each phase propagates the maximum label both forward and backward. A user whose two labels match
    belongs to that label's component. Users who differ in either label cannot share a component,
    so the edges between them are dropped, shrinking the input to the next phase.

    The first phase labels only a pivot. Each edge then carries at most one message per direction,
    and no outside label can mask the pivot's component, which usually contains most of the edges.
    """
    phase_results = []
    while not phase_results or graph.edge_count:
        arcs = explode_endpoints(graph.edges).withColumnRenamed("other", "target")
        with Links(
            with_self_links(arcs, _explode_directions(graph.vertices)),
            graph.hot,
            ["outgoing"],
        ) as links:
            seeds = (
                _trim_acyclic_users(links, graph.vertices)
                if phase_results
                else _select_pivot(graph)
            )
            if phase_results and seeds.isEmpty():
                break
            labels = LabelPropagation(links, ["outgoing"]).run(
                _init_labels(_explode_directions(seeds))
            )
        if not phase_results:
            labels = labels.unionByName(graph.vertices, allowMissingColumns=True)
        label_pairs = materialize(
            labels.groupBy("user_id").agg(
                F.max(F.when(F.col("outgoing"), F.col("label"))).alias("label"),
                F.max(F.when(~F.col("outgoing"), F.col("label"))).alias("reached"),
            )
        )
        phase_results.append(
            label_pairs.filter("label = reached").select("user_id", "label")
        )
        unassigned = label_pairs.filter("(label = reached) IS NOT TRUE").select(
            "user_id", F.struct("label", "reached")
        )
        same_label_edges = _join_endpoint_labels(graph, unassigned).filter(
            "follower_label = followee_label"
        )
        graph = Graph(same_label_edges.filter("follower != followee"))
    return reduce(DataFrame.union, phase_results)


def strong_components(graph: Graph) -> DataFrame:
    """Return ``(user_id, component_id, component_size, traps_rank)`` for strongly connected components.

    ``traps_rank`` marks a rank sink: a component that has edges, none of which leave it.
    """
    all_users = graph.vertices.join(_strong_component_labels(graph), "user_id", "left")
    labels = materialize(
        all_users.select("user_id", F.coalesce("label", _hashed_label()).alias("label"))
    )
    all_edges_internal = F.bool_and(
        F.col("follower_label") == F.col("followee_label")
    ).alias("stays")
    internal_flags = (
        _join_endpoint_labels(graph, labels)
        .groupBy(F.col("follower").alias("user_id"))
        .agg(all_edges_internal)
    )
    components = with_group_totals(
        materialize(labels.join(internal_flags, "user_id", "left")),
        "label",
        component_id=(F.min, "user_id"),
        component_size=(F.sum, F.lit(1)),
        traps_rank=(F.min, "stays"),
    )
    return components.select(
        "user_id", "component_id", "component_size", "traps_rank"
    ).fillna({"traps_rank": False})
