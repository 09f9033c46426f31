"""K-core decomposition: compute each user's core number, ignoring edge direction.

The k-core is the subgraph left after repeatedly removing (peeling) users with fewer than k neighbours.
Many values of k are peeled at once, which determines one base-``RADIX`` digit of every core number.
Users track their remaining neighbour count for each k, and only removed users send messages, so a
long cascade does not reshuffle the edges. The result is exact, with no iteration limit.

For large graphs, upper bounds are first tightened over packed links, as in Montresor et al., "Distributed
k-Core Decomposition" (2013). If the bounds converge, they are the core numbers; otherwise peeling starts from them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.operators.graph import Graph, to_bidirectional_links, undirected_pairs
from kithgraph.plans import packed
from kithgraph.plans.links import Links, propagate_until_converged, with_self_links
from kithgraph.plans.scratch import materialize

RADIX = 16


def _core_upper_bound(users: DataFrame) -> int:
    """Return the largest k such that at least k users have degree k or more.

    The unpartitioned window is cheap because there are few distinct degrees.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("degree")))
    bounds = (
        users.groupBy("degree")
        .count()
        .select(F.least("degree", cumulative_count).alias("bound"))
    )
    return bounds.agg(F.max("bound")).first()[0] or 0


def _refine_core_digit(
    links: Links, users: DataFrame, place_value: int, max_digit: int
) -> DataFrame:
    """Return ``(user_id, core)`` with ``core`` increased by the largest feasible multiple of ``place_value``.

    Each link carries its target's current core as ``floor``. In the iteration state, ``core`` is an
    upper bound, ``before`` is its previous value, and ``left_<d>`` counts the neighbours that can
    still reach ``floor + d * place_value``.
    """
    is_self_link = "target = user_id"
    count_cols = {digit: f"left_{digit}" for digit in range(1, max_digit + 1)}
    level_exprs = [
        f"greatest(0, least({max_digit}, ({bound} - floor) div {place_value})) AS level_{bound}"
        for bound in ("core", "before")
    ]
    count_aggs = [
        F.expr(
            f"sum(if({is_self_link}, {count_col}, int(level_core >= {digit}) - int(level_before >= {digit}))) AS {count_col}"
        )
        for digit, count_col in count_cols.items()
    ]
    bound_aggs = [
        F.max("floor").alias("floor"),
        F.expr(f"max(if({is_self_link}, core, NULL)) AS before"),
    ]
    digit_expr = " + ".join(
        f"int({count_col} >= floor + {digit * place_value})"
        for digit, count_col in count_cols.items()
    )

    def update_bounds(messages: DataFrame) -> DataFrame:
        updates = messages.selectExpr("*", *level_exprs).filter(
            f"{is_self_link} OR level_core != level_before"
        )
        return (
            updates.groupBy("target")
            .agg(*bound_aggs, *count_aggs)
            .selectExpr(
                "target AS user_id",
                f"least(before, floor + {place_value} * ({digit_expr})) AS core",
                "before",
                *count_cols.values(),
            )
        )

    initial_bound = f"least(degree, core + {max_digit * place_value}) AS core"
    state = users.selectExpr(
        "user_id",
        initial_bound,
        "0L AS before",
        *(f"0L AS {count_col}" for count_col in count_cols.values()),
    )
    return propagate_until_converged(
        links, update_bounds, state, F.col("core") != F.col("before")
    ).select("user_id", "core")


def _h_index_rule() -> packed.VertexProgram:
    """Build a vertex program that lowers each user's ``bound`` to the h-index of its neighbours' bounds.

    The h-index is the largest k such that at least k neighbours have a bound of k or more.
    """

    def send_bounds(state):
        return state["bound"], [], {"bound": state["bound"]}

    def update_bounds(state, messages, _):
        (receiver, neighbour_bound, count), bound = messages, state["bound"]
        ends = np.cumsum(bound + 1)
        bin_to_user = np.repeat(np.arange(len(bound)), bound + 1)
        starts = ends - bound - 1
        prefix_sums = np.r_[
            0,
            np.cumsum(
                np.bincount(
                    starts[receiver] + np.minimum(neighbour_bound, bound[receiver]),
                    count,
                    ends[-1],
                )
            ),
        ]
        is_feasible = (
            prefix_sums[ends][bin_to_user] - prefix_sums[:-1]
            >= np.arange(ends[-1]) - starts[bin_to_user]
        )
        new_bound = np.add.reduceat(is_feasible.astype(np.int64), starts) - 1
        return {"bound": new_bound, "moved": new_bound != bound}

    return packed.VertexProgram(send_bounds, update_bounds, fold=None)


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(user_id, core_number)``, the largest k for which each user is in the k-core."""
    degrees = graph.degrees.selectExpr("user_id", "followers + followees AS degree")
    neighbours = to_bidirectional_links(materialize(undirected_pairs(graph.edges)))
    undirected_links = with_self_links(neighbours, graph.vertices)
    cores = graph.vertices.selectExpr("user_id", "0L AS core")
    place_value = 1
    upper_bound = _core_upper_bound(degrees)
    if graph.edge_count >= packed.MANY_EDGES:
        bounds = degrees.selectExpr(
            "user_id", f"least(degree, {upper_bound}) AS bound", "true AS moved"
        )
        with graph.packed(neighbours) as packed_links:
            bounds, unconverged = packed_links.run_while(
                bounds, _h_index_rule(), F.col("moved"), packed.MAX_ROUNDS
            )
        if not unconverged:
            return bounds.selectExpr("user_id", "int(bound) AS core_number")
        degrees = bounds.selectExpr("user_id", "bound AS degree")
    while place_value * RADIX <= upper_bound:
        place_value *= RADIX
    while 0 < place_value <= upper_bound:
        with Links(
            graph.attach(undirected_links, "target", cores.toDF("user_id", "floor")),
            graph.hot,
        ) as links:
            cores = _refine_core_digit(
                links,
                cores.join(degrees, "user_id"),
                place_value,
                min(RADIX - 1, upper_bound // place_value),
            )
        place_value //= RADIX
    return cores.selectExpr("user_id", "int(core) AS core_number")
