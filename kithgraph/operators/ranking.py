"""Influence scores: PageRank, its variants, and HITS hubs and authorities.

One PageRank iteration sets a user's rank to ``(1 - d) * t + d * (c + m * t)``, where ``d`` is the
damping factor, ``c`` the sum of contributions from followers, ``m`` the dangling mass (the rank of
users who follow nobody), and ``t`` the user's restart probability. Unless stated otherwise,
functions run a fixed number of iterations rather than iterating to convergence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.numbers import finite_or_null, power_of_two_floor, sum_or_zero
from kithgraph.operators.graph import Graph
from kithgraph.operators.interests import (
    INTEREST_THRESHOLD,
    TOPICS,
    is_interested,
    merge_profiles,
)
from kithgraph.operators.structure import TOP_USERS, most_followed_order
from kithgraph.plans.links import Links
from kithgraph.plans.literals import create_literal_df
from kithgraph.plans.ordering import top_n
from kithgraph.plans.packed import ROUNDS_PER_SNAPSHOT, PackedLinks, VertexProgram
from kithgraph.plans.parallel import run_concurrently
from kithgraph.plans.scratch import LoopState, Snapshot, materialize

ITERATIONS = 10
DAMPING = 0.85
NOISE_FLOOR = 1e-12


def validate_iterations(iterations: int) -> None:
    """Raise ``ValueError`` if ``iterations`` is negative. Zero is valid and yields the initial state."""
    if iterations < 0:
        raise ValueError(f"iterations must not be negative, got {iterations}")


def _rank_rule(rank_cols: Sequence[str], damping: float) -> VertexProgram:
    """Build a vertex program that splits each user's ranks evenly among their followees.

    Rank not propagated along an edge is redistributed by restart probability. The totals cover only
    non-dangling users: ranks sum to 1, so the dangling mass needs no separate aggregation.
    """

    def send_messages(state):
        ranks = np.column_stack([state.pop(rank_col) for rank_col in rank_cols])
        followees = state["followees"]
        return (
            ranks / np.maximum(followees, 1)[:, None],
            [column[followees > 0].sum() for column in ranks.T],
            state,
        )

    def update_state(state, messages, totals):
        for rank_col, contributions, non_dangling_mass in zip(
            rank_cols, messages.T, totals
        ):
            state[rank_col] = (
                damping * contributions
                + (1 - damping * non_dangling_mass) * state[f"{rank_col}_restart"]
            )
        return state

    return VertexProgram(send_messages, update_state, forgets=True)


def _convergence_rule(damping: float, tolerance: float) -> VertexProgram:
    """Build a PageRank vertex program that stops updating once the L1 change falls below ``tolerance``.

    The prior ``page_rank`` is stored in ``previous``. Vertices retain their rank and send only contribution
    deltas. The difference of two close doubles is exact and has few significant bits, so messages shrink
    as the ranks converge.
    """

    def send_messages(state):
        rank = state["page_rank"]
        previous = state.pop("previous")
        followees = state["followees"]
        contribution_deltas = rank / np.maximum(followees, 1) - previous / np.maximum(
            followees, 1
        )
        rank_deltas = rank - previous
        return (
            contribution_deltas[:, None],
            [rank_deltas[followees == 0].sum(), np.abs(rank_deltas).sum()],
            state,
        )

    def update_state(state, messages, totals):
        previous = state["page_rank"]
        restart = state["page_rank_restart"]
        started = state["rounds"] > 0
        if started.all() and totals[1] < tolerance:
            return state | {"previous": previous}
        rank = np.where(started, previous, (1 - damping) * restart) + damping * (
            messages[:, 0] + totals[0] * restart
        )
        return state | {
            "page_rank": rank,
            "previous": previous,
            "rounds": state["rounds"] + 1,
        }

    return VertexProgram(send_messages, update_state)


class RankIteration:
    """Synchronous PageRank iterations for one or more rank columns over the same edges.

    The state has one row per vertex with ``user_id``, ``followees`` and the rank columns, which each sum to 1.
    Other numeric and boolean columns are passed through. ``restart_probs`` maps each rank column to its
    per-row restart probability.
    """

    def __init__(self, restart_probs: Mapping[str, Column], damping: float = DAMPING):
        if not 0 <= damping < 1:
            raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
        self._restarts = {
            f"{rank_col}_restart": prob for rank_col, prob in restart_probs.items()
        }
        self._rule = _rank_rule(list(restart_probs), damping)
        self._damping = damping
        self.width = len(restart_probs)

    def step(
        self,
        links: PackedLinks,
        state: DataFrame,
        rounds: int = 1,
        tolerance: float | None = None,
    ) -> DataFrame:
        """Advance the state by ``rounds`` iterations.

        Setting ``tolerance`` requires the columns from :func:`_init_convergence_state`.
        """
        program = (
            self._rule
            if tolerance is None
            else _convergence_rule(self._damping, tolerance)
        )
        return links.run(state.withColumns(self._restarts), program, rounds).drop(
            *self._restarts
        )


def _uniform_rank(graph: Graph) -> Column:
    return F.lit(1 / max(graph.vertex_count, 1))


def build_pagerank_iteration(graph: Graph, damping: float = DAMPING) -> RankIteration:
    """Build the standard PageRank iteration, with a uniform restart probability."""
    return RankIteration({"page_rank": _uniform_rank(graph)}, damping)


def init_uniform_ranks(graph: Graph) -> DataFrame:
    """Return an initial state in which every vertex has the same ``page_rank``."""
    return graph.degrees.select(
        "user_id", "followees", _uniform_rank(graph).alias("page_rank")
    )


def _init_convergence_state(graph: Graph) -> DataFrame:
    return init_uniform_ranks(graph).withColumns(
        {"previous": F.lit(0.0), "rounds": F.lit(0)}
    )


def _rank_delta() -> Column:
    return F.abs(F.col("page_rank") - F.col("previous"))


def _iterate(
    graph: Graph, iteration: RankIteration, state: DataFrame, iterations: int
) -> DataFrame:
    """Run a fixed number of iterations and return the final state."""
    validate_iterations(iterations)
    loop = LoopState()
    with graph.packed_for(iterations * iteration.width) as links:
        for completed in range(
            0, iterations if graph.vertex_count else 0, ROUNDS_PER_SNAPSHOT
        ):
            state = loop.save(
                iteration.step(
                    links, state, min(ROUNDS_PER_SNAPSHOT, iterations - completed)
                )
            )
    return state


def pagerank(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(user_id, page_rank)`` for every vertex. The ranks sum to 1."""
    ranks = _iterate(
        graph,
        build_pagerank_iteration(graph, damping),
        init_uniform_ranks(graph),
        iterations,
    )
    return ranks.select("user_id", "page_rank")


def pagerank_converged(
    graph: Graph, tolerance: float = 1e-4, damping: float = DAMPING
) -> DataFrame:
    """Return ``(user_id, page_rank, rounds)`` after the first iteration with an L1 change below ``tolerance``."""
    if tolerance < NOISE_FLOOR:
        raise ValueError(
            f"a tolerance below {NOISE_FLOOR} may never be met in double precision"
        )
    iteration = build_pagerank_iteration(graph, damping)
    state = _init_convergence_state(graph)
    loop = LoopState()
    estimated_rounds = math.log(tolerance, damping) if damping else 1
    with graph.packed_for(estimated_rounds) as links:
        while graph.vertex_count and loop.metrics.get("change", math.inf) >= tolerance:
            state = loop.save(
                iteration.step(links, state, ROUNDS_PER_SNAPSHOT, tolerance),
                change=F.sum(_rank_delta()),
            )
    return state.select("user_id", "page_rank", "rounds")


def pagerank_trace(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each iteration's total and maximum rank change, redistributed dangling mass and resulting total rank."""
    validate_iterations(iterations)
    iteration = build_pagerank_iteration(graph, damping)
    state = _init_convergence_state(graph)
    loop = LoopState()
    rows = []
    dangling = sum_or_zero(F.when(F.col("followees") == 0, F.col("page_rank")))
    metrics = {
        "moved": F.sum(_rank_delta()),
        "most": F.max(_rank_delta()),
        "dangling": dangling,
        "total": F.sum("page_rank"),
    }
    prev_dangling_mass = state.agg(dangling).first()[0]
    with graph.packed_links as links:
        for round_index in range(iterations if graph.vertex_count else 0):
            state = loop.save(iteration.step(links, state, tolerance=0.0), **metrics)
            deltas = (
                loop.metrics[name] if loop.metrics[name] >= NOISE_FLOOR else 0.0
                for name in ("moved", "most")
            )
            rows.append(
                (round_index + 1, *deltas, prev_dangling_mass, loop.metrics["total"])
            )
            prev_dangling_mass = loop.metrics["dangling"]
    schema = "round_no int, total_change double, max_change double, dangling_mass double, total_rank double"
    return create_literal_df(graph.spark, rows, schema)


def _scored_vertices(graph: Graph, scores: DataFrame) -> DataFrame:
    """Return each vertex's degrees and its maximum finite, positive ``score``, defaulting to 0."""
    max_scores = (
        scores.filter(finite_or_null(F.col("score")) > 0)
        .groupBy("user_id")
        .agg(F.max("score").alias("score"))
    )
    return graph.degrees.join(max_scores, "user_id", "left").fillna({"score": 0.0})


def rank_contributions(graph: Graph, scores: DataFrame) -> DataFrame:
    """Return ``(user_id, contribution)``: the total each followee receives when users split their score evenly."""
    senders = _scored_vertices(graph, scores).filter("followees > 0")
    shares = senders.select(
        "user_id", (F.col("score") / F.col("followees")).alias("share")
    )
    contributions = graph.attach(graph.edges, "follower", shares)
    return contributions.groupBy(F.col("followee").alias("user_id")).agg(
        F.sum("share").alias("contribution")
    )


def dangling_mass(graph: Graph, scores: DataFrame) -> DataFrame:
    """Return one row of ``(dangling_users, dangling_mass, total_mass)``. Dangling users have no followees."""
    is_dangling = F.col("followees") == 0
    return _scored_vertices(graph, scores).agg(
        F.count_if(is_dangling).alias("dangling_users"),
        sum_or_zero(F.when(is_dangling, F.col("score"))).alias("dangling_mass"),
        sum_or_zero("score").alias("total_mass"),
    )


def pagerank_from_scores(
    graph: Graph,
    scores: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(user_id, start_rank, page_rank)``, initializing ranks from scores normalized to sum to 1.

    Falls back to uniform initial ranks if no vertex has a finite, positive score.
    """
    scored = Snapshot(_scored_vertices(graph, scores), greatest=F.max("score"))
    start_rank = _uniform_rank(graph)
    if scored.metrics["greatest"]:
        # Divide by the maximum score first so that summing very large scores cannot overflow.
        scaled_score = F.col("score") / scored.metrics["greatest"]
        start_rank = scaled_score / scored.rows.agg(F.sum(scaled_score)).first()[0]
    state = scored.rows.select(
        "user_id",
        "followees",
        start_rank.alias("start_rank"),
        start_rank.alias("page_rank"),
    )
    ranks = _iterate(graph, build_pagerank_iteration(graph, damping), state, iterations)
    return ranks.select("user_id", "start_rank", "page_rank")


def topic_pagerank(
    graph: Graph,
    profiles: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return ``user_id`` and one ``<topic>_rank`` per topic, restarting at users interested in that topic.

    All topics share each pass over the edges. A topic with no interested users has null ranks.
    """
    interests = profiles.select(
        "user_id", *(is_interested(topic, threshold).alias(topic) for topic in topics)
    )
    users = graph.degrees.join(merge_profiles(interests, topics), "user_id", "left")
    flagged = Snapshot(
        users.select(
            "user_id",
            "followees",
            *(F.coalesce(topic, F.lit(False)).alias(topic) for topic in topics),
        ),
        **{topic: F.count_if(topic) for topic in topics},
    )
    seed_counts = flagged.metrics
    restart_probs = {
        f"{topic}_rank": F.col(topic).cast("double") / max(seed_counts[topic], 1)
        for topic in topics
    }
    state = flagged.rows.withColumns(restart_probs)
    ranks = _iterate(graph, RankIteration(restart_probs, damping), state, iterations)
    columns = (
        F.when(F.lit(seed_counts[topic] > 0), F.col(f"{topic}_rank")).alias(
            f"{topic}_rank"
        )
        for topic in topics
    )
    return ranks.select("user_id", *columns)


def list_members(graph: Graph, lists: DataFrame) -> DataFrame:
    """Return the distinct ``(list_name, user_id)`` rows for users present in the graph."""
    return materialize(
        graph.vertices.join(lists.select("list_name", "user_id").distinct(), "user_id")
    )


def personalized_pagerank(
    graph: Graph,
    lists: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(list_name, user_id, page_rank)`` for random walks that restart at each list's members.

    The state is sparse: it holds only users that a list's walk has reached. Rank not propagated along
    an edge is redistributed to the members, so the dangling mass needs no separate pass.
    """
    validate_iterations(iterations)
    members = list_members(graph, lists)
    list_sizes = members.groupBy("list_name").agg(F.count("*").alias("size"))
    seeds = materialize(members.join(list_sizes, "list_name"))
    arcs_with_degree = graph.attach(
        graph.arcs(), "user_id", graph.degrees.select("user_id", "followees")
    )
    damped_sum = F.sum(damping * F.col("page_rank") / F.col("followees")).alias(
        "page_rank"
    )
    restart_share = ((1 - F.coalesce("arrived", F.lit(0.0))) / F.col("size")).alias(
        "page_rank"
    )
    state = seeds.select("list_name", "user_id", (1 / F.col("size")).alias("page_rank"))
    loop = LoopState()
    with Links(arcs_with_degree, graph.hot) as links:
        for _ in range(iterations):
            contributions = (
                links.deliver(state)
                .groupBy("list_name", F.col("target").alias("user_id"))
                .agg(damped_sum)
            )
            saved_contributions = loop.save(contributions)
            totals = saved_contributions.groupBy("list_name").agg(
                F.sum("page_rank").alias("arrived")
            )
            restart_ranks = seeds.join(totals, "list_name", "left").select(
                "list_name", "user_id", restart_share
            )
            state = saved_contributions.unionByName(restart_ranks)
    return state.groupBy("list_name", "user_id").agg(
        F.sum("page_rank").alias("page_rank")
    )


def hubs_and_authorities(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Return ``(user_id, authority, hub)`` using Kleinberg's HITS algorithm. Each score column sums to 1.

    Scaling commutes with summation, so each pass normalizes by the previous pass's total.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")

    def send_messages(state):
        return state["score"][:, None], [state["score"].sum()], {}

    def update_state(_, messages, totals):
        return {"score": messages[:, 0] / totals[0]}

    def normalize(loop: LoopState, scores: DataFrame) -> DataFrame:
        saved_scores = loop.save(scores, total=F.sum("score"))
        return saved_scores.withColumn(
            "score", F.col("score") / (loop.metrics["total"] or 1.0)
        )

    program = VertexProgram(send_messages, update_state)
    passes = 2 * iterations - 1
    authorities = graph.vertices.withColumn("score", F.lit(1.0))
    loop = LoopState()
    with graph.packed(graph.arcs(), graph.arcs(backward=True)) as links:
        for completed in range(0, passes, ROUNDS_PER_SNAPSHOT):
            authorities = normalize(
                loop,
                links.run(
                    authorities,
                    program,
                    min(ROUNDS_PER_SNAPSHOT, passes - completed),
                    completed,
                ),
            )
        hubs = normalize(LoopState(), links.run(authorities, program, 1, passes))
    return authorities.toDF("user_id", "authority").join(
        hubs.toDF("user_id", "hub"), "user_id"
    )


def ranked_vs_followed(
    graph: Graph, ranks: DataFrame, count: int = TOP_USERS
) -> DataFrame:
    """Return the top users by PageRank or follower count, with their position in each list.

    Ranks are sorted by ``n * page_rank`` rounded to six decimals, so that floating-point summation
    order cannot decide a tie.
    """
    users = materialize(
        ranks.join(graph.degrees.select("user_id", "followers"), "user_id")
    )
    rank_order = [
        F.round(F.col("page_rank") * graph.vertex_count, 6).desc(),
        F.asc("user_id"),
    ]
    top_by_rank = top_n(users, rank_order, count, "rank_place")
    top_by_followers = top_n(
        users.filter("followers > 0"), most_followed_order(), count, "follower_place"
    )
    return top_by_rank.join(
        top_by_followers, ["user_id", "page_rank", "followers"], "full"
    )


def rank_by_follower_band(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Aggregate PageRank statistics by power-of-two bands of follower count."""
    users = ranks.join(graph.degrees, "user_id")
    return users.groupBy(power_of_two_floor(F.col("followers")).alias("band")).agg(
        F.count("*").alias("users"),
        F.sum("page_rank").alias("total_rank"),
        F.min("page_rank").alias("min_rank"),
        F.max("page_rank").alias("max_rank"),
    )


def rank_movers(old: Graph, new: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Return ``(user_id, old_rank, new_rank, rank_ratio)``. A rank is null if the user is not in that graph."""
    before, after = run_concurrently(
        old.spark, lambda: pagerank(old, iterations), lambda: pagerank(new, iterations)
    )
    joined = before.toDF("user_id", "old_rank").join(
        after.toDF("user_id", "new_rank"), "user_id", "full"
    )
    return joined.withColumn("rank_ratio", F.col("new_rank") / F.col("old_rank"))
