"""Trace how new topic interests spread over time from users to their followers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.changes import frequency_changes
from kithgraph.operators.graph import Graph
from kithgraph.operators.interests import INTEREST_THRESHOLD, TOPICS, extract_interests
from kithgraph.plans.scratch import LoopState, materialize
from kithgraph.plans.skew import skew_join, with_group_totals


def find_adoptions(
    profiles: DataFrame,
    updates: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return ``(user_id, topic, adopted_at)`` for the first update showing an interest not in the user's profile."""
    qualifying_updates = frequency_changes(updates).filter(
        F.col("topic").isin(*topics) & (F.col("freq") >= threshold)
    )
    first_seen = qualifying_updates.groupBy("user_id", "topic").agg(
        F.min("event_time").alias("adopted_at")
    )
    return first_seen.join(
        extract_interests(profiles, threshold, topics),
        ["user_id", "topic"],
        "left_anti",
    )


def _with_sources(graph: Graph, adoptions: DataFrame) -> DataFrame:
    """Add ``source_id``: the last followee to adopt the topic before the user. Ties go to the larger id."""
    adopter_edges = graph.attach(graph.edges, "follower", adoptions)
    exposures = graph.attach(
        adopter_edges,
        "followee",
        adoptions.withColumnRenamed("adopted_at", "seen_at"),
        also=["topic"],
    )
    prior_exposures = exposures.filter("seen_at < adopted_at").groupBy(
        F.col("follower").alias("user_id"), "topic"
    )
    sources = prior_exposures.agg(
        F.max(F.struct("seen_at", "followee"))["followee"].alias("source_id")
    )
    return adoptions.join(sources, ["user_id", "topic"], "left")


def _with_roots(adoptions: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` by pointer jumping, which halves every ``source_id`` chain per iteration."""
    state = adoptions.selectExpr(
        "*",
        "coalesce(source_id, user_id) AS root_id",
        "if(source_id IS NULL, 0, 1) AS depth",
        "depth = 0 AS arrived",
    )
    loop = LoopState()
    while True:
        state = loop.save(state, travelling=F.count_if(~F.col("arrived")))
        if not loop.metrics["travelling"]:
            return state.drop("arrived")
        pointers = state.selectExpr(
            "user_id AS root_id", "topic", "struct(root_id, depth, arrived) AS next"
        )
        unresolved = skew_join(
            state.filter("NOT arrived"), pointers, ["root_id", "topic"]
        )
        state = state.filter("arrived").union(
            unresolved.selectExpr(
                *adoptions.columns, "next.root_id", "depth + next.depth", "next.arrived"
            )
        )


def interest_cascades(graph: Graph, adoptions: DataFrame) -> DataFrame:
    """Add ``source_id``, ``root_id``, ``depth`` and ``cascade_size`` to the output of :func:`find_adoptions`.

    An adoption's source is the last followee to adopt the topic before it. A user with no source, whether
    or not they are in the graph, is the root of a new cascade, at depth 0. Chains may be of any length.
    """
    with_roots = _with_roots(_with_sources(graph, materialize(adoptions)))
    cascades = with_roots.withColumn("cascade", F.struct("topic", "root_id"))
    return with_group_totals(cascades, "cascade", cascade_size=(F.sum, F.lit(1))).drop(
        "cascade"
    )
