"""Predict the probability that a new follow is reciprocated within a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.utc import to_micros, micros_between
from kithgraph.learning.linear import DIGITS, fit_logistic
from kithgraph.operators.activity import (
    SESSION_GAP,
    find_follow_backs,
    filter_valid_follows,
)
from kithgraph.operators.graph import EDGE_KEY, Graph
from kithgraph.operators.interests import build_interest_bitmasks
from kithgraph.operators.structure import with_friend_counts
from kithgraph.plans.ordering import running_agg_by_group
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys


def _feature_columns() -> dict[str, Column]:
    """Return point-in-time features, using only the crawled graph, the profiles and strictly earlier follows."""

    def user_attr(role: str, name: str) -> Column:
        return F.coalesce(F.col(f"{role}_traits.{name}"), F.lit(0))

    reciprocity_rate = (user_attr("followee", "friends") + 0.25) / (
        user_attr("followee", "followers") + 1
    )
    gap_micros = micros_between("previous_time", "event_time")
    return {
        "returned_share": reciprocity_rate,
        "log_returned_share": F.log(reciprocity_rate),
        "followee_followers": F.log1p(user_attr("followee", "followers")),
        "followee_followees": F.log1p(user_attr("followee", "followees")),
        "followee_follows_nobody": user_attr("followee", "followees") == 0,
        "follower_followees": F.log1p(user_attr("follower", "followees")),
        "follower_is_new": user_attr("follower", "followers")
        + user_attr("follower", "followees")
        == 0,
        "shared_interests": F.bit_count(
            user_attr("follower", "likes").bitwiseAND(user_attr("followee", "likes"))
        ),
        "already_followed": F.col("already_followed").isNotNull(),
        "is_itself_an_answer": F.coalesce(
            F.col("reverse_time") < F.col("event_time"), F.lit(False)
        ),
        "in_a_spree": F.coalesce(gap_micros <= to_micros(SESSION_GAP), F.lit(False)),
    }


def _join_feature_inputs(
    examples: DataFrame, graph: Graph, profiles: DataFrame
) -> DataFrame:
    """Join the columns required by :func:`_feature_columns` onto ``examples``."""
    hot_keys = {role: HotKeys.find(examples, role) for role in EDGE_KEY}
    users = materialize(
        with_friend_counts(graph).join(
            build_interest_bitmasks(profiles), "user_id", "full"
        )
    )
    previous_times = running_agg_by_group(
        examples.select("follower", "event_time").distinct(),
        ["follower"],
        ["event_time"],
        hot_keys["follower"],
        "previous_time",
        F.max,
        F.col("event_time"),
        with_current=False,
    )
    reverse_follows = (
        examples.groupBy(*EDGE_KEY)
        .agg(F.min("event_time"))
        .toDF("followee", "follower", "reverse_time")
    )
    reverse_edges = graph.edges.toDF("followee", "follower").withColumn(
        "already_followed", F.lit(True)
    )

    joined = hot_keys["follower"].join(
        examples, previous_times, ["follower", "event_time"]
    )
    for lookup in (reverse_follows, reverse_edges):
        joined = hot_keys["follower"].join(joined, lookup, EDGE_KEY, "left")
    for role in EDGE_KEY:
        user_attrs = users.select(
            F.col("user_id").alias(role), F.struct("*").alias(f"{role}_traits")
        )
        joined = hot_keys[role].join(joined, user_attrs, role, "left")
    return joined


def predict_follow_backs(
    events: DataFrame, graph: Graph, profiles: DataFrame, held_out: Column
) -> DataFrame:
    """Return ``(event_id, followed_back, probability)`` for the follows that match ``held_out``.

    A logistic regression is trained on the other follows. ``graph`` must predate the events.
    """
    examples = materialize(
        filter_valid_follows(events).filter("follower != followee").distinct()
    )
    reciprocated = find_follow_backs(examples).select(
        "event_id", F.lit(True).alias("followed_back")
    )
    labelled = _join_feature_inputs(examples, graph, profiles).join(
        reciprocated, "event_id", "left"
    )
    dataset = materialize(labelled.fillna({"followed_back": False}))
    features = _feature_columns()
    model = fit_logistic(dataset.filter(~held_out), features, F.col("followed_back"))
    probability = F.round(model.probability(features), DIGITS).alias("probability")
    return dataset.filter(held_out).select("event_id", "followed_back", probability)
