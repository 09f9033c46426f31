"""Follow event analytics: follow-backs, sessions, trending users and follows by topic interest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.utc import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    time_bucket,
    time_bucket_start,
)
from kithgraph.operators.changes import has_pair_and_time
from kithgraph.operators.graph import EDGE_KEY
from kithgraph.operators.interests import TOPICS
from kithgraph.plans.literals import explode_records
from kithgraph.plans.ordering import running_agg_by_group, top_n_per_group
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys, skew_join

MAX_LATENESS = DAY
FOLLOW_BACK_WINDOW = DAY
SESSION_GAP = timedelta(minutes=10)


def is_late() -> Column:
    """Check whether an event was first received more than a day after its event time."""
    return micros_between("event_time", "received_time") > to_micros(MAX_LATENESS)


def filter_valid_follows(events: DataFrame) -> DataFrame:
    """Return ``(event_id, follower, followee, event_time)`` for complete follow events, keeping duplicates."""
    follows = events.filter(has_pair_and_time() & (F.col("event_kind") == "follow"))
    return follows.select("event_id", *EDGE_KEY, "event_time")


def filter_on_time_follows(events: DataFrame) -> DataFrame:
    """Drop late events, then apply :func:`filter_valid_follows`."""
    return filter_valid_follows(events.filter(~is_late()))


def classify_event() -> Column:
    """Classify an event as ``invalid``, ``other_kind``, ``late`` or ``accepted``."""
    return (
        F.when(~has_pair_and_time() | F.col("event_kind").isNull(), "invalid")
        .when(~F.col("event_kind").isin("follow", "unfollow"), "other_kind")
        .when(is_late(), "late")
        .otherwise("accepted")
    )


def find_follow_backs(follows: DataFrame) -> DataFrame:
    """Return each distinct follow reciprocated within a day, with ``back_time`` and ``back_event_id``.

    The follow-back is the first strictly later follow in the opposite direction. Each follow is emitted
    twice: as a probe row for its own direction (``lane``) and as a candidate follow-back for the other.
    Each direction is sorted by descending time, so a running minimum finds the follow-back without
    joining a follow to all later ones.
    """
    is_forward = F.col("follower") < F.col("followee")
    non_self_follows = follows.filter(F.col("follower") != F.col("followee"))
    exploded = non_self_follows.select(
        "*",
        F.least(*EDGE_KEY).alias("user_a"),
        F.greatest(*EDGE_KEY).alias("user_b"),
        explode_records(
            [
                {"lane": is_forward, "answers": F.lit(False)},
                {"lane": ~is_forward, "answers": F.lit(True)},
            ]
        ),
    )
    group_cols = ["user_a", "user_b", "lane"]
    follow_back = F.when(
        F.col("answers"),
        F.expr("struct(event_time AS back_time, event_id AS back_event_id)"),
    )
    order_cols = [F.desc("event_time"), "answers", "event_id"]
    matched = running_agg_by_group(
        exploded,
        group_cols,
        order_cols,
        HotKeys.find(exploded, *group_cols),
        "first",
        F.min,
        follow_back,
    )
    within_window = micros_between("event_time", "first.back_time") <= to_micros(
        FOLLOW_BACK_WINDOW
    )
    return matched.filter(~F.col("answers") & within_window).select(
        *follows.columns, "first.*"
    )


def sessionize_follows(follows: DataFrame) -> DataFrame:
    """Return ``(follower, burst_start, burst_end, follow_count, followee_count)`` per session of distinct follows.

    A gap of more than ten minutes starts a new session. Events are pre-aggregated into ten-minute
    buckets, which cannot contain such a gap, so each follower's window runs over buckets instead of events.
    """
    edge_buckets = materialize(
        follows.groupBy(
            *EDGE_KEY, time_bucket("event_time", SESSION_GAP).alias("slot")
        ).agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("follows"),
        )
    )
    follower_buckets = edge_buckets.groupBy("follower", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    follower_window = Window.partitionBy("follower").orderBy("slot")
    is_same_session = micros_between(
        F.lag("last").over(follower_window), "first"
    ) <= to_micros(SESSION_GAP)
    session_starts = follower_buckets.withColumn(
        "opening", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    sessions = session_starts.select(
        "follower", "slot", F.max("opening").over(follower_window).alias("burst_start")
    )
    return (
        skew_join(edge_buckets, sessions, ["follower", "slot"])
        .groupBy("follower", "burst_start")
        .agg(
            F.max("last").alias("burst_end"),
            F.sum("follows").alias("follow_count"),
            F.count_distinct("followee").alias("followee_count"),
        )
    )


def new_followers_per_window(follows: DataFrame) -> DataFrame:
    """Return ``(window_start, user_id, new_followers)`` for 24-hour windows sliding every six hours."""
    windowed = follows.withColumn(
        "window", F.window("event_time", "24 hours", "6 hours")
    )
    grouped = windowed.groupBy(
        F.col("window.start").alias("window_start"), F.col("followee").alias("user_id")
    )
    return grouped.agg(F.count_distinct("follower").alias("new_followers"))


def top_users_per_window(new_follower_counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` users by new followers in each window, with their rank in ``place``."""
    return top_n_per_group(
        new_follower_counts, ["window_start"], [F.desc("new_followers"), "user_id"], n
    )


def hourly_topic_follows(
    follows: DataFrame, interest_flags: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Aggregate distinct follows into ``(hour_start, topic, fan_follows, shared_follows)``.

    ``interest_flags`` has one row per user and one flag per topic. ``fan_follows`` counts follows by users
    interested in the topic. ``shared_follows`` counts those whose followee is also interested, which lets
    that topic's recommendations propagate along the edge.
    """
    flagged = follows
    for endpoint, how in zip(EDGE_KEY, ("inner", "left")):
        flags = interest_flags.select(
            F.col("user_id").alias(endpoint),
            F.struct(*topics).alias(f"{endpoint}_likes"),
        )
        flagged = HotKeys.find(follows, endpoint).join(flagged, flags, endpoint, how)
    per_topic = explode_records(
        {
            "topic": F.lit(topic),
            "fan": F.col("follower_likes")[topic],
            "shared": F.col("followee_likes")[topic],
        }
        for topic in topics
    )
    hourly_follows = flagged.select(
        time_bucket_start(time_bucket("event_time", HOUR), HOUR).alias("hour_start"),
        per_topic,
    )
    return (
        hourly_follows.filter("fan")
        .groupBy("hour_start", "topic")
        .agg(
            F.count("*").alias("fan_follows"),
            F.count_if("shared").alias("shared_follows"),
        )
    )
