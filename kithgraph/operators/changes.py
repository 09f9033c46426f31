"""Reconstruct the graph and profiles over time from an initial snapshot and its change logs.

Logs may contain duplicate, late and out-of-order events. Changes are applied in ``event_time``
order, with ties broken by change id. Both are null for snapshot rows, which therefore precede
every change because Spark sorts nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.utc import utc_date
from kithgraph.operators.graph import EDGE_KEY, drop_incomplete_pairs, distinct_edges
from kithgraph.operators.interests import INTEREST_THRESHOLD, TOPICS, unpivot_profiles
from kithgraph.operators.structure import TOP_USERS, most_followed_order
from kithgraph.plans.ordering import (
    row_number_by_group,
    running_agg_by_group,
    top_n_per_group,
)
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys, bounded_partition_count

EVENT_ORDER = ("event_time", "event_id")
UPDATE_ORDER = ("event_time", "update_id")


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest_rows = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("last")
    )
    return latest_rows.select(*key, "last.*").select(*rows.columns)


def has_pair_and_time() -> Column:
    """Check that an event has a non-null ``follower``, ``followee`` and ``event_time``."""
    return (
        F.col("follower").isNotNull()
        & F.col("followee").isNotNull()
        & F.col("event_time").isNotNull()
    )


def edge_changes(events: DataFrame) -> DataFrame:
    """Return valid follows and unfollows as ``(follower, followee, following, event_time, event_id)``."""
    valid_events = events.filter(
        has_pair_and_time() & F.col("event_kind").isin("follow", "unfollow")
    )
    return valid_events.select(
        *EDGE_KEY, (F.col("event_kind") == "follow").alias("following"), *EVENT_ORDER
    )


def edges_as_changes(edges: DataFrame) -> DataFrame:
    """Convert edges to the :func:`edge_changes` schema, as follows that precede the log."""
    null_order_cols = {
        "event_time": F.lit(None).cast("timestamp"),
        "event_id": F.lit(None).cast("long"),
    }
    return edges.select(*EDGE_KEY, F.lit(True).alias("following")).withColumns(
        null_order_cols
    )


def get_active_edges(edge_states: DataFrame) -> DataFrame:
    """Return ``(follower, followee, last_follow_time)`` for active edges, given each pair's latest change."""
    return edge_states.filter("following").select(
        *EDGE_KEY, F.col("event_time").alias("last_follow_time")
    )


def current_edges(
    follows: DataFrame, events: DataFrame, before: datetime | Column | None = None
) -> DataFrame:
    """Return the edges after applying all events, or only those earlier than ``before``.

    Only the log is sorted. The snapshot is merged with each pair's latest change in a hash aggregate.
    """
    changes = edge_changes(events)
    if before is not None:
        changes = changes.filter(F.col("event_time") < before)
    latest_changes = latest(changes, EDGE_KEY, EVENT_ORDER).drop("event_id")
    pairs = (
        drop_incomplete_pairs(follows)
        .unionByName(latest_changes, allowMissingColumns=True)
        .groupBy(*EDGE_KEY)
    )
    is_following = F.coalesce(F.max("following"), F.lit(True)).alias("following")
    return get_active_edges(
        pairs.agg(is_following, F.max("event_time").alias("event_time"))
    )


def frequency_changes(updates: DataFrame) -> DataFrame:
    """Return valid updates as ``(user_id, topic, freq, event_time, update_id)``. A null ``freq`` clears the value."""
    return updates.dropna(subset=["user_id", "topic", "event_time"]).select(
        "user_id", "topic", "freq", *UPDATE_ORDER
    )


def profiles_as_changes(
    profiles: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Convert profile rows to the :func:`frequency_changes` schema, as updates that precede the log."""
    null_order_cols = {
        "event_time": F.lit(None).cast("timestamp"),
        "update_id": F.lit(None).cast("long"),
    }
    return unpivot_profiles(profiles, topics).withColumns(null_order_cols)


def current_interests(
    profiles: DataFrame,
    updates: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return ``(user_id, topic, freq)`` after applying all updates, including those outside ``topics``.

    Multiple profile rows for a user tie on update order, so the highest frequency is kept.
    """
    history = profiles_as_changes(profiles, topics).unionByName(
        frequency_changes(updates)
    )
    latest_freqs = latest(history, ["user_id", "topic"], [*UPDATE_ORDER, "freq"])
    return latest_freqs.filter(F.col("freq") >= threshold).select(
        "user_id", "topic", "freq"
    )


def _timeline_partitions(follows: DataFrame, events: DataFrame) -> int:
    """Return the number of partitions for sorting a snapshot together with its change log."""
    return bounded_partition_count(
        follows.sparkSession, follows.count() + events.count()
    )


def follow_history(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(follower, followee, spell_no, followed_at, unfollowed_at)`` per continuous follow interval.

    No-op changes are dropped. The rest alternate between follow and unfollow, so the n-th interval
    consists of changes 2n - 1 and 2n.
    """
    changes = materialize(edge_changes(events).distinct())
    hot_keys = HotKeys.find(changes, *EDGE_KEY)
    num_partitions = _timeline_partitions(follows, changes)
    timeline = (
        edges_as_changes(distinct_edges(follows))
        .unionByName(changes)
        .repartition(num_partitions, *EDGE_KEY)
    )
    change = F.struct(*EVENT_ORDER, "following")
    with_previous = running_agg_by_group(
        timeline,
        EDGE_KEY,
        EVENT_ORDER,
        hot_keys,
        "previous",
        F.max,
        change,
        with_current=False,
    )
    transitions = with_previous.filter(
        F.col("following") != F.coalesce("previous.following", F.lit(False))
    ).drop("previous")
    if hot_keys:
        transitions = materialize(transitions).repartition(num_partitions, *EDGE_KEY)
    numbered = row_number_by_group(transitions, EDGE_KEY, EVENT_ORDER, hot_keys, "turn")
    return numbered.groupBy(
        *EDGE_KEY, F.ceil(F.col("turn") / 2).cast("int").alias("spell_no")
    ).agg(
        F.max(F.when(F.col("following"), F.col("event_time"))).alias("followed_at"),
        F.max(F.when(~F.col("following"), F.col("event_time"))).alias("unfollowed_at"),
    )


def _daily_edge_deltas(
    follows: DataFrame, events: DataFrame, num_partitions: int
) -> DataFrame:
    """Return ``(follower, followee, event_date, step)``, where ``step`` is the day's net change: +1, -1 or 0.

    Snapshot edges count as +1 on a null date. Each day is first reduced to its latest change, so a
    pair's window partition has at most one row per day.
    """
    dated_changes = edge_changes(events).withColumn(
        "event_date", utc_date("event_time")
    )
    daily_changes = latest(dated_changes, [*EDGE_KEY, "event_date"], EVENT_ORDER).drop(
        *EVENT_ORDER
    )
    initial_edges = distinct_edges(follows).withColumn("following", F.lit(True))
    daily_states = daily_changes.unionByName(
        initial_edges, allowMissingColumns=True
    ).repartition(num_partitions, *EDGE_KEY)
    active_flag = F.col("following").cast("int")
    delta = active_flag - F.lag(active_flag, 1, 0).over(
        Window.partitionBy(*EDGE_KEY).orderBy("event_date")
    )
    return daily_states.select(*EDGE_KEY, "event_date", delta.alias("step"))


def daily_graph_size(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(event_date, num_vertices, num_edges, gained, lost)`` at the end of each UTC day with events.

    Counts are computed incrementally. A running sum of edge deltas gives each user's degree. A user
    enters the graph when that degree becomes positive and leaves when it returns to zero.
    """
    num_partitions = _timeline_partitions(follows, events)
    endpoint_deltas = _daily_edge_deltas(follows, events, num_partitions).withColumn(
        "user_id", F.explode(F.array(*EDGE_KEY))
    )
    user_deltas = endpoint_deltas.groupBy("user_id", "event_date").agg(
        F.count_if(F.col("step") > 0).alias("gained"),
        F.count_if(F.col("step") < 0).alias("lost"),
    )
    net_change = F.col("gained") - F.col("lost")
    degree = F.sum(net_change).over(Window.partitionBy("user_id").orderBy("event_date"))
    edge_count_aggs = (
        F.expr(f"sum({name}) div 2").alias(name) for name in ("gained", "lost")
    )
    daily_deltas = (
        user_deltas.repartition(num_partitions, "user_id")
        .withColumn(
            "entered", (degree > 0).cast("int") - (degree - net_change > 0).cast("int")
        )
        .groupBy("event_date")
        .agg(F.sum("entered").alias("entered"), *edge_count_aggs)
    )
    cumulative_window = Window.orderBy("event_date")
    totals = daily_deltas.select(
        "event_date",
        F.sum("entered").over(cumulative_window).alias("num_vertices"),
        F.sum(net_change).over(cumulative_window).alias("num_edges"),
        "gained",
        "lost",
    )
    return totals.filter(F.col("event_date").isNotNull())


def _follower_count_intervals(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(user_id, since, until, followers)`` per date interval. A null bound is open-ended."""
    edge_deltas = _daily_edge_deltas(
        follows, events, _timeline_partitions(follows, events)
    )
    grouped = edge_deltas.groupBy(F.col("followee").alias("user_id"), "event_date")
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    return grouped.agg(F.sum("step").alias("step")).select(
        "user_id",
        F.col("event_date").alias("since"),
        F.lead("event_date").over(user_window).alias("until"),
        F.sum("step").over(user_window).alias("followers"),
    )


def _is_top_n_candidate(intervals: DataFrame, n: int) -> Column:
    """Build a predicate that prunes intervals that cannot reach the top ``n``.

    The ``n`` users with the highest minimum follower counts outrank any interval below that cutoff on every day.
    """
    min_counts = intervals.groupBy("user_id").agg(
        F.min("followers").alias("followers"), F.expr("any(since IS NULL) AS crawled")
    )
    top_min_counts = (
        min_counts.filter("crawled AND followers > 0")
        .orderBy(*most_followed_order())
        .take(n)
    )
    if len(top_min_counts) < n:
        return F.col("followers") > 0
    cutoff = top_min_counts[-1]["followers"]
    cutoff_id = top_min_counts[-1]["user_id"]
    return (F.col("followers") > cutoff) | (
        (F.col("followers") == cutoff) & (F.col("user_id") <= cutoff_id)
    )


def daily_top_followed(
    follows: DataFrame, events: DataFrame, n: int = TOP_USERS
) -> DataFrame:
    """Return ``(event_date, user_id, place, followers)`` for the top ``n`` at the end of each UTC day with events.

    Follower counts are stored as date intervals, and only the few that can reach the top ``n`` are exploded.
    """
    intervals = materialize(_follower_count_intervals(follows, events))
    candidates = intervals.filter(_is_top_n_candidate(intervals, n))
    event_dates = intervals.agg(F.collect_set("since")).scalar()
    covered_dates = F.expr(
        "filter(calendar, day -> (since IS NULL OR day >= since) AND (until IS NULL OR day < until))"
    )
    daily_counts = candidates.withColumn("calendar", event_dates).withColumn(
        "event_date", F.explode(covered_dates)
    )
    ranked = top_n_per_group(daily_counts, ["event_date"], most_followed_order(), n)
    return ranked.select("event_date", "user_id", "place", "followers")
