"""Point-in-time attribution of new follows, based on the graph state just before each one.

No historical snapshots are built. Edges and two-hop paths are validity intervals (``spells``), each with a
positive delta at its start and a negative delta at its end. A running sum of the deltas gives the number
of intervals open before any event. Paths are computed once per user pair, starting from the lower-degree
endpoint, so following a very large account only requires expanding the follower's own edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.changes import edge_changes, follow_history
from kithgraph.operators.graph import EDGE_KEY, compute_degrees, explode_endpoints
from kithgraph.plans.literals import explode_records
from kithgraph.plans.ordering import running_agg_by_group
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys, KeySet, choose_partition_count

# Weights that encode three values per pair in one sum: its own edge (bit 0), the reverse edge (bit 1) and its path count (higher bits).
_OWN, _REVERSE, _PATH = 1, 2, 4

_INTERVAL_COLUMNS = ("followed_at", "unfollowed_at")


def _drop_empty_intervals(spells: DataFrame) -> DataFrame:
    """Keep the intervals that end after they start. A null start or end is treated as unbounded."""
    return spells.filter(
        F.coalesce(F.col("followed_at") < F.col("unfollowed_at"), F.lit(True))
    )


def _two_hop_intervals(spells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the validity intervals of each two-hop path from follower to followee for the given pairs."""
    degrees = materialize(compute_degrees(spells))
    total_degrees = degrees.selectExpr("user_id", "followers + followees AS count")
    hot_keys = HotKeys.of_counts(
        total_degrees,
        "user_id",
        choose_partition_count(spells.sparkSession, 2 * spells.count()),
    )
    pair_degrees = hot_keys.join(
        pairs, degrees.selectExpr("user_id AS follower", "followees"), "follower"
    )
    pair_degrees = hot_keys.join(
        pair_degrees, degrees.selectExpr("user_id AS followee", "followers"), "followee"
    )
    start_vertices = pair_degrees.selectExpr(
        *EDGE_KEY, "followees <= followers AS outgoing"
    )
    start_vertices = materialize(
        start_vertices.withColumn("user_id", F.expr("if(outgoing, follower, followee)"))
    )
    incident_edges = KeySet(start_vertices.select("user_id", "outgoing")).keep(
        explode_endpoints(spells, *_INTERVAL_COLUMNS), "user_id", "outgoing"
    )
    first_hops = hot_keys.join(
        incident_edges, start_vertices, ["user_id", "outgoing"]
    ).selectExpr(
        *EDGE_KEY,
        *_INTERVAL_COLUMNS,
        "if(outgoing, other, follower) AS tail",
        "if(outgoing, followee, other) AS head",
    )
    paths = first_hops.join(
        spells.toDF("tail", "head", "since", "until"), ["tail", "head"]
    )
    overlap = {
        "followed_at": F.greatest("followed_at", "since"),
        "unfollowed_at": F.least("unfollowed_at", "until"),
    }
    return _drop_empty_intervals(
        paths.withColumns(overlap).select(*EDGE_KEY, *_INTERVAL_COLUMNS)
    )


def _with_open_weight(
    events: DataFrame, spells: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name``: the total ``weight`` of intervals with the same key that were open just before each event."""
    boundaries = explode_records(
        {"event_time": F.col(time_col), "step": sign * F.col("weight")}
        for time_col, sign in zip(_INTERVAL_COLUMNS, (1, -1))
    )
    deltas = spells.select(*key, boundaries).filter(
        "step > 0 OR event_time IS NOT NULL"
    )
    net_deltas = deltas.groupBy(*key, "event_time").agg(F.sum("step").alias("step"))
    timeline = materialize(events.unionByName(net_deltas, allowMissingColumns=True))
    # Nulls sort first, so the initial crawl precedes all timestamps and an event precedes deltas with the same timestamp.
    order_cols = ["event_time", "step", "event_id"]
    delta = F.coalesce("step", F.lit(0))
    running_totals = running_agg_by_group(
        timeline, key, order_cols, HotKeys.find(timeline, *key), name, F.sum, delta
    )
    return running_totals.filter(F.col("step").isNull()).drop("step")


def follow_origins(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(event_id, follower, followee, returns_follow, via_users, prior_followers)`` per new follow.

    A follow between different users is new if the edge does not exist after applying all strictly earlier events.
    In that graph state, ``returns_follow`` indicates whether the followee follows the follower, ``via_users`` counts
    the follower's followees who follow the followee, and ``prior_followers`` counts the followee's followers.
    """
    spells = materialize(
        _drop_empty_intervals(
            follow_history(follows, events).select(*EDGE_KEY, *_INTERVAL_COLUMNS)
        )
    )
    follow_events = materialize(
        edge_changes(events)
        .filter("following AND follower != followee")
        .drop("following")
        .distinct()
    )
    pairs = KeySet(follow_events.select(*EDGE_KEY))
    bidirectional_spells = explode_endpoints(spells, *_INTERVAL_COLUMNS).selectExpr(
        "user_id AS follower",
        "other AS followee",
        *_INTERVAL_COLUMNS,
        f"if(outgoing, {_OWN}, {_REVERSE}) AS weight",
    )
    pair_spells = pairs.keep(bidirectional_spells, *EDGE_KEY).union(
        _two_hop_intervals(spells, pairs.rows).withColumn("weight", F.lit(_PATH))
    )
    new_follows = _with_open_weight(
        follow_events, pair_spells, EDGE_KEY, "ties"
    ).filter(F.col("ties").bitwiseAND(_OWN) == 0)
    incoming_spells = KeySet(follow_events.select("followee")).keep(spells, "followee")
    with_prior_followers = _with_open_weight(
        new_follows,
        incoming_spells.withColumn("weight", F.lit(1)),
        ["followee"],
        "prior_followers",
    )
    decoded_cols = (
        f"ties & {_REVERSE} > 0 AS returns_follow",
        f"ties div {_PATH} AS via_users",
    )
    return with_prior_followers.selectExpr(
        "event_id", *EDGE_KEY, *decoded_cols, "prior_followers"
    )
