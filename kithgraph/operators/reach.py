"""Lazy greedy maximum coverage for selecting the accounts that together reach the most users.

An account's marginal gain never increases as others are selected, so an earlier gain is an upper bound.
One edge scan fetches the audiences of the accounts with the highest bounds. Accounts are then selected
from that small table as long as they beat the highest bound outside it. All gains are recomputed only
when an entire shortlist is stale.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.graph import Graph
from kithgraph.plans.literals import create_literal_df
from kithgraph.plans.scratch import LoopState, temporary_snapshots

PICKS = 25
SHORTLIST_SIZE = 256

_BOUNDS_SCHEMA = "user_id long, followers long, gain long"


class _Account(NamedTuple):
    """An account with its follower count and marginal gain (exact or an upper bound)."""

    user_id: int
    followers: int
    gain: int

    def merit(self) -> tuple[int, int]:
        return self.gain, -self.user_id


def _filter_unreached(groups: DataFrame, selected: Collection[int]) -> DataFrame:
    return groups.filter(
        ~F.arrays_overlap("accounts", F.lit(list(selected)).cast("array<long>"))
    )


def _audience_groups(
    graph: Graph, shortlist: Collection[int], selected: Collection[int]
) -> DataFrame:
    """Return ``(accounts, people)``: unreached user counts by the exact set of shortlisted accounts followed."""
    edges = graph.edges.filter(F.col("followee").isin(*shortlist, *selected))
    followee_sets = edges.groupBy("follower").agg(
        F.sort_array(F.collect_list("followee")).alias("accounts")
    )
    return (
        _filter_unreached(followee_sets, selected)
        .groupBy("accounts")
        .agg(F.count("*").alias("people"))
    )


def _all_gains(graph: Graph, selected: Collection[int]) -> DataFrame:
    """Compute every account's exact marginal gain, keeping only positive gains."""
    reached = graph.edges.filter(F.col("followee").isin(*selected)).selectExpr(
        "follower AS user_id", "true AS reached"
    )
    audiences = graph.attach(
        graph.edges, "follower", reached.distinct(), "left"
    ).groupBy("followee")
    gains = audiences.agg(F.count("*"), F.count_if(F.col("reached").isNull()))
    return gains.toDF(*_Account._fields).filter("gain > 0")


def _greedy_picks(graph: Graph) -> Iterator[_Account]:
    """Yield accounts in greedy selection order until none has a positive marginal gain."""
    bounds = graph.degrees.filter("followers > 0").selectExpr(
        "user_id", "followers", "followers AS gain"
    )
    selected: list[int] = []
    bounds_state = LoopState()
    groups_state = LoopState()
    while shortlist := [
        _Account(*row)
        for row in bounds.orderBy(F.desc("gain"), "user_id").take(SHORTLIST_SIZE + 1)
    ]:
        cutoff = (
            shortlist.pop().merit()
            if len(shortlist) > SHORTLIST_SIZE
            else (0, math.inf)
        )
        follower_counts, prev_count = {
            account.user_id: account.followers for account in shortlist
        }, len(selected)
        groups = groups_state.save(_audience_groups(graph, follower_counts, selected))
        while True:
            exploded = _filter_unreached(groups, selected).select(
                F.explode("accounts").alias("user_id"), "people"
            )
            gains = exploded.groupBy("user_id").agg(F.sum("people")).collect()
            candidates = [
                _Account(user_id, follower_counts[user_id], gain)
                for user_id, gain in gains
            ]
            if (
                not candidates
                or (best := max(candidates, key=_Account.merit)).merit() < cutoff
            ):
                break
            selected.append(best.user_id)
            yield best
        if len(selected) > prev_count:
            bounds = bounds.filter(~F.col("user_id").isin(*follower_counts)).union(
                create_literal_df(graph.spark, candidates, _BOUNDS_SCHEMA)
            )
        else:
            bounds = _all_gains(graph, selected)
        bounds = bounds_state.save(bounds)


def greedy_max_coverage(graph: Graph, count: int = PICKS) -> DataFrame:
    """Return ``(place, user_id, followers, new_followers, reached_users)`` for up to ``count`` accounts.

    Each step selects the account with the most unreached followers, breaking ties by the smaller id.
    Selection stops early once no account adds coverage. All counts are exact, and the selected accounts
    achieve at least 63% of the optimal coverage.
    """
    with temporary_snapshots():
        selected = list(islice(_greedy_picks(graph), count))
    totals = accumulate(account.gain for account in selected)
    rows = (
        (place, *account, reached)
        for place, (account, reached) in enumerate(zip(selected, totals), start=1)
    )
    schema = "place int, user_id long, followers long, new_followers long, reached_users long"
    return create_literal_df(graph.spark, rows, schema)
