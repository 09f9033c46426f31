"""Streaming jobs that ingest follow events and detect trends, follow-backs and bursts.

Each job writes deduplicated events to a date-partitioned table. A batch then reprocesses only the days
around its own events. It scans those partitions but shuffles only the rows of affected users.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithgraph.functions.utc import (
    DAY,
    to_micros,
    micros_between,
    time_bucket,
    utc_date,
)
from kithgraph.operators import activity
from kithgraph.operators.graph import EDGE_KEY
from kithgraph.operators.interests import build_interest_flags
from kithgraph.plans.ordering import top_n_per_group
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import filter_by_keys
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.tables import BatchTable, DatePartitionedTable
from kithgraph.streaming.base import EventJob

_FOLLOW_SCHEMA = "event_id long, follower long, followee long, event_time timestamp"


class EventIngestion(EventJob):
    """Ingests events exactly once, partitioning valid ones by event date and quarantining the rest with their route."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['follow_events']}, route string, event_date date"
        self.accepted = DatePartitionedTable(
            spark, f"{self.folder}/accepted", schema, "event_id", "event_date"
        )
        schema += ", received_date date"
        self.set_aside = DatePartitionedTable(
            spark, f"{self.folder}/set_aside", schema, "event_id", "received_date"
        )

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        date_columns = {
            "event_date": utc_date("event_time"),
            "received_date": utc_date("received_time"),
        }
        routed_events = batch.withColumns(
            {"route": activity.classify_event(), **date_columns}
        )
        self.accepted.land(routed_events.filter("route = 'accepted'"), batch_name)
        self.set_aside.land(routed_events.filter("route != 'accepted'"), batch_name)

    def read(self) -> DataFrame:
        """Return ``(event_id, route, event_date, follower, followee, event_kind)`` from both tables."""
        columns = ["event_id", "route", "event_date", *EDGE_KEY, "event_kind"]
        return (
            self.accepted.read()
            .select(*columns)
            .unionByName(self.set_aside.read().select(*columns))
        )


def _include_adjacent_days(days: Iterable[int]) -> list[int]:
    return sorted({day + offset for day in days for offset in (-1, 0, 1)})


class _FollowsJob(EventJob):
    """Stores each batch's on-time follows and merges the rows derived from them into ``results``."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_FOLLOW_SCHEMA}, event_date date"
        self.follows = DatePartitionedTable(
            spark, f"{self.folder}/follows", schema, "event_id", "event_date"
        )
        self.results = BatchTable(
            spark, f"{self.folder}/results", self.schema, self.fold
        )

    @abstractmethod
    def derive(self, new_follows: DataFrame, days: list[int]) -> DataFrame:
        """Compute result rows for ``new_follows``, which are already stored in the partitions for ``days``."""

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge the rows derived from all batches into the current result."""

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        days = self.follows.land(
            activity.filter_on_time_follows(batch).withColumn(
                "event_date", utc_date("event_time")
            ),
            batch_name,
        )
        if days and batch_name not in self.results:
            self.results.merge(
                self.derive(self.follows.read(days, batch=batch_name), days), batch_name
            )

    def read(self) -> DataFrame:
        return self.results.read()


class TrendingUsers(_FollowsJob):
    """Finds the users who gain the most followers in one-day windows that slide every six hours."""

    schema = "window_start timestamp, user_id long, place int, new_followers long"

    def __init__(self, spark: SparkSession, folder: str, count: int = 10):
        super().__init__(spark, folder)
        self._count = count

    def derive(self, new_follows: DataFrame, days: list[int]) -> DataFrame:
        """Recount and rank only the followees in ``new_follows``."""
        affected_follows = filter_by_keys(
            self.follows.read(_include_adjacent_days(days)),
            new_follows.select("followee"),
        )
        follower_gains = activity.new_followers_per_window(affected_follows)
        inclusive_end = F.col("window_start") + (DAY - timedelta(microseconds=1))
        overlaps_days = time_bucket("window_start", DAY).isin(days) | time_bucket(
            inclusive_end, DAY
        ).isin(days)
        return activity.top_users_per_window(
            follower_gains.filter(overlaps_days), self._count
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """Rank users by maximum count per window. Counts only grow, so a stale row cannot outrank a top user."""
        follower_gains = df.groupBy("window_start", "user_id").agg(
            F.max("new_followers").alias("new_followers")
        )
        return activity.top_users_per_window(follower_gains, self._count).select(
            *df.columns
        )


class FollowBacks(_FollowsJob):
    """Finds follows that are reciprocated within a day, each with its earliest follow-back."""

    schema = f"{_FOLLOW_SCHEMA}, back_time timestamp, back_event_id long"

    def derive(self, new_follows: DataFrame, days: list[int]) -> DataFrame:
        """Find follow-backs for pairs with a new follow in either direction, since no other pair can change."""
        pairs = new_follows.select(*EDGE_KEY).union(
            new_follows.select(*reversed(EDGE_KEY))
        )
        return activity.find_follow_backs(
            filter_by_keys(self.follows.read(_include_adjacent_days(days)), pairs)
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """Keep the earliest follow-back per event. Only an earlier, late-arriving one can replace it."""
        return top_n_per_group(
            df, ["event_id"], ["back_time", "back_event_id"], 1
        ).drop("place")

    def read(self) -> DataFrame:
        """Return ``(event_id, follower, followee, back_event_id, delay_seconds)`` with the delay rounded down."""
        delay = F.call_function(
            "div",
            micros_between("event_time", "back_time"),
            F.lit(to_micros(timedelta(seconds=1))),
        )
        return self.results.read().select(
            "event_id", *EDGE_KEY, "back_event_id", delay.alias("delay_seconds")
        )


class FollowBursts(_FollowsJob):
    """Detects sessions of at least ten follows by one account, with no gap longer than ten minutes."""

    MIN_FOLLOWS = 10
    schema = "follower long, burst_start timestamp, burst_end timestamp, follow_count long, followee_count long"

    def derive(self, new_follows: DataFrame, days: list[int]) -> DataFrame:
        """Recompute the sessions that new follows may extend or merge.

        Short sessions fall within a day of the new follows; longer ones are already stored as bursts.
        """
        active_followers = new_follows.select("follower")
        candidate_days = _include_adjacent_days(days)
        burst_days = F.sequence(
            time_bucket("burst_start", DAY), time_bucket("burst_end", DAY)
        )
        overlapping_bursts = self.results.stored().filter(
            F.arrays_overlap(burst_days, F.lit(candidate_days))
        )
        affected_bursts = overlapping_bursts.join(
            active_followers, "follower", "left_semi"
        )
        days_to_scan = {
            *candidate_days,
            *(
                row[0]
                for row in affected_bursts.select(F.explode(burst_days))
                .distinct()
                .collect()
            ),
        }
        sessions = activity.sessionize_follows(
            filter_by_keys(self.follows.read(days_to_scan), active_followers)
        )
        return sessions.filter(F.col("follow_count") >= self.MIN_FOLLOWS)

    def fold(self, df: DataFrame) -> DataFrame:
        """Drop stale bursts. Sessions only grow and merge, so a stale burst is contained in its replacement."""
        burst_order = ["burst_start", F.desc("burst_end"), F.desc("follow_count")]
        preceding_window = (
            Window.partitionBy("follower")
            .orderBy(*burst_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_previous_end = F.max("burst_end").over(preceding_window)
        flagged_bursts = df.withColumn(
            "stands", F.coalesce(F.col("burst_end") > max_previous_end, F.lit(True))
        )
        return flagged_bursts.filter("stands").drop("stands")


class TopicFollows(_FollowsJob):
    """Counts, per hour and topic, follows by interested users and those whose followee shares the interest."""

    schema = "hour_start timestamp, topic string, fan_follows long, shared_follows long"

    def __init__(self, spark: SparkSession, folder: str, profiles: DataFrame):
        super().__init__(spark, folder)
        self._tastes = materialize(build_interest_flags(profiles))

    def derive(self, new_follows: DataFrame, days: list[int]) -> DataFrame:
        return activity.hourly_topic_follows(new_follows, self._tastes)

    def fold(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(column).alias(column) for column in ("fan_follows", "shared_follows")
        )
        return df.groupBy("hour_start", "topic").agg(*sum_exprs)
