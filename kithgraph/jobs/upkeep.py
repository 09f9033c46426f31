"""Stored edge, profile, recommendation and activity tables, and the jobs that update them incrementally.

Edge and profile tables store the event time of each value, including unfollows and cleared
frequencies. A late-arriving change therefore never overwrites a newer one, and batches may be
applied in any order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.utc import utc_date
from kithgraph.operators import changes, sketches
from kithgraph.operators.graph import EDGE_KEY, distinct_edges
from kithgraph.operators.interests import TOPICS, merge_profiles
from kithgraph.operators.recommend import recommendation_changes
from kithgraph.plans.scratch import Snapshot, temporary_snapshots
from kithgraph.sources import files
from kithgraph.sources.tables import BatchTable, KeyedTable

_INITIAL_BATCH = "start"


class EdgeTable:
    """A graph stored as an initial crawl merged with subsequent follow and unfollow events."""

    _SCHEMA = "follower long, followee long, following boolean, event_time timestamp, event_id long"

    def __init__(self, spark: SparkSession, path: str):
        self._last_change = partial(
            changes.latest, key=EDGE_KEY, order=changes.EVENT_ORDER
        )
        self._table = KeyedTable(spark, path, self._SCHEMA, EDGE_KEY, self._last_change)

    def load(self, follows: DataFrame) -> None:
        """Load the initial crawl, which predates all events, unless it is already loaded."""
        self._table.merge(
            changes.edges_as_changes(distinct_edges(follows)), _INITIAL_BATCH
        )
        self._table.compact_if_due(folded=_INITIAL_BATCH)

    def merge(self, events: DataFrame, batch_name: str) -> bool:
        """Merge a batch of events. Return False if a batch with this name was already applied."""
        return self._table.merge(
            self._last_change(changes.edge_changes(events)), batch_name
        )

    def read(self) -> DataFrame:
        """Return the current edges as ``(follower, followee, last_follow_time)``."""
        return changes.get_active_edges(self._table.read())

    def crawl(self) -> DataFrame:
        """Return the initial crawl as ``(follower, followee)``. Available only until its batch expires."""
        return self._table.batch(_INITIAL_BATCH).select(*EDGE_KEY)

    def follower_gains(self, batch_name: str) -> DataFrame:
        """Return ``(user_id, gain)``, the net change in each user's follower count from the latest batch.

        Only the buckets of the stored graph that contain the batch's edge keys are read.
        """
        batch_df = self._table.batch(batch_name)
        previous_df = self._table.lookup(batch_df, before=batch_name)
        change = F.struct(
            *changes.EVENT_ORDER, F.col("following").cast("int").alias("edge")
        )
        was_following = F.coalesce(
            F.max(F.when(F.col("earlier"), change))["edge"], F.lit(0)
        )
        by_edge = (
            previous_df.withColumn("earlier", F.lit(True))
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*EDGE_KEY)
        )
        edge_deltas = by_edge.agg(
            (F.max(change)["edge"] - was_following).alias("gain")
        ).filter("gain != 0")
        return edge_deltas.groupBy(F.col("followee").alias("user_id")).agg(
            F.sum("gain").alias("gain")
        )


class ProfileTable:
    """One profile per user, storing each topic's frequency with the time and id of its latest update."""

    _VALUE = "struct<event_time: timestamp, update_id: long, freq: double>"

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            ["user_id long", *(f"{topic} {self._VALUE}" for topic in TOPICS)]
        )
        self._table = KeyedTable(spark, path, schema, ["user_id"], self._last_values)

    @staticmethod
    def _last_values(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            *(F.max(topic).alias(topic) for topic in TOPICS)
        )

    def load(self, profiles: DataFrame) -> None:
        """Load the initial profiles, which predate all updates, unless they are already loaded."""
        initial_values = (
            F.struct(F.lit(None), F.lit(None), topic).cast(self._VALUE).alias(topic)
            for topic in TOPICS
        )
        self._table.merge(
            merge_profiles(profiles).select("user_id", *initial_values), _INITIAL_BATCH
        )

    def merge(self, updates: DataFrame, batch_name: str) -> bool:
        """Upsert a batch of updates. Return False if a batch with this name was already applied."""
        versioned_freq = F.struct(*changes.UPDATE_ORDER, "freq")
        valid_updates = changes.frequency_changes(updates).filter(
            F.col("topic").isin(*TOPICS)
        )
        wide_df = valid_updates.select(
            "user_id",
            *(
                F.when(F.col("topic") == topic, versioned_freq).alias(topic)
                for topic in TOPICS
            ),
        )
        return self._table.merge(self._last_values(wide_df), batch_name)

    def read(self) -> DataFrame:
        """Return ``user_id``, one frequency column per topic, and the latest update time as ``updated_at``."""
        updated_at = F.greatest(*(f"{topic}.event_time" for topic in TOPICS)).alias(
            "updated_at"
        )
        frequencies = (F.col(f"{topic}.freq").alias(topic) for topic in TOPICS)
        return self._table.read().select("user_id", *frequencies, updated_at)


def apply_daily_batches(
    log_df: DataFrame, merge_batch: Callable[[DataFrame, str], bool]
) -> int:
    """Apply a log in one batch per UTC day of ``received_time`` and return the number of new batches.

    Batches are named by date, so a rerun resumes where the previous call stopped. Pass only
    complete days. The log is partitioned by day once to avoid a full scan for each day.
    """
    dated_df = log_df.withColumn("day", utc_date("received_time").cast("string"))
    with temporary_snapshots():
        snapshot = Snapshot(dated_df, "day", days=F.collect_set("day"))
        days = sorted(snapshot.metrics["days"])
        return sum(
            merge_batch(snapshot.rows.filter(F.col("day") == day), f"day-{day}")
            for day in days
        )


class RecommendationTable:
    """Incrementally updated serving table of ``(user_id, rec_id, rec_freq)`` recommendations."""

    _SCHEMA = "user_id long, version long, rec_id long, rec_freq double, old_rec_id long, old_rec_freq double"

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, self._SCHEMA, self._served)

    @staticmethod
    def _served(df: DataFrame) -> DataFrame:
        return changes.latest(df, ["user_id"], ["version"]).filter(
            F.col("rec_id").isNotNull()
        )

    def read(self) -> DataFrame:
        """Return the current recommendations."""
        return self._table.read().select("user_id", "rec_id", "rec_freq")

    def refresh(self, recommendations: DataFrame, batch_name: str) -> DataFrame:
        """Insert, update and delete rows to match ``recommendations``, and return the changes.

        Only changed rows are written. Reusing a batch name is a no-op and returns the same rows.
        """
        diff_df = recommendation_changes(self.read(), recommendations)
        renamed_df = diff_df.withColumnsRenamed(
            {"new_rec_id": "rec_id", "new_rec_freq": "rec_freq"}
        )
        self._table.merge(
            renamed_df.withColumn("version", F.lit(len(self._table))), batch_name
        )
        return self._table.batch(batch_name).selectExpr(
            "user_id",
            "old_rec_id",
            "old_rec_freq",
            "rec_id AS new_rec_id",
            "rec_freq AS new_rec_freq",
        )


def store_follow_history(
    follows: DataFrame, events: DataFrame, output_path: str
) -> DataFrame:
    """Write all follow intervals to a new Parquet directory and return the written table."""
    with temporary_snapshots():
        history = changes.follow_history(follows, events)
        files.write_parquet(history, output_path)
    return follows.sparkSession.read.schema(history.schema).parquet(output_path)


class ActivityTable:
    """Daily event counts and HLL sketches of follows and unfollows, mergeable over any date range."""

    _SCHEMA = "event_date date, events long, followers binary, followees binary"

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, self._SCHEMA, self._per_date)

    @staticmethod
    def _per_date(df: DataFrame) -> DataFrame:
        merged_sketches = (
            F.hll_union_agg(column).alias(column)
            for column in ("followers", "followees")
        )
        return df.groupBy("event_date").agg(
            F.sum("events").alias("events"), *merged_sketches
        )

    def merge(self, events: DataFrame, batch_name: str) -> bool:
        """Merge a batch into the daily aggregates. All duplicates of an event must be in the same batch.

        Batching by ``received_time`` satisfies this requirement, even for late-arriving events.
        """
        return self._table.merge(sketches.daily_activity(events), batch_name)

    def rolling(self, window_days: int = 7) -> DataFrame:
        """Return event and distinct user counts over the ``window_days`` days ending on each date."""
        return sketches.rolling_activity(self._table.read(), window_days)
