"""Streaming jobs that incrementally maintain graph counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kithgraph.functions.numbers import sum_or_zero
from kithgraph.jobs.loading import get_quarantine_table
from kithgraph.jobs.reports import write_size_report
from kithgraph.jobs.upkeep import EdgeTable
from kithgraph.operators import structure
from kithgraph.operators.graph import EDGE_KEY, compute_degrees, distinct_edges
from kithgraph.plans.ordering import top_n
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.sources import text
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.tables import BatchTable, KeyedTable
from kithgraph.streaming.base import EventJob, StreamJob

# Candidates kept per top-N position, so that users who drop out of the ranking can be replaced.
RESERVE_PER_PLACE = 10


def _sum_per_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        *(F.sum(column).alias(column) for column in rows.columns if column != "user_id")
    )


def _create_totals_table(spark: SparkSession, path: str, columns: str) -> KeyedTable:
    return KeyedTable(
        spark, path, f"user_id long, {columns}", ["user_id"], _sum_per_user
    )


class EdgeFileCounts(StreamJob):
    """Maintains follower counts and the size report from a stream of raw graph files.

    Each batch's edges and users are looked up in bucketed tables, and new ones are added to running
    totals. Spark's state store is not used. A lookup reads up to half a megabyte per key, so it
    approaches a full scan only when a batch has a key in every megabyte of the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.report_path = f"{self.folder}/size.txt"
        self._quarantine = get_quarantine_table(spark, f"{self.folder}/quarantine")
        self._edges = KeyedTable(
            spark,
            f"{self.folder}/edges",
            SCHEMAS["follow_edges"],
            EDGE_KEY,
            lambda edges: edges,
        )
        self._degrees = _create_totals_table(
            spark, f"{self.folder}/degrees", "followers long, followees long"
        )
        self._size = BatchTable(
            spark, f"{self.folder}/size", "num_vertices long, num_edges long"
        )

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return text.named_lines(reader.text(input_dir))

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        parsed_lines = text.parse_graph_lines(batch)
        self._quarantine.merge(text.invalid_lines(parsed_lines), batch_name)
        if batch_name not in self._edges:
            batch_edges = materialize(distinct_edges(parsed_lines))
            self._edges.merge(
                batch_edges.join(
                    self._edges.lookup(batch_edges), list(EDGE_KEY), "left_anti"
                ),
                batch_name,
            )
        self._degrees.merge(compute_degrees(self._edges.batch(batch_name)), batch_name)
        if batch_name not in self._size:
            degree_deltas = self._degrees.batch(batch_name)
            existing_user_offsets = self._degrees.lookup(
                degree_deltas, before=batch_name
            ).selectExpr("-1L AS num_vertices", "0L AS num_edges")
            size_terms = (
                degree_deltas.selectExpr("1L", "followers")
                .union(existing_user_offsets)
                .union(self._size.read())
                .toDF(*existing_user_offsets.columns)
            )
            self._size.replace(
                size_terms.agg(
                    *(
                        sum_or_zero(column).alias(column)
                        for column in size_terms.columns
                    )
                ),
                batch_name,
            )
        write_size_report(self._size.read(), self.report_path)

    def read(self) -> DataFrame:
        """Return ``(user_id, followers)`` for each user with at least one follower."""
        return (
            self._degrees.read().filter("followers > 0").select("user_id", "followers")
        )

    def quarantined(self) -> DataFrame:
        """Return ``(file_name, raw_line)`` for each invalid, non-blank line."""
        return self._quarantine.read()


class LiveTopFollowed(EventJob):
    """Maintains the most-followed users from an initial crawl and a stream of follows and unfollows.

    Each batch is merged into the edge table, and counts are adjusted only for the affected pairs. The
    top N is computed from a larger candidate list plus the users whose counts changed. All counts are
    rescanned only when too few candidates remain at or above the previous cutoff.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        follows: DataFrame,
        count: int = structure.TOP_USERS,
    ):
        super().__init__(spark, folder)
        self._count = count
        self._edges = EdgeTable(spark, f"{self.folder}/edges")
        self._counts = _create_totals_table(
            spark, f"{self.folder}/counts", "followers long, net_change long"
        )
        self._top = BatchTable(
            spark,
            f"{self.folder}/top",
            "user_id long, place int, followers long, net_change long",
        )
        if "crawl" not in self._top:
            self._edges.load(follows)
            initial_counts = (
                self._edges.crawl().groupBy(F.col("followee").alias("user_id")).count()
            )
            self._counts.merge(
                initial_counts.selectExpr(
                    "user_id", "count AS followers", "0L AS net_change"
                ),
                "crawl",
            )
            self._top.replace(self._leaders(self._counts.read()), "crawl")

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n(
            counts.filter("followers > 0"),
            structure.most_followed_order(),
            RESERVE_PER_PLACE * self._count,
        )

    def _leaders_after(self, batch_name: str) -> DataFrame:
        """Return the top candidates after a batch. Users with unchanged counts cannot cross the previous cutoff."""
        previous_top = self._top.read()
        updated_counts = self._counts.lookup(self._counts.batch(batch_name))
        for cutoff in previous_top.orderBy(F.desc("place")).take(1):
            counts = (
                previous_top.drop("place")
                .join(updated_counts, "user_id", "left_anti")
                .unionByName(updated_counts)
            )
            passes_tiebreak = (F.col("followers") == cutoff.followers) & (
                F.col("user_id") <= cutoff.user_id
            )
            candidates = Snapshot(
                self._leaders(
                    counts.filter(
                        (F.col("followers") > cutoff.followers) | passes_tiebreak
                    )
                ),
                count=F.count("*"),
            )
            if candidates.metrics["count"] >= self._count:
                return candidates.rows
        return self._leaders(self._counts.read())

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        self._edges.merge(batch, batch_name)
        if batch_name not in self._counts:
            follower_gains = self._edges.follower_gains(batch_name)
            self._counts.merge(
                follower_gains.selectExpr(
                    "user_id", "gain AS followers", "gain AS net_change"
                ),
                batch_name,
            )
        if batch_name not in self._top:
            self._top.replace(self._leaders_after(batch_name), batch_name)

    def read(self) -> DataFrame:
        """Return ``(user_id, place, followers, net_change)``, where ``net_change`` is relative to the crawl."""
        return self._top.read().filter(F.col("place") <= self._count)
