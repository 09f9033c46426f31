"""Incrementally update a stored graph from crawls that each cover a subset of users.

A crawl lists all followees of each crawled user, so it replaces all of that user's outgoing edges. The
table is keyed by follower and stores deltas: +1 for an added edge and -1 for a removed edge. Applying
a crawl therefore reads only the crawled users' edges and writes only the changes, in a single batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.numbers import set_fingerprint
from kithgraph.operators.graph import EDGE_KEY, distinct_edges
from kithgraph.plans.scratch import Snapshot, temporary_snapshots
from kithgraph.sources import files, text
from kithgraph.sources.tables import CommitLog, KeyedTable

_INITIAL_BATCH = "start"


class ExcessiveLossError(ValueError):
    """Raised if a crawl would remove more than the allowed fraction of the crawled users' edges."""


def _build_crawl_edges(
    follows: DataFrame, visited_users: DataFrame | None
) -> DataFrame:
    """Return a crawl's distinct edges, plus a row with a null ``followee`` for each visited user."""
    edges = distinct_edges(follows)
    if visited_users is None:
        return edges
    followers = (
        visited_users.select(F.col("user_id").cast("long").alias("follower"))
        .dropna()
        .distinct()
    )
    return edges.unionByName(followers, allowMissingColumns=True)


def _sum_edge_deltas(steps: DataFrame) -> DataFrame:
    return (
        steps.groupBy(*EDGE_KEY)
        .agg(F.sum("step").cast("int").alias("step"))
        .filter("step != 0")
    )


class CrawledGraph:
    """A graph stored as the distinct edges of an initial crawl plus deltas from later crawls."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(
            spark,
            path,
            "follower long, followee long, step int",
            ["follower"],
            _sum_edge_deltas,
        )
        self._published = CommitLog(spark, f"{path.rstrip('/')}/published")

    def load(self, follows: DataFrame) -> None:
        """Load the initial crawl, unless the table already contains one."""
        if not len(self._table):
            self._table.merge(
                distinct_edges(follows).withColumn("step", F.lit(1)), _INITIAL_BATCH
            )

    def read(self) -> DataFrame:
        """Return the current edges as ``(follower, followee)``."""
        return self._table.read().select(*EDGE_KEY)

    def _apply(self, crawl: DataFrame, batch_name: str, max_loss: float) -> None:
        """Commit the deltas between a crawl and its users' stored edges as one batch, enforcing ``max_loss``."""
        self._table.compact_if_due()
        retractions = Snapshot(
            self._table.lookup(crawl).withColumn("step", F.lit(-1)), count=F.count("*")
        )
        crawled_edges = crawl.filter(F.col("followee").isNotNull()).withColumn(
            "step", F.lit(1)
        )
        deltas = Snapshot(
            _sum_edge_deltas(crawled_edges.unionByName(retractions.rows)),
            lost=F.count_if(F.col("step") < 0),
        )
        removed_count = deltas.metrics["lost"]
        existing_count = retractions.metrics["count"]
        if removed_count > max_loss * existing_count:
            raise ExcessiveLossError(
                f"The crawl would remove {removed_count} of the {existing_count} edges of its users."
            )
        self._table.merge(deltas.rows, batch_name)

    def _publish(self, batch_name: str, changes_path: str) -> None:
        if not files.exists(self._spark, changes_path):
            change_type = (
                F.when(F.col("step") > 0, "added").otherwise("removed").alias("change")
            )
            files.write_parquet(
                self._table.batch(batch_name).select(*EDGE_KEY, change_type),
                changes_path,
            )

    def recrawl(
        self,
        follows: DataFrame,
        changes_path: str,
        visited_users: DataFrame | None = None,
        max_loss: float = 1.0,
    ) -> None:
        """Replace all edges of the crawled followers and write the changes to a new Parquet directory.

        Output rows are ``(follower, followee, change)``, where ``change`` is ``added`` or ``removed``. They
        are copied from the table's batch, so they are published only after it is committed.

        Users who no longer follow anyone have no rows in a crawl. List their ``user_id`` in ``visited_users``
        to remove all their edges. A truncated crawl looks like mass unfollowing, so the entire crawl is
        rejected if it would remove more than the fraction ``max_loss`` of the crawled users' edges.

        Calls are idempotent: a retry completes an interrupted call and is otherwise a no-op, so a late retry
        of an applied crawl never reverts a newer one. A crawl is treated as new if ``changes_path`` differs
        or that directory has been deleted.
        """
        if not 0 <= max_loss <= 1:
            raise ValueError(f"max_loss must be from 0 to 1, got {max_loss}")
        with temporary_snapshots():
            crawl = Snapshot(
                _build_crawl_edges(follows, visited_users),
                fingerprint=set_fingerprint(F.struct(*EDGE_KEY)),
            )
            idempotency_key = hashlib.sha256(
                f"{changes_path} {tuple(crawl.metrics['fingerprint'])}".encode()
            ).hexdigest()
            published_count = sum(
                name.startswith(idempotency_key) for name in self._published.commits
            )
            batch_name = f"{idempotency_key}-{published_count}"
            if batch_name not in self._table:
                if published_count and files.exists(self._spark, changes_path):
                    return
                files.require_paths_absent(self._spark, changes_path)
                self._apply(crawl.rows, batch_name, max_loss)
        self._published.commit(
            batch_name, lambda _: self._publish(batch_name, changes_path)
        )


def recrawl_job(
    spark: SparkSession,
    graph_path: str,
    table_path: str,
    changes_path: str,
    strict: bool = False,
    visited_path: str | None = None,
    max_loss: float = 1.0,
) -> None:
    """Update a stored graph from crawl files and write the added and removed edges."""
    visited_users = spark.read.parquet(visited_path) if visited_path else None
    CrawledGraph(spark, table_path).recrawl(
        text.read_edges(spark, graph_path, strict),
        changes_path,
        visited_users,
        max_loss,
    )
