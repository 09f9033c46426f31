"""A follower graph whose deduplicated edges and statistics are computed once and shared across operators."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.plans import homes, packed, parcels
from kithgraph.plans.links import Links
from kithgraph.plans.packed import RepartitionedLinks, PackedLinks
from kithgraph.plans.scratch import Snapshot, make_scoped_snapshot_factory
from kithgraph.plans.skew import HotKeys, hot_key_threshold, choose_partition_count

EDGE_KEY = ("follower", "followee")


def drop_incomplete_pairs(follows: DataFrame) -> DataFrame:
    """Return the ``(follower, followee)`` rows where neither id is null, keeping duplicates."""
    pairs = follows.select(
        *(F.col(endpoint).cast("long").alias(endpoint) for endpoint in EDGE_KEY)
    )
    return pairs.filter(F.col("follower").isNotNull() & F.col("followee").isNotNull())


def distinct_edges(follows: DataFrame) -> DataFrame:
    """Return the deduplicated edges. A self-loop is one edge and a mutual follow is two."""
    return drop_incomplete_pairs(follows).distinct()


def vertices(follows: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``user_id``."""
    return (
        drop_incomplete_pairs(follows)
        .select(F.explode(F.array(*EDGE_KEY)).alias("user_id"))
        .distinct()
    )


def explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each edge into one ``(user_id, other, outgoing)`` row per endpoint, keeping ``extra_cols``."""
    endpoint_structs = (
        F.struct(
            F.col(endpoint).alias("user_id"),
            F.col(other).alias("other"),
            F.lit(outgoing).alias("outgoing"),
        )
        for endpoint, other, outgoing in (
            ("follower", "followee", True),
            ("followee", "follower", False),
        )
    )
    return edges.select(F.inline(F.array(*endpoint_structs)), *extra_cols)


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(user_id, followers, followees)`` for every vertex. Assumes ``edges`` is deduplicated."""
    return (
        explode_endpoints(edges)
        .groupBy("user_id")
        .agg(
            F.count_if(~F.col("outgoing")).alias("followers"),
            F.count_if("outgoing").alias("followees"),
        )
    )


def _compute_degrees_by_block(edges: DataFrame, edge_count: int) -> DataFrame:
    """Compute the same result as :func:`compute_degrees`, aggregating by block.

    Few of a user's edges share a task, so the partial counts are packed into batches for the shuffle.
    """
    num_blocks = max(
        choose_partition_count(edges.sparkSession, edge_count),
        math.ceil(edge_count / packed.LINKS_PER_BLOCK),
    )
    unpack_rows = parcels.make_row_unpacker("user_id")

    def sum_by_user(columns):
        user_ids = columns.pop("user_id")
        group_starts = np.flatnonzero(np.r_[True, user_ids[1:] != user_ids[:-1]])
        sums = {
            name: np.add.reduceat(counts, group_starts, dtype=np.int64)
            for name, counts in columns.items()
        }
        return {"user_id": user_ids[group_starts]} | sums

    block_expr = f"int(pmod(xxhash64(user_id), {num_blocks})) AS block"
    endpoints = explode_endpoints(edges).selectExpr(
        block_expr, "user_id", "NOT outgoing AS followers", "outgoing AS followees"
    )
    return parcels.group_by_block(
        parcels.pack_rows(endpoints, "user_id", sum_by_user), num_blocks
    ).applyInArrow(
        lambda packed_rows: pa.table(sum_by_user(unpack_rows(packed_rows))),
        "user_id long, followers long, followees long",
    )


def undirected_pairs(follows: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, mutual)`` per undirected edge, smaller id first, excluding self-loops."""
    is_ascending = F.col("follower") < F.col("followee")
    return (
        drop_incomplete_pairs(follows)
        .filter(F.col("follower") != F.col("followee"))
        .groupBy(
            F.least(*EDGE_KEY).alias("user_a"), F.greatest(*EDGE_KEY).alias("user_b")
        )
        .agg((F.bool_or(is_ascending) & F.bool_or(~is_ascending)).alias("mutual"))
    )


def to_bidirectional_links(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``(user_a, user_b)`` pairs into ``(user_id, target)`` links in both directions."""
    directions = (
        F.struct(F.col(sender).alias("user_id"), F.col(receiver).alias("target"))
        for sender, receiver in (("user_a", "user_b"), ("user_b", "user_a"))
    )
    return pairs.select(F.inline(F.array(*directions)), *extra_cols)


class Graph:
    """A graph built from a table of ``follower`` and ``followee`` ids, which may contain nulls and duplicates.

    Edges, degrees and hot keys (very large accounts) are computed on first use and cached, with
    snapshots stored in the shared directory.
    """

    def __init__(self, follows: DataFrame):
        self.spark = follows.sparkSession
        self._follows = follows
        self._snapshot = make_scoped_snapshot_factory()

    @cached_property
    def _edges(self) -> Snapshot:
        return self._snapshot(distinct_edges(self._follows), count=F.count("*"))

    @cached_property
    def _degrees(self) -> Snapshot:
        max_degree = F.max(F.greatest("followers", "followees"))
        is_large = self.edge_count >= packed.MANY_EDGES
        degrees = (
            _compute_degrees_by_block(self.edges, self.edge_count)
            if is_large
            else compute_degrees(self.edges)
        )
        return self._snapshot(degrees, count=F.count("*"), busiest=max_degree)

    @property
    def edges(self) -> DataFrame:
        """The distinct ``(follower, followee)`` pairs."""
        return self._edges.rows

    @property
    def degrees(self) -> DataFrame:
        """``(user_id, followers, followees)`` for every vertex."""
        return self._degrees.rows

    @property
    def vertices(self) -> DataFrame:
        """``user_id`` of every vertex."""
        return self.degrees.select("user_id")

    @property
    def edge_count(self) -> int:
        """The number of distinct edges."""
        return self._edges.metrics["count"]

    @property
    def vertex_count(self) -> int:
        """The number of vertices."""
        return self._degrees.metrics["count"]

    @cached_property
    def hot(self) -> HotKeys:
        """The hot keys: users whose in-degree or out-degree exceeds one partition's share of the edges.

        There are at most twice as many hot keys as partitions.
        """
        num_partitions = choose_partition_count(self.spark, self.edge_count)
        threshold = hot_key_threshold(self.edge_count, num_partitions)
        if (self._degrees.metrics["busiest"] or 0) <= threshold:
            return HotKeys((), num_partitions)
        hot_users = self.degrees.filter(
            F.greatest("followers", "followees") > threshold
        )
        return HotKeys(
            tuple(row[0] for row in hot_users.select(F.xxhash64("user_id")).collect()),
            num_partitions,
        )

    def prepare(self) -> Graph:
        """Eagerly compute edges, degrees and hot keys so threads sharing the graph do not duplicate the work."""
        _ = self.hot
        return self

    def attach(
        self,
        edges: DataFrame,
        endpoint: str,
        users: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join a table keyed by ``user_id`` to the ``endpoint`` column of ``edges``, salting hot keys.

        ``also`` lists any additional join keys.
        """
        return self.hot.join(
            edges, users.withColumnRenamed("user_id", endpoint), [endpoint, *also], how
        )

    def arcs(self, backward: bool = False) -> DataFrame:
        """Return the edges as ``(user_id, target)``, from follower to followee unless ``backward`` is set."""
        sender, receiver = reversed(EDGE_KEY) if backward else EDGE_KEY
        return self.edges.select(
            F.col(sender).alias("user_id"), F.col(receiver).alias("target")
        )

    def links(self, backward: bool = False) -> Links:
        """Return :meth:`arcs` cached for iteration. Loops inside ``with graph.links():`` share the cache."""
        return Links(self.arcs(backward), self.hot)

    def packed(self, *arc_dfs: DataFrame, weight: int = 1) -> PackedLinks:
        """Pack DataFrames with the :meth:`arcs` schema for loops in which every vertex sends messages.

        ``weight`` scales the number of blocks.
        """
        users, *links = (
            df.withColumn("hot", self.hot.holds("user_id"))
            for df in (self.vertices, *arc_dfs)
        )
        return PackedLinks(links, users, weight * self.edge_count, self.hot.partitions)

    @cached_property
    def packed_links(self) -> PackedLinks:
        """The :meth:`packed` edges. Loops inside ``with graph.packed_links:`` share them."""
        return self.packed(self.arcs())

    @contextmanager
    def packed_for(self, values_per_edge: float) -> Iterator[PackedLinks]:
        """Yield the packed edges for a loop that sends about ``values_per_edge`` values per edge in total.

        If that volume justifies the cost, a large graph is first repartitioned to co-locate users by community.
        """
        with ExitStack() as stack:
            links = stack.enter_context(self.packed_links)
            if (
                values_per_edge >= homes.MIN_VALUES_TO_REPARTITION
                and self.edge_count >= packed.MANY_EDGES
                and links.blocks > 1
            ):
                users = homes.assign_home_blocks(
                    links, self.degrees, self.edge_count, self.vertex_count
                )
                with stack.pop_all():
                    links = stack.enter_context(
                        RepartitionedLinks(
                            links, users.withColumn("hot", self.hot.holds("user_id"))
                        )
                    )
            yield links
