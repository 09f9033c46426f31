"""Iterative message passing over graph edges that are shuffled only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.plans.buckets import UserIndexedSnapshot
from kithgraph.plans.scratch import LoopState, materialize
from kithgraph.plans.skew import SALT_COLUMN, HotKeys

HOPS_PER_SNAPSHOT = 5

# With at least this many links, a frontier of at most one row per SPARSE_RATIO links uses indexed
# lookups instead of a full merge join. The choice does not affect results.
MANY_LINKS = 5_000_000
SPARSE_RATIO = 10_000

# Aggregates the messages returned by :meth:`Links.deliver` into the next state.
AbsorbFn = Callable[[DataFrame], DataFrame]


class Links:
    """Links ``user_id -> target``, salted, partitioned and sorted by sender, then cached.

    ``extra_keys`` are additional join keys between state and links, such as a topic. Use as a
    context manager and snapshot results before exiting: the cache is released on exit, unless an
    enclosing context cached the same links. Partitions lost with an executor are recomputed from the inputs.
    """

    def __init__(self, links: DataFrame, hot: HotKeys, extra_keys: Sequence[str] = ()):
        self._hot = hot
        self._owns_cache = False
        self._count = 0
        self._by_sender: UserIndexedSnapshot | None = None
        self.key = ["user_id", *extra_keys]
        self._on = hot.salted(self.key)
        partitioned_links = hot.scatter(links, "user_id").repartition(
            hot.partitions, *self._on
        )
        self._links = partitioned_links.sortWithinPartitions(*self._on)

    def __enter__(self) -> Links:
        """Populate the cache eagerly, so the chained steps of the first plan do not each try to compute it."""
        self._owns_cache = not self._links.storageLevel.useMemory
        self._count = (
            self._links.persist() if self._owns_cache else self._links
        ).count()
        return self

    def __exit__(self, *exc_info) -> None:
        if self._owns_cache:
            self._links.unpersist()
        if self._by_sender:
            self._by_sender.discard()
            self._by_sender = None

    def is_sparse(self, row_count: int) -> bool:
        """Return whether ``row_count`` is small enough to prefer :meth:`by_sender` over :meth:`deliver`."""
        return self._count >= MANY_LINKS and row_count * SPARSE_RATIO <= self._count

    def by_sender(self) -> UserIndexedSnapshot:
        """Return the links indexed by sender, building the index on first use."""
        self._by_sender = self._by_sender or UserIndexedSnapshot(
            self._links.drop(SALT_COLUMN), self._count
        )
        return self._by_sender

    def deliver(self, state: DataFrame) -> DataFrame:
        """Join each state row to its user's outgoing links, keeping the columns of both.

        Only the state is shuffled. The merge join avoids broadcasting it and can spill to disk.
        """
        salted_state = self._hot.replicate(state, "user_id", self._links)
        copartitioned_state = salted_state.repartition(self._hot.partitions, *self._on)
        return self._links.join(copartitioned_state.hint("merge"), self._on).drop(
            SALT_COLUMN
        )


def with_self_links(links: DataFrame, users: DataFrame) -> DataFrame:
    """Replace existing self links with one per row of ``users``, including any extra join keys.

    A user then receives its own state like any other message. Each iteration reads the state only
    once, so the plan grows linearly when several iterations are chained.
    """
    non_self_links = links.filter(F.col("user_id") != F.col("target"))
    return non_self_links.unionByName(users.withColumn("target", F.col("user_id")))


def repeat(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Repeatedly apply a step that reads its state once, truncating lineage periodically and at the end."""
    loop = LoopState()
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % HOPS_PER_SNAPSHOT == 0 or iteration == iterations:
            state = loop.save(state)
    return state


def _propagate_sparse_frontier(
    links: Links, aggregate: AbsorbFn, state: DataFrame, count: int, moving: Column
) -> DataFrame:
    """Propagate while the frontier is sparse, reading only the links and state adjacent to it.

    The state is indexed by user once. Updated rows accumulate in a small overlay, which is upserted
    into the state once no rows are active or the overlay grows too large.
    """
    link_index = links.by_sender()
    state_index = UserIndexedSnapshot(state, count)
    loop = LoopState()
    metrics = {"count": F.count("*"), "moving": F.bool_or(moving)}
    overlay = loop.save(state_index.rows_of(state.filter(moving)), **metrics)
    while loop.metrics["moving"] and links.is_sparse(loop.metrics["count"]):
        outgoing = materialize(link_index.rows_of(overlay.filter(moving)))
        targets = outgoing.select(F.col("target").alias("user_id"))
        self_links = link_index.rows_of(targets).filter("user_id = target")
        target_state = _upsert_by_user(
            state_index.rows_of(targets), overlay.join(targets, "user_id", "left_semi")
        )
        updates = aggregate(
            outgoing.filter("user_id != target")
            .union(self_links)
            .join(target_state, links.key)
        )
        overlay = loop.save(_upsert_by_user(overlay, updates), **metrics)
    state_index.discard()
    return _upsert_by_user(state, overlay)


def _upsert_by_user(df: DataFrame, updates: DataFrame) -> DataFrame:
    return df.join(updates, "user_id", "left_anti").unionByName(updates)


def propagate_until_converged(
    links: Links, aggregate: AbsorbFn, state: DataFrame, moving: Column
) -> DataFrame:
    """Send and aggregate messages, with no hop limit, until no row is active according to ``moving``.

    Only active rows may affect other users, and ``links`` must include self links. Following a long
    chain in a large graph then reads only the data each hop needs instead of scanning the whole graph.
    """
    loop = LoopState()
    metrics = {"count": F.count("*"), "moving": F.count_if(moving)}
    while True:
        for _ in range(HOPS_PER_SNAPSHOT):
            state = aggregate(links.deliver(state))
        state = loop.save(state, **metrics)
        if loop.metrics["moving"] and links.is_sparse(loop.metrics["moving"]):
            state = loop.save(
                _propagate_sparse_frontier(
                    links, aggregate, state, loop.metrics["count"], moving
                ),
                **metrics,
            )
        if not loop.metrics["moving"]:
            return state


class LabelPropagation:
    """Propagate labels so that, on each hop, a user keeps the maximum of its own and received labels.

    With ``keep_first``, a user's label never changes once set, as in a breadth-first search. ``label``
    is a single long because Spark uses hash aggregation for longs but sort aggregation for structs.
    Only newly updated labels are forwarded. ``links`` must include self links.
    """

    def __init__(
        self, links: Links, extra_keys: Sequence[str] = (), keep_first: bool = False
    ):
        self._links = links
        is_self_link = F.col("target") == F.col("user_id")
        current_label = F.max(F.when(is_self_link, F.col("label")))
        is_updated = (
            current_label.isNull()
            if keep_first
            else ~current_label.eqNullSafe(F.max("label"))
        )
        self._is_offer = is_self_link | F.col("fresh")
        self._receiver = [F.col("target").alias("user_id"), *extra_keys]
        self._outcome = [
            F.when(is_updated, F.max("label")).otherwise(current_label).alias("label"),
            F.when(is_updated, F.max("hops") + 1)
            .otherwise(F.max(F.when(is_self_link, F.col("hops"))))
            .alias("hops"),
            is_updated.alias("fresh"),
        ]

    @staticmethod
    def start(seeds: DataFrame) -> DataFrame:
        """Build the initial state from rows of ``user_id``, any extra join keys and ``label``."""
        return seeds.withColumns({"hops": F.lit(0), "fresh": F.lit(True)})

    def _absorb(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(self._is_offer).groupBy(*self._receiver).agg(*self._outcome)
        )

    def step(self, state: DataFrame) -> DataFrame:
        """Advance one hop. ``hops`` is a label's distance from its seed; ``fresh`` marks labels just updated."""
        return self._absorb(self._links.deliver(state))

    def run(self, state: DataFrame, hops: int | None = None) -> DataFrame:
        """Return the state after at most ``hops`` hops, or at convergence if ``hops`` is ``None``."""
        if hops is None:
            return propagate_until_converged(
                self._links, self._absorb, state, F.col("fresh")
            )
        loop = LoopState()
        for completed_hops in range(0, hops, HOPS_PER_SNAPSHOT):
            for _ in range(min(HOPS_PER_SNAPSHOT, hops - completed_hops)):
                state = self.step(state)
            state = loop.save(state, moving=F.bool_or("fresh"))
            if not loop.metrics["moving"]:
                break
        return state
