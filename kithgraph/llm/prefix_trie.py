"""Build a trie of conversation prefixes and compute the savings from prefix caching.

A node is a distinct sequence of leading turns. Its id is the sum of 100-bit hashes of those turns
and their depths, so a running sum identifies every prefix of a conversation, even one that spans
many tasks. Texts are shuffled only when needed to break ties between turns. Subtree sums are
computed by centroid decomposition of the parent edges (:mod:`kithgraph.llm.centroids`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.centroids import compute_subtree_sums
from kithgraph.llm.frames import broadcast_if_small, snapshot, with_serial_id
from kithgraph.llm.mixing import word_count
from kithgraph.plans.ordering import row_number_by_group, running_agg_by_group
from kithgraph.plans.skew import HotKeys

DIGESTS_PER_BATCH = 10_000

_NODE_TYPE = "decimal(38, 0)"


def _clean_turns(conversations: DataFrame) -> DataFrame:
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", *string_cols
    )


def _with_turn_depth(
    turns: DataFrame, hot_keys: HotKeys, *cols: Column | str
) -> DataFrame:
    """Return ``conv_id``, ``cols`` and ``depth``. Only conversations with tied turns are sorted by text."""
    ties = (
        turns.groupBy("conv_id", "turn")
        .count()
        .filter("count > 1")
        .select("conv_id", F.lit(True).alias("tied"))
    )
    flagged = turns.join(
        broadcast_if_small(snapshot(ties.distinct())), "conv_id", "left"
    )
    df = flagged.select(
        "conv_id",
        "turn",
        F.when(F.col("tied"), F.struct("role", "text")).alias("tie"),
        *cols,
    )
    order = ["turn", "tie"]
    if hot_keys:
        df = snapshot(with_serial_id(df)).rows
        order = [*order, "serial"]
    return row_number_by_group(df, ["conv_id"], order, hot_keys, "depth").drop(*order)


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return ``(conv_id, role, text, depth)``; ``depth`` numbers turns from 1 in :func:`build_prefix_trie` order."""
    turns = _clean_turns(conversations)
    return _with_turn_depth(turns, HotKeys.find(turns, "conv_id"), "role", "text")


def _build_prefixes(conversations: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return ``(conv_id, depth, node, parent, words, remaining)`` for each prefix, including the empty one.

    ``remaining`` counts the current and later prefixes of the conversation, so it is 1 for the last.
    """
    turns = _clean_turns(conversations)
    hot_keys = HotKeys.find(turns, "conv_id")

    def snapshot_if_skewed(df: DataFrame) -> DataFrame:
        """Materialize only with hot keys, whose windows read the input twice. Other windows share one shuffle."""
        return snapshot(df).rows if hot_keys else df

    hash_cols = (
        F.xxhash64(F.lit(name), "role", "text").alias(name) for name in ("high", "low")
    )
    numbered = snapshot_if_skewed(
        _with_turn_depth(turns, hot_keys, *hash_cols, word_count().alias("words"))
    )
    numbered = snapshot_if_skewed(
        row_number_by_group(
            numbered, ["conv_id"], [F.desc("depth")], hot_keys, "remaining"
        )
    )
    high = F.xxhash64("depth", "high").cast("decimal(20, 0)")
    low = F.shiftrightunsigned(F.xxhash64("depth", "low"), 28)
    turn_hash = (high * (1 << 36) + low).cast(_NODE_TYPE)
    prefixes = running_agg_by_group(
        numbered, ["conv_id"], ["depth"], hot_keys, "node", F.sum, turn_hash
    )
    parent = (F.col("node") - turn_hash).alias("parent")
    paths = snapshot(
        prefixes.select("conv_id", "depth", "node", parent, "words", "remaining")
    ).rows

    lengths = paths.filter("depth = 1").select("conv_id", "remaining")
    if conv_ids is not None:
        defaults = conv_ids.select(F.col("conv_id").cast("long"), F.lit(0)).dropna()
        lengths = snapshot(
            lengths.union(defaults)
            .groupBy("conv_id")
            .agg(F.max("remaining").alias("remaining"))
        ).rows
    return paths.union(
        lengths.select(
            "conv_id", F.lit(0), F.lit(0), F.lit(None), F.lit(0), F.col("remaining") + 1
        )
    )


def _serialize_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each node's sorted ids into one comma-separated chunk per batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["node"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["conv_id"].cast(pa.string())), ","
        )
        yield pa.record_batch(
            {
                "node": runs.values,
                "first": batch["conv_id"].take(offsets[:-1]),
                "piece": chunks,
            }
        )


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute an incremental SHA-256 digest over each node's sorted id chunks."""

    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, chunk in chunks:
            hasher.update(f",{chunk}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["piece"].to_pylist())
    )
    for results in batched(
        ((node, hash_chunks(chunks)) for node, chunks in groupby(rows, itemgetter(0))),
        DIGESTS_PER_BATCH,
    ):
        nodes, digests = zip(*results)
        yield pa.record_batch(
            {"node": pa.array(nodes, pa.decimal128(38)), "ends_sha256": digests}
        )


def _compute_terminal_digests(terminals: DataFrame) -> DataFrame:
    """Hash each node's id list. Long lists are sorted and serialized across tasks, never held fully in memory."""
    partitioned = terminals.select("node", "conv_id").repartitionByRange(
        "node", "conv_id"
    )
    chunks = partitioned.sortWithinPartitions("node", "conv_id").mapInArrow(
        _serialize_id_runs, f"node {_NODE_TYPE}, first long, piece string"
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "first")
    return sorted_chunks.mapInArrow(
        _hash_id_chunks, f"node {_NODE_TYPE}, ends_sha256 string"
    )


def build_prefix_trie(
    conversations: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Build a trie over ``(conv_id, turn, role, text)``, with one row per node and the root at ``depth`` 0.

    ``n_convs`` counts the conversations that start with a node's prefix, and ``conv_id`` is their smallest
    id, so ``(conv_id, depth)`` identifies the node and ``(parent_conv_id, depth - 1)`` its parent. Each row
    also has ``n_children``; ``n_leaves``, the number of leaves in its subtree; ``saved_tokens``, the words in
    its subtree that a prefix cache would avoid reprocessing; and ``ends_sha256``, the digest of the ascending,
    comma-separated ids of the conversations that end at the node.

    Turns are ordered by ``turn`` with nulls first, then by role and text. A null role or text is treated as
    empty, texts may be any length, and a duplicate row counts as another turn. Rows with a null ``conv_id``
    are dropped and other columns are ignored. ``conv_ids`` can list additional conversations that have no
    turns. If there are no conversations, the result is empty.
    """
    paths = _build_prefixes(conversations, conv_ids)
    node_stats = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("route"),
        F.count("*").alias("n_convs"),
        F.sum("remaining").alias("load"),
        (F.max("remaining") == 1).cast("long").alias("n_leaves"),
        ((F.count("*") - 1) * F.max("words")).alias("saved_tokens"),
    )
    nodes = snapshot(node_stats.withColumn("component", F.lit(0).cast(_NODE_TYPE))).rows
    totals = compute_subtree_sums(
        nodes, paths.withColumnRenamed("conv_id", "route"), ["n_leaves", "saved_tokens"]
    )

    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "route AS parent_route"
    )
    enriched = totals.join(child_counts, "node", "left").join(
        _compute_terminal_digests(paths.filter("remaining = 1")), "node", "left"
    )
    return enriched.join(shared_parents, "parent", "left").select(
        F.col("route").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_route", "route")).alias(
            "parent_conv_id"
        ),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias(
            "ends_sha256"
        ),
    )
