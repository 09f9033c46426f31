"""Locality-aware partitioning that co-locates linked users, so most messages combine before the shuffle.

With hash partitioning, a user's followers are less likely to share a block as the block count grows, until
nearly every link costs one message per round. Most follows stay within a community, so users with the same
label after a few rounds of label propagation are assigned to the same block. This affects only shuffle
volume, never the results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.plans.packed import PackedLinks, VertexProgram
from kithgraph.plans.scratch import materialize

# Repartitioning roughly halves later messages. It pays off once a loop sends this many doubles along each link.
MIN_VALUES_TO_REPARTITION = 20

LABEL_ROUNDS = 7
LABELS_PER_BLOCK = 1_024

# Users above this multiple of the mean follower count bridge communities and would merge them, so they send no label.
POPULARITY_THRESHOLD = 10

# If a label exceeds this fraction of a block's links, its users stay hash-partitioned to keep block sizes bounded.
MAX_BLOCK_SHARE = 0.25


def _label_propagation_rule() -> VertexProgram:
    """Build a vertex program in which each user adopts the most frequent label among their targets.

    Ties go to the largest label. Each user's link count is stored in ``links``.
    """

    def send_messages(state):
        del state["links"]
        return np.where(state["popular"], 0, state["label"]), (), state

    def update_state(state, messages, _):
        (users, labels, counts), current = messages, state["label"]
        radix = int(labels.max(initial=0)) + 1
        best = np.zeros(len(current), np.int64)
        encoded_pairs, votes = np.unique(
            (users.astype(np.int64) * radix + labels)[labels > 0], return_counts=True
        )
        np.maximum.at(
            best, encoded_pairs // radix, votes * radix + encoded_pairs % radix
        )
        link_counts = np.bincount(users, counts, len(current)).astype(np.int64)
        return state | {
            "label": np.where(best > 0, best % radix, current).astype(current.dtype),
            "links": link_counts,
        }

    return VertexProgram(send_messages, update_state, fold=None)


def assign_home_blocks(
    links: PackedLinks, degrees: DataFrame, link_count: int, user_count: int
) -> DataFrame:
    """Return ``(user_id, home)`` given ``(user_id, followers)`` for all users.

    ``home`` is the assigned block, or null if the user stays hash-partitioned.
    """
    initial_state = degrees.select(
        "user_id",
        (F.pmod(F.xxhash64("user_id"), F.lit(LABELS_PER_BLOCK * links.blocks)) + 1)
        .cast("int")
        .alias("label"),
        (
            F.col("followers") > POPULARITY_THRESHOLD * link_count / max(user_count, 1)
        ).alias("popular"),
        F.lit(0).cast("long").alias("links"),
    )
    user_labels = materialize(
        links.run(initial_state, _label_propagation_rule(), LABEL_ROUNDS).drop(
            "popular"
        )
    )
    links_per_label = user_labels.groupBy("label").agg(F.sum("links").alias("links"))
    oversized_labels = links_per_label.filter(
        F.col("links") > MAX_BLOCK_SHARE * link_count / links.blocks
    )
    is_oversized = F.col("label").isin(
        [row["label"] for row in oversized_labels.collect()]
    )
    return user_labels.select(
        "user_id", F.when(~is_oversized, F.col("label") % links.blocks).alias("home")
    )
