"""Estimate each user's k-hop neighborhood (ball) size by propagating HyperLogLog sketches over packed links.

Most balls are small, so as in Heule et al., "HyperLogLog in Practice" (2013), a sketch starts in a sparse
representation: a sorted list of codes that gives a nearly exact count. Each code holds a delta-encoded register
index, a rank and eight extra hash bits, and takes under three bytes when serialized. Once the list exceeds an
eighth of the register count, it is converted to a dense representation with four registers per item.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.graph import Graph
from kithgraph.plans.packed import VertexProgram
from kithgraph.plans.scratch import materialize

SKETCHES_PER_MERGE = 4_096

# A sketch is much larger than a scalar message, so reduce the links per block by this factor.
SKETCH_WEIGHT = 8


def _singleton_sketch_code(precision: int) -> Column:
    """Return the sparse code for a sketch containing a single user."""
    hashed = F.xxhash64("user_id", F.lit(precision))
    rank_bits = F.shiftrightunsigned(hashed, precision + 8).bitwiseOR(
        1 << (56 - precision)
    )
    rank = F.bit_count(rank_bits.bitwiseXOR(rank_bits - 1))
    return (
        F.shiftright(hashed, 8).bitwiseAND(2**precision - 1) * 2**16
        + rank * 2**8
        + hashed.bitwiseAND(255)
    ).cast("int")


def _make_sketch_merger(num_registers: int) -> Callable:
    """Build a ``merge`` function for a vertex program that unions sketches in bounded batches."""
    dense_size = num_registers // 4
    batch_size = SKETCHES_PER_MERGE

    def decode_distinct_codes(items, starts, sizes, group_ids):
        offsets = np.cumsum(sizes) - sizes
        codes = items[
            np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())
        ].astype(np.int64)
        cumulative_deltas = np.r_[0, np.cumsum(codes >> 16)]
        keys = np.sort(
            (
                cumulative_deltas[1:]
                + np.repeat((group_ids << 16) - cumulative_deltas[offsets], sizes)
            )
            << 16
            | codes & 0xFFFF
        )
        return keys[np.diff(keys, prepend=-1) != 0]

    def merge_batch(items, starts, sizes, group_ids):
        is_dense_input = sizes == dense_size
        keys = decode_distinct_codes(
            items,
            starts[~is_dense_input],
            sizes[~is_dense_input],
            group_ids[~is_dense_input],
        )
        sizes = np.bincount(keys >> 32, minlength=group_ids[-1] + 1)
        sizes[
            (sizes > num_registers // 8) | (np.bincount(group_ids, is_dense_input) > 0)
        ] = dense_size
        is_dense_output = sizes == dense_size
        dense_rows = np.cumsum(is_dense_output) - 1
        ranks = np.zeros((is_dense_output.sum(), num_registers), np.uint8)
        for start, row in zip(
            starts[is_dense_input], dense_rows[group_ids[is_dense_input]]
        ):
            np.maximum(
                ranks[row],
                items[start : start + dense_size].view(np.uint8),
                out=ranks[row],
            )
        is_dense_key = is_dense_output[keys >> 32]
        dense_keys = keys[is_dense_key]
        sparse_keys = keys[~is_dense_key]
        flat_idx = dense_rows[dense_keys >> 32] * num_registers + (
            dense_keys >> 16 & 0xFFFF
        )
        np.maximum.at(ranks.ravel(), flat_idx, (dense_keys >> 8).astype(np.uint8))
        register_idx = sparse_keys >> 16 & 0xFFFF
        deltas = np.where(
            np.diff(sparse_keys >> 32, prepend=-1),
            register_idx,
            np.diff(register_idx, prepend=0),
        )
        merged = np.empty(sizes.sum(), np.int32)
        is_dense_item = np.repeat(is_dense_output, sizes)
        merged[is_dense_item], merged[~is_dense_item] = (
            ranks.ravel().view(np.int32),
            deltas << 16 | sparse_keys & 0xFFFF,
        )
        return sizes, merged

    def merge(sketches, sketch_idx, group_ids):
        sizes, items = sketches
        starts = np.cumsum(sizes) - sizes
        batch_starts = np.unique(np.searchsorted(group_ids, group_ids[::batch_size]))
        batches = zip(
            np.split(sketch_idx, batch_starts)[1:],
            np.split(group_ids, batch_starts)[1:],
        )
        merged_batches = [
            merge_batch(items, starts[idx], sizes[idx], groups - groups[0])
            for idx, groups in batches
        ]
        return tuple(
            np.concatenate(columns)
            for columns in zip((sizes[:0], items[:0]), *merged_batches)
        )

    return merge


def _ball_expansion_rule(num_registers: int) -> VertexProgram:
    """Build the vertex program that expands each user's ball by one hop per iteration.

    Each user sends its current sketch. Its next sketch is the union of the user itself and all received
    sketches, and ``members`` holds the estimated cardinality.
    """
    merge = _make_sketch_merger(num_registers)
    dense_size = num_registers // 4
    batch_size = SKETCHES_PER_MERGE

    def estimate_cardinality(sizes, items):
        """Apply the estimator from Ertl, "New cardinality estimation algorithms for HyperLogLog sketches" (2017)."""
        estimates = sizes.copy()
        starts = np.cumsum(sizes) - sizes
        dense_idx = np.flatnonzero(sizes == dense_size)
        for batch_start in range(0, len(dense_idx), batch_size):
            batch_idx = dense_idx[batch_start : batch_start + batch_size]
            ranks = sliding_window_view(items, dense_size)[starts[batch_idx]].view(
                np.uint8
            )
            zero_fraction = (ranks == 0).mean(axis=1)
            sigma = zero_fraction + sum(
                zero_fraction**2**power * 2 ** (power - 1) for power in range(1, 20)
            )
            weights = np.r_[0, 0.5 ** np.arange(1, 64)][ranks].mean(axis=1)
            estimates[batch_idx] = np.rint(
                num_registers / (2 * math.log(2) * (sigma + weights))
            )
        return estimates

    def send_messages(state):
        return (
            state.get("balls", (state["members"], state["code"])),
            [],
            {"code": state["code"]},
        )

    def update_state(state, messages, _):
        ((sizes, items), sketch_idx, recipients), all_users = messages, np.arange(
            len(state["code"])
        )
        sketch_idx = np.r_[sketch_idx, len(sizes) + all_users]
        recipients = np.r_[recipients, all_users]
        sketches = (np.r_[sizes, np.ones_like(all_users)], np.r_[items, state["code"]])
        order = np.argsort(recipients)
        merged = merge(sketches, sketch_idx[order], recipients[order])
        return state | {"balls": merged, "members": estimate_cardinality(*merged)}

    return VertexProgram(send_messages, update_state, merge=merge)


def estimate_ball_sizes(graph: Graph, hops: int, precision: int) -> DataFrame:
    """Return ``(user_id, members)``: the estimated number of users within ``hops`` edges, including the user.

    Each sketch uses ``2 ** precision`` registers.
    """
    initial_state = graph.vertices.withColumns(
        {"code": _singleton_sketch_code(precision), "members": F.lit(1).cast("long")}
    )
    with graph.packed(graph.arcs(), weight=SKETCH_WEIGHT) as links:
        return materialize(
            links.run(initial_state, _ball_expansion_rule(2**precision), hops).drop(
                "code"
            )
        )
