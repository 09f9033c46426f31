"""Iterative message passing that shuffles values without their user ids.

Spark combines messages only within a task, so on a large graph nearly every link costs a shuffled row
per round. Here users are hash-partitioned into blocks of bounded size, and the message order for each pair
of blocks is precomputed. Each round is then a single shuffle, with one row of values per pair of blocks.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph.plans.parcels import (
    ColumnArrays,
    pack_rows,
    group_by_block,
    make_row_unpacker,
    make_array_codec,
)
from kithgraph.plans.scratch import LoopState

LINKS_PER_BLOCK = 2_000_000
LINKS_WORTH_A_TASK = 50_000
ROUNDS_PER_SNAPSHOT = 10

# Unbounded loops start with packed links on graphs with at least MANY_EDGES edges. Users still active after
# MAX_ROUNDS lie on long chains, where frontier propagation is cheaper. The choice does not affect results.
MANY_EDGES = 100_000
MAX_ROUNDS = 100

_PARCEL_SCHEMA = "block int, source int, parcel binary"
_LINK_DTYPES = {
    "user_id": np.int64,
    "target": np.int64,
    "address": np.int32,
    "hot": bool,
}

# Sentinel source id for the payload holding a block's local state. Blocks without users have no such payload.
_LOCAL_STATE_SOURCE = -1

PackedLists = tuple[np.ndarray, np.ndarray]


class VertexProgram(NamedTuple):
    """The per-round computation for a block of users, defined as closures over their state columns.

    ``tell`` returns a row of message values per user, the block's partial totals, and the state columns to
    retain. ``learn`` computes the next state from those columns, each user's messages reduced with ``fold``,
    and the totals summed over all blocks. Users without incoming links receive the default value ``nothing``.

    If ``fold`` is ``None``, each user emits one non-negative integer and there are no totals. Users receive the
    values of their links' targets as three arrays: user index, value, and the number of targets that emitted it.

    Set ``forgets`` if messages to users without outgoing links cannot affect later rounds. Those users
    are then skipped in all but the first and last rounds of a run.

    If ``merge`` is set, each user emits a list, encoded as list sizes and flattened items, and there are no totals.
    ``merge(lists, indices, group_ids)`` merges the selected lists into one per group; group ids ascend from 0
    without gaps. ``learn`` gets the received lists, indices into them, and the indices of their target users.
    """

    tell: Callable[[ColumnArrays], tuple[np.ndarray, Sequence[float], ColumnArrays]]
    learn: Callable[[ColumnArrays, np.ndarray, np.ndarray], ColumnArrays]
    fold: np.ufunc | None = np.add
    nothing: float = 0.0
    forgets: bool = False
    merge: Callable[[PackedLists, np.ndarray, np.ndarray], PackedLists] | None = None


def _make_parcel_codec() -> tuple[Callable, Callable]:
    """Return functions that pack payloads keyed by ``(block, source)`` into a table and unpack them by source."""
    serialize, deserialize = make_array_codec()

    def pack(payloads):
        blobs = [serialize(payload) for payload in payloads.values()]
        blocks, sources = (
            pa.array([key[i] for key in payloads], pa.int32()) for i in (0, 1)
        )
        return pa.table(
            {"block": blocks, "source": sources, "parcel": pa.array(blobs, pa.binary())}
        )

    def unpack(table):
        blobs = sorted(zip(table["source"].to_pylist(), table["parcel"].to_pylist()))
        return {source: deserialize(blob) for source, blob in blobs}

    return pack, unpack


def _make_layout_step(num_blocks: int) -> Callable:
    """Build the step that sorts a block's links by target and sends that order to the destination blocks."""
    (pack, _), unpack_rows, dtypes = (
        _make_parcel_codec(),
        make_row_unpacker("user_id"),
        _LINK_DTYPES,
    )

    def build_layout(links, members):
        if not members.num_rows:
            return pack({})
        block = members["block"][0].as_py()
        members = unpack_rows(members)
        links = (
            unpack_rows(links)
            if links.num_rows
            else {name: np.empty(0, dtype) for name, dtype in dtypes.items()}
        )
        users, (sender, target, remote_block, is_hot) = members["user_id"], (
            links[name] for name in dtypes
        )
        layout = {"users": users, "hot": np.flatnonzero(members["hot"])}
        layout["hot_senders"], first_idx, sender_idx = np.unique(
            sender[is_hot], return_index=True, return_inverse=True
        )
        layout["hot_homes"], layout["hot_links"] = remote_block[is_hot][first_idx], (
            sender_idx,
            np.searchsorted(users, target[is_hot]),
        )
        order = np.flatnonzero(~is_hot)[
            np.lexsort((target[~is_hot], remote_block[~is_hot]))
        ]
        layout["senders"] = np.searchsorted(users, sender[order]).astype(np.int32)
        layout["speaks"] = members["hot"] | (
            np.bincount(layout["senders"], minlength=len(users)) > 0
        )
        target = target[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = target[1:] != target[:-1]
        layout["first"], layout["cuts"] = is_first, np.searchsorted(
            remote_block[order][is_first], np.arange(1, num_blocks)
        )
        routes = np.split(target[is_first], layout["cuts"])
        return pack(
            {(block, _LOCAL_STATE_SOURCE): layout}
            | {
                (dest, block): np.diff(ids, prepend=0)
                for dest, ids in enumerate(routes)
            }
        )

    return build_layout


def _make_repartition_steps() -> tuple[Callable, Callable]:
    """Build the steps that send users' new block assignments and then reassign links to those blocks."""
    (pack, unpack), unpack_rows, dtypes = (
        _make_parcel_codec(),
        make_row_unpacker("user_id"),
        {"block": np.int32} | _LINK_DTYPES,
    )

    def send_assignments(cached, incoming):
        if not incoming.num_rows:
            return pack({})
        block = cached["block"][0].as_py()
        routes = unpack(cached)
        new_blocks = unpack_rows(incoming)["home"]
        users = routes.pop(_LOCAL_STATE_SOURCE)["users"]
        updates = {
            (dest, block): (route, new_blocks[np.searchsorted(users, np.cumsum(route))])
            for dest, route in routes.items()
        }
        return pack({(block, _LOCAL_STATE_SOURCE): new_blocks} | updates)

    def reassign_links(cached, incoming):
        if not incoming.num_rows:
            return pa.table(
                {name: np.empty(0, dtype) for name, dtype in dtypes.items()}
            )
        layout = unpack(cached)[_LOCAL_STATE_SOURCE]
        updates = unpack(incoming)
        new_blocks, users, senders, (sender_idx, hot_targets) = (
            updates.pop(_LOCAL_STATE_SOURCE),
            layout["users"],
            layout["senders"],
            layout["hot_links"],
        )
        (routes, remote_blocks), message_idx = (
            zip(*updates.values()),
            np.cumsum(layout["first"]) - 1,
        )
        columns = {
            "block": new_blocks[np.r_[senders, hot_targets]],
            "user_id": np.r_[users[senders], layout["hot_senders"][sender_idx]],
            "target": np.r_[
                np.concatenate([np.cumsum(route) for route in routes])[message_idx],
                users[hot_targets],
            ],
            "address": np.r_[
                np.concatenate(remote_blocks)[message_idx],
                layout["hot_homes"][sender_idx],
            ],
        }
        return pa.table(
            columns | {"hot": np.repeat([False, True], [len(senders), len(sender_idx)])}
        )

    return send_assignments, reassign_links


def _make_round_step(
    program: VertexProgram,
    schema: pa.Schema,
    table_ids: Sequence[int],
    round_idx: int,
    rounds: int,
) -> Callable:
    """Build the step that runs after ``round_idx`` of ``rounds`` shuffles.

    The step uses closures so that executors do not need this package installed. Before a round that
    skips users, each block sends the others a bitmask of the messages it needs.
    """
    (pack, unpack), (emit, update, reducer, default_value, skip_sinks, merge) = (
        _make_parcel_codec(),
        program,
    )
    should_receive = round_idx > 0
    should_send = round_idx < rounds
    receives_filtered, sends_filtered, sends_mask = (
        skip_sinks and 1 < round_idx + offset < rounds for offset in range(3)
    )
    state_cols = schema.names[1:]
    unpack_rows = make_row_unpacker("user_id")

    def get_target_indices(layout, route):
        return np.searchsorted(layout["users"], np.cumsum(route))

    def get_hot_sender_indices(layout, hot_users):
        order = np.argsort(hot_users)
        return order[np.searchsorted(hot_users[order], layout["hot_senders"])][
            layout["hot_links"][0]
        ]

    def receive_reduced(layout, routes, payloads):
        local_state = payloads.pop(_LOCAL_STATE_SOURCE)
        values, totals, hot_users, hot_values, _ = zip(*payloads.values())
        targets = np.concatenate(
            [get_target_indices(layout, routes[source]) for source in payloads]
        )
        targets = targets[layout["speaks"][targets]] if receives_filtered else targets
        hot_messages = np.concatenate(hot_values)[
            get_hot_sender_indices(layout, np.concatenate(hot_users))
        ]
        targets = np.r_[targets, layout["hot_links"][1]]
        values = np.concatenate([*values, hot_messages])
        reduced = np.full(
            (values.shape[1], len(layout["users"])), default_value, values.dtype
        )
        for acc, column_values in zip(reduced, values.T):
            reducer.at(acc, targets, column_values)
        return update(local_state, reduced.T, np.sum(totals, axis=0))

    def send_reduced(block, layout, routes, state, incoming):
        values, totals, local_state = emit(state)
        reduced = np.split(
            reducer.reduceat(
                values[layout["senders"]], np.flatnonzero(layout["first"])
            ),
            layout["cuts"],
        )
        broadcast_data = (totals, layout["users"][layout["hot"]], values[layout["hot"]])
        payloads = {(block, _LOCAL_STATE_SOURCE): local_state}
        for dest in routes.keys() - {_LOCAL_STATE_SOURCE}:
            messages = reduced[dest]
            if sends_filtered:
                messages = messages[
                    np.unpackbits(incoming[dest][-1], count=len(messages)).view(bool)
                ]
            request_mask = (
                np.packbits(layout["speaks"][get_target_indices(layout, routes[dest])])
                if sends_mask
                else None
            )
            payloads[dest, block] = messages, *broadcast_data, request_mask
        return pack(payloads)

    def receive_counts(layout, _, payloads):
        local_state = payloads.pop(_LOCAL_STATE_SOURCE)
        values, hot_counts = (
            np.concatenate(parts) for parts in zip(*payloads.values())
        )
        user_idx = np.r_[
            layout["senders"], np.searchsorted(layout["users"], hot_counts[:, 0])
        ]
        target_values = np.r_[values[np.cumsum(layout["first"]) - 1], hot_counts[:, 1]]
        return update(
            local_state,
            (
                user_idx,
                target_values,
                np.r_[np.ones_like(layout["senders"]), hot_counts[:, 2]],
            ),
            (),
        )

    def send_counts(block, layout, routes, state, _):
        (values, _, local_state), (sender_idx, hot_targets) = (
            emit(state),
            layout["hot_links"],
        )
        radix = int(values.max()) + 1
        pairs, counts = np.unique(
            sender_idx * radix + values[hot_targets], return_counts=True
        )
        pair_senders = pairs // radix
        downcast_values = values.astype(np.min_scalar_type(-radix))
        hot_blocks = layout["hot_homes"][pair_senders]
        hot_counts = np.column_stack(
            [layout["hot_senders"][pair_senders], pairs % radix, counts]
        )
        targets_by_block = {
            dest: get_target_indices(layout, route)
            for dest, route in routes.items()
            if dest != _LOCAL_STATE_SOURCE
        }
        payloads = {
            (dest, block): (downcast_values[targets], hot_counts[hot_blocks == dest])
            for dest, targets in targets_by_block.items()
        }
        return pack({(block, _LOCAL_STATE_SOURCE): local_state} | payloads)

    def receive_lists(layout, routes, payloads):
        local_state = payloads.pop(_LOCAL_STATE_SOURCE)
        lists, hot_users, hot_lists = zip(*payloads.values())
        targets = np.concatenate(
            [get_target_indices(layout, routes[source]) for source in payloads]
        )
        list_idx = np.r_[
            np.arange(len(targets)),
            len(targets) + get_hot_sender_indices(layout, np.concatenate(hot_users)),
        ]
        lists = tuple(np.concatenate(parts) for parts in zip(*lists, *hot_lists))
        return update(
            local_state, (lists, list_idx, np.r_[targets, layout["hot_links"][1]]), ()
        )

    def send_lists(block, layout, _routes, state, _incoming):
        lists, _, local_state = emit(state)
        sizes, items = merge(lists, layout["senders"], np.cumsum(layout["first"]) - 1)
        parts = zip(
            np.split(sizes, layout["cuts"]),
            np.split(items, np.r_[0, np.cumsum(sizes)][layout["cuts"]]),
        )
        broadcast_data = layout["users"][layout["hot"]], merge(
            lists, layout["hot"], np.arange(len(layout["hot"]))
        )
        return pack(
            {(block, _LOCAL_STATE_SOURCE): local_state}
            | {
                (dest, block): (part, *broadcast_data)
                for dest, part in enumerate(parts)
            }
        )

    receive, send = (
        (receive_lists, send_lists)
        if merge
        else (
            (receive_reduced, send_reduced)
            if reducer
            else (receive_counts, send_counts)
        )
    )

    def step(cached, incoming):
        if _LOCAL_STATE_SOURCE not in cached["source"].to_pylist():
            return pack({}) if should_send else schema.empty_table()
        layouts = [
            unpack(cached.filter(pa.array(cached["turn"].to_numpy() == table_id)))
            for table_id in table_ids
        ]
        users = layouts[0][_LOCAL_STATE_SOURCE]["users"]
        payloads = unpack(incoming) if should_receive else {}
        if should_receive:
            state = receive(layouts[0][_LOCAL_STATE_SOURCE], layouts[0], payloads)
        else:
            columns = unpack_rows(incoming)
            state = {name: columns[name] for name in state_cols}
        if should_send:
            return send(
                cached["block"][0].as_py(),
                layouts[-1][_LOCAL_STATE_SOURCE],
                layouts[-1],
                state,
                payloads,
            )
        return pa.table([users, *(state[name] for name in state_cols)], schema=schema)

    return step


class PackedLinks:
    """Tables of about ``count`` links ``(user_id, target, hot)`` among ``users (user_id, hot)``, cached in blocks.

    Rounds cycle through the tables. A ``hot`` sender's links are co-located with their targets, and its value is
    broadcast to all blocks. Use as a reentrant context manager and snapshot results before exiting.
    """

    def __init__(
        self, tables: Sequence[DataFrame], users: DataFrame, count: int, partitions: int
    ):
        min_blocks = min(
            partitions,
            users.sparkSession.sparkContext.defaultParallelism,
            count // LINKS_WORTH_A_TASK + 1,
        )
        self.blocks = max(min_blocks, math.ceil(count / LINKS_PER_BLOCK))
        user_block = self._block_of("user_id")
        target_block = self._block_of("target")
        is_hot = F.col("hot")
        routing_cols = {
            "block": F.when(is_hot, target_block).otherwise(user_block),
            "address": F.when(is_hot, user_block).otherwise(target_block),
        }
        self._lay_out(
            [links.withColumns(routing_cols) for links in tables],
            users.withColumn("block", user_block),
        )

    def _lay_out(self, tables: Sequence[DataFrame], users: DataFrame) -> None:
        self._turns, self._holders, self._lock = len(tables), 0, threading.Lock()
        grouped_users = self._grouped(pack_rows(users, "user_id"))
        grouped_links = (self._grouped(pack_rows(links, "user_id")) for links in tables)
        layouts = (
            links.cogroup(grouped_users).applyInArrow(
                _make_layout_step(self.blocks), _PARCEL_SCHEMA
            )
            for links in grouped_links
        )
        all_layouts = reduce(
            DataFrame.union,
            (
                df.withColumn("turn", F.lit(table_id))
                for table_id, df in enumerate(layouts)
            ),
        )
        self._stored = all_layouts.repartitionById(
            self.blocks, "block"
        ).sortWithinPartitions("block")

    def _block_of(self, user_col: str) -> Column:
        return F.pmod(F.xxhash64(user_col), F.lit(self.blocks)).cast("int")

    def _grouped(self, df: DataFrame) -> GroupedData:
        return group_by_block(df, self.blocks)

    def _bundles(self, state: DataFrame) -> DataFrame:
        return pack_rows(
            state.withColumn("block", self._block_of("user_id")), "user_id"
        )

    def _apply(
        self, step: Callable, payloads: DataFrame, schema: StructType | str
    ) -> DataFrame:
        cogrouped = (
            self._stored.toDF(*self._stored.columns)
            .groupBy("block")
            .cogroup(self._grouped(payloads))
        )
        return cogrouped.applyInArrow(step, schema)

    def __enter__(self) -> PackedLinks:
        with self._lock:
            if not self._holders:
                self._stored.persist().count()
            self._holders += 1
        return self

    def __exit__(self, *exc_info) -> None:
        with self._lock:
            self._holders -= 1
            if not self._holders:
                self._stored.unpersist()

    def run(
        self, state: DataFrame, program: VertexProgram, rounds: int, done: int = 0
    ) -> DataFrame:
        """Return the state after ``rounds`` more rounds, given ``done`` already completed.

        The state has one row per user, with ``user_id`` and any non-null numeric or boolean columns.
        Snapshot it every few rounds.
        """
        state_cols = [name for name in state.columns if name != "user_id"]
        df = self._bundles(state)
        schema = state.select("user_id", *state_cols).schema
        program = program._replace(forgets=program.forgets and self._turns == 1)
        for round_idx in range(rounds + 1):
            table_ids = dict.fromkeys(
                (done + offset) % self._turns
                for offset in (max(round_idx - 1, 0), round_idx)
            )
            step = _make_round_step(
                program, to_arrow_schema(schema), list(table_ids), round_idx, rounds
            )
            df = self._apply(step, df, _PARCEL_SCHEMA if round_idx < rounds else schema)
        return df

    def run_while(
        self, state: DataFrame, program: VertexProgram, moving: Column, rounds: int
    ) -> tuple[DataFrame, bool]:
        """Run up to ``rounds`` rounds, stopping early once no row is active according to ``moving``.

        Return the materialized state and whether any rows may still be active.
        """
        loop = LoopState()
        for done in range(0, rounds, ROUNDS_PER_SNAPSHOT):
            next_state = self.run(
                state, program, min(ROUNDS_PER_SNAPSHOT, rounds - done), done
            )
            state = loop.save(next_state, moving=F.bool_or(moving))
            if not loop.metrics["moving"]:
                return state, False
        return state, True


class RepartitionedLinks(PackedLinks):
    """A single table of packed ``links``, repartitioned by the ``home`` block in ``users (user_id, hot, home)``.

    Hot users and users with a null ``home`` keep their original block. Enter this context while ``links``
    is still cached.
    """

    def __init__(self, links: PackedLinks, users: DataFrame):
        self.blocks, (send_assignments, reassign_links) = (
            links.blocks,
            _make_repartition_steps(),
        )
        new_block = F.coalesce(
            F.when(~F.col("hot"), F.col("home").cast("int")), self._block_of("user_id")
        )
        self._homes = links._bundles(users.select("user_id", new_block.alias("home")))
        assignments = links._apply(send_assignments, self._homes, _PARCEL_SCHEMA)
        reassigned = links._apply(
            reassign_links,
            assignments,
            "block int, user_id long, target long, address int, hot boolean",
        )
        self._lay_out(
            [reassigned], users.select("user_id", "hot", new_block.alias("block"))
        )

    def _bundles(self, state: DataFrame) -> DataFrame:
        """Pack state rows by assigned block, looking up each assignment in the user's hash block."""
        unpack_rows = make_row_unpacker("user_id")
        schema = state.withColumn("block", F.lit(0)).schema
        cogrouped = self._grouped(super()._bundles(state)).cogroup(
            self._grouped(self._homes)
        )
        assigned_state = cogrouped.applyInArrow(
            lambda rows, assignments: pa.table(
                unpack_rows(rows) | {"block": unpack_rows(assignments)["home"]}
            ),
            schema,
        )
        return pack_rows(assigned_state, "user_id")
