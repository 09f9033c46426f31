"""Compressed columnar serialization for shuffling numeric data, with one binary payload per row.

A shuffled row of two ids takes about twelve bytes, mostly framing overhead. Sorting, delta encoding and
byte stream splitting reduce that to about five. The encoding is lossless. All steps are closures, so
executors do not need this package installed.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

ROWS_PER_BUNDLE = 1_000_000
MIN_BYTE_SPLIT_SIZE = 1_024

ColumnArrays = dict[str, np.ndarray]


def make_array_codec() -> tuple[Callable, Callable]:
    """Return functions that serialize and deserialize objects containing arrays.

    Arrays are split into one plane per byte position and each plane is compressed separately, unless
    values repeat often enough that the unsplit array compresses better.
    """

    def compress(buffer):
        raw = np.frombuffer(buffer.raw(), np.uint8)
        item_size = memoryview(buffer).itemsize
        layouts = (
            np.ascontiguousarray(raw.reshape(-1, num_planes).T)
            for num_planes in {1, item_size}
        )
        candidates = (
            [pa.compress(plane, "zstd", asbytes=True) for plane in layout]
            for layout in layouts
        )
        return len(raw), min(candidates, key=lambda planes: sum(map(len, planes)))

    def decompress(size, planes):
        parts = [
            np.frombuffer(pa.decompress(plane, size // len(planes), "zstd"), np.uint8)
            for plane in planes
        ]
        return np.column_stack(parts).ravel()

    def serialize(obj):
        arrays = []

        def handle_buffer(buffer):
            return buffer.raw().nbytes < MIN_BYTE_SPLIT_SIZE or bool(
                arrays.append(compress(buffer))
            )

        in_band = pickle.dumps(obj, 5, buffer_callback=handle_buffer)
        return pickle.dumps(
            (len(in_band), pa.compress(in_band, "zstd", asbytes=True), arrays)
        )

    def deserialize(blob):
        size, in_band, arrays = pickle.loads(blob)
        return pickle.loads(
            pa.decompress(in_band, size, "zstd"),
            buffers=[decompress(*array) for array in arrays],
        )

    return serialize, deserialize


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows by ``block``, with one partition per block."""
    return df.toDF(*df.columns).repartitionById(num_blocks, "block").groupBy("block")


def pack_rows(
    df: DataFrame,
    key: str,
    combine: Callable[[ColumnArrays], ColumnArrays] | None = None,
) -> DataFrame:
    """Pack rows into compressed ``(block, parcel)`` records.

    The input has ``block``, an integer ``key`` and any other numeric or boolean columns, all non-null.
    Each task buffers a bounded number of rows at a time. If given, ``combine`` pre-aggregates each block's
    buffered rows, which it receives sorted by ``key``.
    """
    (serialize, _), max_rows, data_cols = (
        make_array_codec(),
        ROWS_PER_BUNDLE,
        [name for name in df.columns if name != "block"],
    )

    def pack_batches(batches):
        table = pa.Table.from_batches(batches)
        block_ids = table["block"].to_numpy()
        columns = {name: table[name].to_numpy() for name in data_cols}
        order = np.argsort(columns[key])
        order = order[
            np.argsort(
                block_ids[order].astype(np.min_scalar_type(block_ids.max())),
                kind="stable",
            )
        ]
        for indices in np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1):
            chunk = {name: column[indices] for name, column in columns.items()}
            chunk = combine(chunk) if combine else chunk
            blob = serialize(chunk | {key: np.diff(chunk[key], prepend=0)})
            yield pa.record_batch(
                {
                    "block": block_ids[indices[:1]],
                    "parcel": pa.array([blob], pa.binary()),
                }
            )

    def pack_partition(batches):
        buffered, row_count = [], 0
        for batch in batches:
            buffered.append(batch)
            row_count += batch.num_rows
            if row_count >= max_rows:
                yield from pack_batches(buffered)
                buffered, row_count = [], 0
        if row_count:
            yield from pack_batches(buffered)

    return df.mapInArrow(pack_partition, "block int, parcel binary")


def make_row_unpacker(key: str) -> Callable[[pa.Table], ColumnArrays]:
    """Return a function that decodes a block's non-empty :func:`pack_rows` output into columns sorted by ``key``."""
    _, deserialize = make_array_codec()

    def unpack_rows(table):
        chunks = [deserialize(blob) for blob in table["parcel"].to_pylist()]
        chunks = [chunk | {key: np.cumsum(chunk[key])} for chunk in chunks]
        order = np.argsort(
            np.concatenate([chunk[key] for chunk in chunks]), kind="stable"
        )
        return {
            name: np.concatenate([chunk[name] for chunk in chunks])[order]
            for name in chunks[0]
        }

    return unpack_rows
