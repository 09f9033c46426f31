"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE, END = 0x20, 0x0A

# Lowercases A-Z and maps the ASCII whitespace bytes 0x09 to 0x0D to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with these lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``target_bytes`` bytes in ``column``. Oversized rows are not split.

    Table boundaries depend only on the rows, not on how Spark batched them.
    """
    pending, pending_bytes = [], 0
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 64
        )
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = min(
                int(
                    np.searchsorted(
                        end_offsets, start_offset + target_bytes - pending_bytes
                    )
                )
                + 1,
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            pending_bytes = pending_bytes + end_offsets[stop - 1] - start_offset
            start = stop
            if pending_bytes >= target_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` so that no group spans two tables. Groups must be of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices of ``values`` between offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_word_stream(texts: list[bytes]) -> np.ndarray:
    """Normalize texts into one byte array of lowercased words, with a space after each and ``END`` after each text.

    Words are delimited by spaces and the bytes 0x09 to 0x0D, so no word contains ``END``.
    """
    data = np.frombuffer(
        b"".join(text.translate(_NORMALIZATION_TABLE) + b" \n" for text in texts),
        np.uint8,
    )
    is_space = data == SPACE
    is_extra_space = is_space.copy()
    is_extra_space[1:] &= is_space[:-1] | (data[:-1] == END)
    return data[~is_extra_space]


def tokenize_stream(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the output of :func:`to_word_stream` into word and end-of-text tokens.

    Returns 64-bit hashes of the distinct tokens, each token's index into those hashes, and the offsets
    of the texts in the token sequence.
    """
    delimiter_indices = np.flatnonzero((stream == SPACE) | (stream == END))
    encoded = binary_array(
        stream, np.concatenate(([0], delimiter_indices + 1))
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    offsets = np.concatenate(
        ([0], np.flatnonzero(stream[delimiter_indices] == END) + 1)
    )
    return hashes, encoded.indices.to_numpy(), offsets


def resolve_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component. Edges are undirected."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        roots = resolve_roots(roots)
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots
