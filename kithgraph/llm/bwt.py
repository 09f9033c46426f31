"""Find repeated windows in byte strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) of adjacent suffixes is computed without comparing text. Starting from
the empty string, the interval of rows prefixed by a string is extended backwards by each preceding
symbol, breadth first. An interval of length-n strings that ends at an unvisited boundary sets that
boundary's LCP to n - 1. After ``max_lcp`` levels, the boundaries still unset are exactly
those between suffixes that share a prefix of at least ``max_lcp`` symbols.

The algorithm is from Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), with each level vectorized.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from kithgraph.llm.arrays import lengths_to_offsets, concat_ranges

SEPARATOR = 256

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of a text's cyclic rotations, sorted by at least their first ``depth`` symbols.

    Each pass sorts keys that pack the ranks of several consecutive substrings with the position.
    """
    num_symbols = len(symbols)
    position_bits = max(num_symbols - 1, 1).bit_length()
    ranks = (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint64)[symbols]
    positions = np.arange(num_symbols, dtype=np.uint64)
    span = 1
    max_rank = int(ranks.max())
    while True:
        rank_bits = max(max_rank, 1).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * span)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        span = span * ranks_per_key
        if span >= depth:
            return order
        keys >>= position_bits
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(
            keys[1:] != keys[:-1], dtype=np.uint64
        )
        max_rank = int(ranks[order[-1]])


def compute_lcp_array(transforms: list[np.ndarray], max_lcp: int) -> np.ndarray:
    """Return each row's LCP with the previous row, capped at ``max_lcp``, for the concatenated transforms.

    The result has a trailing 0 for the boundary after the last row. The transforms are
    independent; they are batched only so that each level operates on larger arrays.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in transforms])
    num_rows = int(offsets[-1])
    by_symbol = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + start
            for bwt, start in zip(transforms, offsets)
        ]
    )
    sorted_symbols = np.concatenate(transforms)[by_symbol]
    same_symbol = sorted_symbols[1:] == sorted_symbols[:-1]
    # Per row: its LF mapping, and the previous and next rows with the same symbol.
    table = np.empty((num_rows, 3), np.int32)
    table[by_symbol, 0] = np.arange(num_rows)
    table[by_symbol, 1] = np.concatenate(
        ([-1], np.where(same_symbol, by_symbol[:-1], -1))
    )
    table[by_symbol, 2] = np.concatenate(
        (np.where(same_symbol, by_symbol[1:], num_rows), [num_rows])
    )

    lcp = np.full(num_rows + 1, max_lcp, np.int32)
    lcp[offsets] = 0
    starts, ends = offsets[:-1], offsets[1:]
    for length in range(max_lcp):
        sizes = ends - starts
        lf_rows, prev_rows, next_rows = table.take(
            concat_ranges(starts, sizes), axis=0
        ).T
        starts = np.sort(lf_rows[prev_rows < np.repeat(starts, sizes)])
        ends = np.sort(lf_rows[next_rows >= np.repeat(ends, sizes)]) + 1
        unset = lcp[ends] == max_lcp
        starts, ends = starts[unset], ends[unset]
        lcp[ends] = length
        if not len(ends):
            break
    return lcp


def find_repeated_windows(
    collections: list[list[bytes]], window_counts: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return, per window length, a mask of the start positions of windows that repeat within their collection.

    ``window_counts`` maps each length to the number of leading windows to consider in each string. One LCP
    array, capped at the maximum length, is reused for all lengths. Each mask covers the concatenated strings,
    with one unmarked separator after each. A collection may have at most ``MAX_SYMBOLS`` positions in total.
    """
    sizes = np.array([len(string) for strings in collections for string in strings])
    offsets = lengths_to_offsets(sizes + 1)
    symbols = np.frombuffer(
        b"".join(string + b"\0" for strings in collections for string in strings),
        np.uint8,
    )
    symbols = symbols.astype(np.uint16)
    symbols[offsets[1:] - 1] = SEPARATOR
    bounds = offsets[lengths_to_offsets([len(strings) for strings in collections])]
    texts = np.split(symbols, bounds[1:-1])
    orders = [sort_rotations(text, max(window_counts)) for text in texts]
    lcp = compute_lcp_array(
        [text[order - 1] for text, order in zip(texts, orders)], max(window_counts)
    )
    positions = np.concatenate([order + start for order, start in zip(orders, bounds)])
    masks = {}
    for length, counts in window_counts.items():
        is_candidate, masks[length] = np.zeros((2, len(symbols)), dtype=bool)
        is_candidate[
            concat_ranges(offsets[:-1], np.clip(sizes - length + 1, 0, counts))
        ] = True
        rows = np.flatnonzero(is_candidate[positions])
        same_window = np.diff(np.cumsum(lcp < length)[rows]) == 0
        masks[length][positions[rows[:-1][same_window]]] = masks[length][
            positions[rows[1:][same_window]]
        ] = True
    return masks
