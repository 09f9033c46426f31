"""Prediction by partial matching (PPM): the probability of a byte given the preceding bytes.

The context trie is stored as one sorted n-gram array per order. An n-gram is packed into an integer with
the predicted byte lowest and the context above it, most recent byte first; dropping the top byte
gives the parent context. Prediction starts at the longest context and escapes to shorter ones
until the byte is found, falling back to a uniform distribution.

- Escapes use method D: each distinct byte seen in a context contributes half a count to the escape.
- Symbol exclusion: bytes seen in a longer context get no probability mass in the shorter one.
- Update exclusion: below the top order, an n-gram counts once per distinct preceding byte.
"""

from __future__ import annotations

import numpy as np

from kithgraph.llm.arrays import END, lookup_sorted, run_starts, sum_by_key

DISCOUNT = 0.5
BYTE_VALUES = 256

Level = tuple[np.ndarray, np.ndarray]


def last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    """Truncate each n-gram to its last ``count`` bytes."""
    return ngrams & ((1 << 8 * count) - 1)


def extract_ngrams(stream: np.ndarray, order: int, start: int, stop: int) -> np.ndarray:
    """Return the n-gram ending at each position from ``start`` to ``stop`` in a stream of texts.

    Contexts never cross text boundaries; missing bytes are padded with ``END``.
    """
    lookback = stream[max(start - 7, 0) : start]
    padded = np.concatenate(
        (np.full(7 - len(lookback), END, np.uint8), lookback, stream[start:stop])
    )
    count = len(padded) - 7
    ngrams = last_bytes(
        np.ndarray(count, ">i8", padded, strides=(1,)).astype(np.int64), order + 1
    )
    ends = np.flatnonzero(padded == END) - 7
    padding = int.from_bytes(bytes([END]) * (order + 1))
    for offset in range(1, order + 1):
        positions = ends[(ends + offset >= 0) & (ends + offset < count)] + offset
        ngrams[positions] = last_bytes(ngrams[positions], offset) | (
            padding >> 8 * offset << 8 * offset
        )
    return ngrams


def build_backoff_levels(
    top_level: Level, order: int, min_order: int
) -> dict[int, Level]:
    """Build the sorted n-grams and counts for each order from ``order`` down to ``min_order``."""
    levels = {order: top_level}
    for lower_order in range(order - 1, min_order - 1, -1):
        ngrams = levels[lower_order + 1][0]
        levels[lower_order] = sum_by_key(
            last_bytes(ngrams, lower_order + 1), np.ones(len(ngrams), np.int64)
        )
    return levels


def _sum_by_context(
    ngrams: np.ndarray, values: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Sum the n-gram values for each context, returning 0 for unseen contexts."""
    starts = run_starts(ngrams >> 8)
    return lookup_sorted(ngrams[starts] >> 8, np.add.reduceat(values, starts), contexts)


def log10_probabilities(levels: dict[int, Level], queries: np.ndarray) -> np.ndarray:
    """Return the log10 probability of the last byte of each top-order n-gram in ``queries``.

    ``levels`` must contain all n-grams of the queried contexts at every order from 0 up.
    """
    log_probs = np.zeros(len(queries))
    pending = np.arange(len(queries))
    excluded_mass = np.zeros(len(queries))
    for order in sorted(levels, reverse=True):
        ngrams, counts = levels[order]
        weights = counts - DISCOUNT
        query_ngrams = last_bytes(queries[pending], order + 1)
        contexts = query_ngrams >> 8
        escape_mass = _sum_by_context(ngrams, np.full(len(ngrams), DISCOUNT), contexts)
        context_mass = _sum_by_context(ngrams, weights, contexts) - excluded_mass
        symbol_mass = lookup_sorted(ngrams, weights, query_ngrams)
        has_mass = context_mass > 0
        numerator = np.where(symbol_mass > 0, symbol_mass, escape_mass)[has_mass]
        log_probs[pending[has_mass]] += np.log10(
            numerator / (context_mass + escape_mass)[has_mass]
        )
        pending = pending[symbol_mass == 0]
        contexts = contexts[symbol_mass == 0]
        if order:
            parent_ngrams, parent_counts = levels[order - 1]
            parent_weights = (
                lookup_sorted(parent_ngrams, parent_counts, last_bytes(ngrams, order))
                - DISCOUNT
            )
            excluded_mass = _sum_by_context(ngrams, parent_weights, contexts)
    log_probs[pending] -= np.log10(max(BYTE_VALUES - len(levels[0][0]), 1))
    return log_probs
