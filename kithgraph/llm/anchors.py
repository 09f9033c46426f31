"""Split text into runs of sliding windows that share an anchor (minimizer).

A window's anchor is the minimum hash among its substrings that are ``slack`` bytes shorter. It depends
only on the window's bytes, so equal windows have equal anchors, and adjacent windows usually share
one. A smaller slack gives shorter runs and fewer distinct windows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kithgraph.llm.arrays import concat_ranges

_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=32, dtype=np.uint64
) | np.uint64(1)


class AnchoredRuns(NamedTuple):
    """Each run's start offset, window count and anchor, and whether the anchor recurs within the run.

    Two windows of one run can be equal only if the anchor recurs, as in periodic text.
    """

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _doubling_steps(span: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow ``span`` to ``target``, each at most doubling it."""
    while span < target:
        yield min(span, target - span)
        span *= 2


def _hash_ngrams(text: bytes, ngram_size: int) -> np.ndarray:
    itemsize = 8 if ngram_size >= 8 else 1
    hashes = (
        np.ndarray(len(text) - itemsize + 1, f"<u{itemsize}", text, strides=(1,))
        * _HASH_MULTIPLIERS[:1]
    )
    for step, multiplier in zip(
        _doubling_steps(itemsize, ngram_size), _HASH_MULTIPLIERS[1:]
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def split_anchored_runs(
    text: bytes, offsets: np.ndarray, counts: np.ndarray, length: int, slack: int
) -> AnchoredRuns:
    """Split each range of ``counts[i]`` windows at ``offsets[i]`` into runs of at most ``slack + 1`` windows."""
    anchors = hashes = _hash_ngrams(text, length - slack)
    for step in _doubling_steps(1, slack + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    is_boundary = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
    is_boundary[offsets] = is_boundary[offsets + counts] = True
    bounds = np.flatnonzero(is_boundary)
    num_runs = -(-np.diff(bounds) // (slack + 1))
    is_boundary[
        np.repeat(bounds[:-1], num_runs)
        + concat_ranges(np.zeros_like(num_runs), num_runs) * (slack + 1)
    ] = True

    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    recurs = np.logical_or.reduceat(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:], starts
    )
    in_range = (
        starts < (offsets + counts)[np.searchsorted(offsets, starts, side="right") - 1]
    )
    return AnchoredRuns(
        starts[in_range],
        np.diff(bounds)[in_range],
        anchors[starts[in_range]],
        recurs[in_range],
    )
