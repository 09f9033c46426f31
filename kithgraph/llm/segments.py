"""Find the maximal-scoring segments of a score sequence and estimate their statistical significance.

The search follows Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
subsequences" (1999). The statistics follow Karlin and Altschul (1990): among n random scores with a
negative mean, the number of segments scoring at least S is Poisson with mean ``K * n * exp(-lambda * S)``, so
the maximum segment score follows an extreme-value distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """A span from position ``first`` to ``last`` (inclusive) and its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A segment with cumulative scores at both ends. ``lower`` indexes the last earlier one with a smaller ``low``."""

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], gap_score: float
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those on either side of it, ordered by position.

    ``hits`` holds ``(position, score)`` for positive scores, sorted by position; all others score ``gap_score``.
    """
    candidates: list[_Candidate] = []
    high, prev_position = 0.0, -1
    for position, score in hits:
        first = position
        low = high + gap_score * (position - prev_position - 1)
        lower_idx = len(candidates) - 1
        high, prev_position = low + score, position
        while True:
            while lower_idx >= 0 and candidates[lower_idx].low >= low:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].high >= high:
                break
            merge_target = candidates[lower_idx]
            del candidates[lower_idx:]
            first = merge_target.first
            low = merge_target.low
            lower_idx = merge_target.lower
        candidates.append(_Candidate(first, position, low, high, lower_idx))
    return [
        Segment(candidate.first, candidate.last, candidate.high - candidate.low)
        for candidate in candidates
    ]


@dataclass(frozen=True)
class BackgroundModel:
    """Null model with a per-position segment ``rate`` (K) and an exponential score ``decay`` (lambda)."""

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, num_positions: int, num_segments: int, total_score: float
    ) -> BackgroundModel:
        """Fit to background sequences by maximum likelihood, smoothed with one pseudo-segment of score 1."""
        return cls(
            (num_segments + 1) / (num_positions + 1),
            (num_segments + 1) / (total_score + 1),
        )

    def _surprise(self, score: float, length: int) -> float:
        """Return the negative log of the E-value, the expected number of segments with at least this score."""
        return self.decay * score - math.log(self.rate * length)

    def p_value(self, score: float, length: int) -> float:
        """Return the probability that a random sequence of this length has a segment with at least this score."""
        return -math.expm1(-math.exp(-self._surprise(score, length)))

    def evidence(self, scores: Iterable[float], length: int) -> float:
        """Return the negative log of an upper bound on the segments' joint p-value, or 0 if there are none.

        The probability that at least r segments reach the r-th best score is at most ``mean ** r / r!``. The most
        significant r is used, with a multiple-testing correction factor of ``r * (r + 1)``.
        """
        evidence_by_rank = (
            rank * self._surprise(score, length)
            + math.lgamma(rank + 1)
            - math.log(rank * (rank + 1))
            for rank, score in enumerate(sorted(scores, reverse=True), start=1)
        )
        return max(max(evidence_by_rank, default=0.0), 0.0)
