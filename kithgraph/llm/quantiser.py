"""A product quantiser for unit vectors (IVF-PQ): inverted lists, plus one byte per subspace of the residual.

Each list's centroid is the sum of a first-level centroid and a second-level offset. Two small tables,
which can be fitted on a bounded sample, therefore define as many lists as the product of their sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from kithgraph.llm.vectors import row_norms

CODEWORDS = 256
SUBSPACE_WIDTH = 4
ROWS_PER_BATCH = 1_024
SAMPLE_ROWS_PER_CENTROID = 16


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking."""
    return row_norms(centroids) ** 2 - 2 * points @ centroids.T


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of the ``k`` nearest centroids for each point, nearest first."""
    distance_batches = (
        _distances(points[start : start + ROWS_PER_BATCH], centroids)
        for start in range(0, len(points), ROWS_PER_BATCH)
    )
    return np.concatenate(
        [
            batch.argmin(axis=1)[:, None] if k == 1 else batch.argsort()[:, :k]
            for batch in distance_batches
        ]
    )


def k_means(points: np.ndarray, k: int, tolerance: float = 0.01) -> np.ndarray:
    """Run Lloyd's algorithm from the first ``k`` points until the relative improvement is at most ``tolerance``."""
    centroids, error = points[:k].copy(), math.inf
    while True:
        assignments = find_nearest_centroids(points, centroids)[:, 0]
        previous_error = error
        error = np.square(points - centroids[assignments]).sum()
        if error >= previous_error * (1 - tolerance):
            return centroids
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]


def _centroid_ranks(
    centroid_ids: np.ndarray, points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """For each point, count the other centroids that are at least as close as the one in ``centroid_ids``."""
    distances = _distances(points, centroids)
    return (distances <= distances[np.arange(len(points)), centroid_ids, None]).sum(
        axis=1
    ) - 1


def _probe_ranks(
    queries: np.ndarray, targets: np.ndarray, centroids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the rank of each target's list in its query's probe order, at both levels."""
    coarse = find_nearest_centroids(targets, centroids)[:, 0]
    fine = find_nearest_centroids(targets - centroids[coarse], offsets)[:, 0]
    return np.array(
        [
            _centroid_ranks(coarse, queries, centroids),
            _centroid_ranks(fine, queries - centroids[coarse], offsets),
        ]
    )


def _tune_probe_counts(
    sample: np.ndarray,
    centroids: np.ndarray,
    offsets: np.ndarray,
    cosine: float,
    recall: float,
) -> tuple[int, int]:
    """Find the fewest centroids and offsets per centroid to probe to reach ``recall`` at similarity ``cosine``.

    Each sampled vector is rotated towards another to create a synthetic neighbour, so that differences
    follow the variance of the data. A pair is recalled if either vector probes the other's list.
    """
    directions = np.roll(sample, 1, axis=0) + 1e-3 * np.random.default_rng(0).normal(
        size=sample.shape
    )
    directions -= np.einsum("ij,ij->i", directions, sample)[:, None] * sample
    neighbours = (
        cosine * sample
        + math.sqrt(1 - cosine**2)
        * directions
        / np.maximum(row_norms(directions), 1e-30)[:, None]
    )
    hit_deltas = np.zeros((len(centroids), len(offsets)), np.int64)
    for start in range(0, len(sample), ROWS_PER_BATCH):
        pair = (
            sample[start : start + ROWS_PER_BATCH],
            neighbours[start : start + ROWS_PER_BATCH],
        )
        forward_ranks, reverse_ranks = (
            _probe_ranks(*ordered_pair, centroids, offsets)
            for ordered_pair in (pair, pair[::-1])
        )
        for ranks, sign in (
            (forward_ranks, 1),
            (reverse_ranks, 1),
            (np.maximum(forward_ranks, reverse_ranks), -1),
        ):
            np.add.at(hit_deltas, tuple(ranks), sign)
    feasible_counts = (
        np.argwhere(hit_deltas.cumsum(axis=0).cumsum(axis=1) >= recall * len(sample))
        + 1
    )
    return tuple(feasible_counts[feasible_counts.prod(axis=1).argmin()].tolist())


@dataclass(frozen=True)
class Quantiser:
    """Two-level centroids, their probe counts, and codebooks of shape ``(subspace, codeword, SUBSPACE_WIDTH)``."""

    centres: np.ndarray
    offsets: np.ndarray
    probed_centres: int
    probed_offsets: int
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, cosine: float, recall: float
    ) -> Quantiser:
        """Fit on randomly ordered unit vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``.

        Each level has at most one centroid per ``SAMPLE_ROWS_PER_CENTROID`` sampled vectors.
        """
        max_centroids = max(len(sample) // SAMPLE_ROWS_PER_CENTROID, 1)
        centroids = k_means(sample, min(num_lists, max_centroids))
        residuals = sample - centroids[find_nearest_centroids(sample, centroids)[:, 0]]
        offsets = k_means(
            residuals, min(math.ceil(num_lists / len(centroids)), max_centroids)
        )
        residuals -= offsets[find_nearest_centroids(residuals, offsets)[:, 0]]
        subspaces = np.split(residuals, sample.shape[1] // SUBSPACE_WIDTH, axis=1)
        codebooks = np.stack([k_means(subspace, CODEWORDS) for subspace in subspaces])
        return cls(
            centroids,
            offsets,
            *_tune_probe_counts(sample, centroids, offsets, cosine, recall),
            codebooks,
        )

    @property
    def probes(self) -> int:
        """The number of lists probed per vector."""
        return self.probed_centres * self.probed_offsets

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.centres.shape[1]

    def _list_centres(self, list_ids: np.ndarray | int) -> np.ndarray:
        coarse, fine = np.divmod(list_ids, len(self.offsets))
        return self.centres[coarse] + self.offsets[fine]

    def _decode(self, codes: np.ndarray) -> np.ndarray:
        return self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's probed lists (assigned list first), PQ codes and reconstruction error."""
        coarse = find_nearest_centroids(vectors, self.centres, self.probed_centres)
        fine = np.hstack(
            [
                find_nearest_centroids(
                    vectors - self.centres[centroid_ids],
                    self.offsets,
                    self.probed_offsets,
                )
                for centroid_ids in coarse.T
            ]
        )
        probed_lists = (
            np.repeat(coarse, self.probed_offsets, axis=1) * len(self.offsets) + fine
        )
        residuals = vectors - self._list_centres(probed_lists[:, 0])
        subspaces = np.split(residuals, len(self.codebooks), axis=1)
        codes = np.hstack(
            [find_nearest_centroids(*pair) for pair in zip(subspaces, self.codebooks)]
        ).astype(np.uint8)
        return probed_lists, codes, row_norms(residuals - self._decode(codes))

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors (rows) to raw queries (columns) via lookup tables."""
        residuals = (queries - self._list_centres(list_id)).astype(np.float32)
        distances = np.tile(row_norms(residuals) ** 2, (len(codes), 1))
        subspaces = np.split(residuals, len(self.codebooks), axis=1)
        for subspace, codebook, subspace_codes in zip(
            subspaces, self.codebooks.astype(np.float32), codes.T
        ):
            unique_codes, inverse = np.unique(subspace_codes, return_inverse=True)
            lookup_table = (
                row_norms(codebook[unique_codes])[:, None] ** 2
                - 2 * codebook[unique_codes] @ subspace.T
            )
            distances += lookup_table[inverse]
        return distances
