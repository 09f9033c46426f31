"""Exact top-k maximum inner product search (MIPS) over integer vectors sorted by L2 norm.

Candidates are range-partitioned into bands by descending norm (``length``) and scanned in rounds
(``wave``) that double in size. Each round raises a query's score threshold (``floor``), and with it the
minimum candidate norm that can still meet the threshold (``reach``). Queries with similar minimum norms
are grouped into blocks, and each band is joined only to the blocks whose minimum norm it meets.

Within a band, vectors are rotated by the corpus's singular vectors so that the leading dimensions
account for most of an inner product. That partial sum, plus the Cauchy-Schwarz bound on the remaining
dimensions, determines which products to compute exactly. Bounds are rounded up, so no true result is pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.arrays import run_starts
from kithgraph.llm.frames import apply_cogrouped, discard, broadcast_if_small, snapshot
from kithgraph.llm.vectors import is_finite, to_matrix, row_norms
from kithgraph.plans.ordering import running_agg_by_range, top_n_per_group
from kithgraph.plans.scratch import Snapshot

BAND_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 16 << 20
QUERIES_AT_ONCE = 2_048
STRIDE_ROWS = 512
HEAD_ENERGY = 0.8

# Upper bound on the rotation's rounding error, relative to the product of the two norms.
BOUND_TOLERANCE = 1e-9
MAX_COMPONENT = 2.0**62
LONG = np.iinfo(np.int64)

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_ROW_BYTES = "8 * (size(vector) + 1)"


def _quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and quantise the embeddings to integers, returning ``(id, vector, length)``."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    is_valid = F.col("vec_id").isNotNull() & is_finite("embedding")
    valid_embeddings = embeddings.filter(is_valid).select(
        "vec_id", scaled.alias("scaled")
    )
    quantised = F.transform(
        "scaled",
        lambda value: F.floor(
            F.least(F.greatest(value, F.lit(-MAX_COMPONENT)), F.lit(MAX_COMPONENT))
        ),
    )
    norm = F.sqrt(
        F.aggregate(
            "vector", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long").alias("id"), quantised.alias("vector")
    ).withColumn("length", norm)


def _fit_rotation(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors and the number needed to capture ``HEAD_ENERGY``.

    Vectors are normalised first so that a single high-norm outlier cannot dominate the rotation.
    """

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch["vector"], width)
            matrix /= np.maximum(row_norms(matrix), 1)[:, None]
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    gram_entries = (
        candidates.select("vector")
        .mapInArrow(compute_gram_matrix, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    gram_matrix = (
        gram_entries.toArrow().sort_by("cell")[1].to_numpy().reshape(width, width)
    )
    singular_vectors, energies, _ = np.linalg.svd(gram_matrix)
    return (
        singular_vectors,
        int(np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum())) + 1,
    )


@dataclass(frozen=True)
class _BandScanner:
    """Finds the top-k matches in one candidate band for one block of queries."""

    rotation: np.ndarray
    head: int
    count: int

    def _prepare(
        self, vectors: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the integer vectors, their norms, and vectors whose inner products upper-bound the exact ones."""
        matrix = to_matrix(vectors, len(self.rotation))
        rotated = matrix @ self.rotation
        norms = row_norms(matrix)
        tail_norms = row_norms(rotated[:, self.head :])
        bound_vectors = np.column_stack(
            (rotated[:, : self.head], tail_norms, math.sqrt(BOUND_TOLERANCE) * norms)
        )
        return matrix.astype(np.int64), norms, bound_vectors

    def __call__(self, queries: pa.Table, band: pa.Table) -> pa.Table:
        band = band.sort_by([("length", "descending"), ("id", "ascending")])
        band_arrays = band["id"].to_numpy(), *self._prepare(band["vector"])
        query_batches = (
            queries.slice(start, QUERIES_AT_ONCE)
            for start in range(0, len(queries), QUERIES_AT_ONCE)
        )
        return pa.concat_tables(
            self._search(batch, *band_arrays) for batch in query_batches
        )

    def _search(
        self,
        queries: pa.Table,
        ids: np.ndarray,
        vectors: np.ndarray,
        norms: np.ndarray,
        bound_vectors: np.ndarray,
    ) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        thresholds = queries["floor"].to_numpy().copy()
        query_vectors, query_norms, query_bound_vectors = self._prepare(
            queries["vector"]
        )
        query_indices, match_ids, scores = np.zeros((3, 0), np.int64)
        start = 0
        while start < len(ids):
            # A score clamped to the minimum long ties with every lower product, so it cannot prune any.
            thresholds[thresholds <= LONG.min] = -np.inf
            active_indices = np.flatnonzero(
                query_norms * norms[start] * (1 + BOUND_TOLERANCE) >= thresholds
            )
            if not len(active_indices):
                break
            stop = start + min(max(start, 4 * self.count), STRIDE_ROWS)
            rows, columns = np.nonzero(
                query_bound_vectors[active_indices] @ bound_vectors[start:stop].T
                >= thresholds[active_indices, None]
            )
            rows = active_indices[rows]
            columns = columns + start
            start = stop
            products = _batched_dot_products(query_vectors, rows, vectors, columns)
            for pair in np.flatnonzero(
                query_norms[rows] * norms[columns] >= MAX_COMPONENT
            ):
                products[pair] = _saturated_product(
                    query_vectors[rows[pair]], vectors[columns[pair]]
                )
            is_match = (products >= thresholds[rows]) & (
                query_ids[rows] != ids[columns]
            )
            query_indices, match_ids, scores = np.hstack(
                (
                    (query_indices, match_ids, scores),
                    (rows[is_match], ids[columns[is_match]], products[is_match]),
                )
            )
            order = np.lexsort((match_ids, ~scores, query_indices))
            group_starts = run_starts(query_indices[order])
            ranks = np.arange(len(order)) - np.repeat(
                group_starts, np.diff(group_starts, append=len(order))
            )
            kth_indices = order[ranks == self.count - 1]
            top_k_indices = order[ranks < self.count]
            thresholds[query_indices[kth_indices]] = scores[kth_indices]
            query_indices = query_indices[top_k_indices]
            match_ids = match_ids[top_k_indices]
            scores = scores[top_k_indices]
        return pa.table(
            {"query_id": query_ids[query_indices], "vec_id": match_ids, "score": scores}
        )


def _batched_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs in fixed-size batches. Results are exact if they fit in a long."""
    products = np.zeros(len(rows), np.int64)
    batch_size = (1 << 20) // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _saturated_product(vector: np.ndarray, other: np.ndarray) -> int:
    """Compute the dot product with arbitrary-precision integers and clamp it to the range of a long."""
    return min(max(vector.astype(object) @ other.astype(object), LONG.min), LONG.max)


def _snapshot_with_size_metrics(vectors: DataFrame) -> Snapshot:
    return snapshot(
        vectors, width=F.max(F.size("vector")), bytes=F.sum(F.expr(_ROW_BYTES))
    )


def _assign_bands(candidates: Snapshot) -> Snapshot:
    """Add ``band`` in one shuffle. The result is materialised because Spark resamples range bounds in every job."""
    num_partitions = math.ceil(candidates.metrics["bytes"] / BAND_BYTES)
    partitioned = candidates.rows.repartitionByRange(
        num_partitions, F.desc("length"), "id"
    )
    return snapshot(partitioned.withColumn("band", F.spark_partition_id()))


def _assign_query_blocks(queries: DataFrame) -> Snapshot:
    """Add ``block``. Blocks are filled to capacity because each needs its own copy of the bands it scans."""
    with_cumulative_bytes = running_agg_by_range(
        queries, [], ["reach", "id"], "block", F.sum, F.expr(_ROW_BYTES)
    )
    return snapshot(
        with_cumulative_bytes.withColumn(
            "block", F.expr(f"(block - 1) div {QUERY_BLOCK_BYTES}")
        )
    )


def _assign_waves(banded: DataFrame, first_wave_rows: float) -> Snapshot:
    """Assign bands to scan rounds, returning ``(band, longest, wave)``.

    Each wave has as many vectors as all previous waves combined, plus ``first_wave_rows``.
    """
    band_stats = banded.groupBy("band").agg(
        F.max("length").alias("longest"), F.count("*").alias("size")
    )
    with_cumulative_size = running_agg_by_range(
        band_stats, [], ["band"], "so_far", F.sum, F.col("size")
    )
    return snapshot(
        with_cumulative_size.selectExpr(
            "band",
            "longest",
            f"floor(log2(1.5 + (so_far - size) / {first_wave_rows})) AS wave",
        )
    )


def _visits(
    blocked: DataFrame, banded: DataFrame, bands: Snapshot, first: int, last: int
) -> tuple[DataFrame, ...]:
    """Return the queries and candidates for each ``(band, block)`` pair in a wave that passes norm pruning.

    An active block has scanned all earlier waves, so the explode yields at most twice as many bands as it scans.
    """
    blocks = blocked.groupBy("block").agg(F.min("reach").alias("reach"))
    all_pairs = blocks.withColumn(
        "band", F.expr(f"explode(sequence({first}, {last}))")
    ).join(broadcast_if_small(bands), "band")
    scan_pairs = broadcast_if_small(
        snapshot(
            all_pairs.filter("longest >= reach").select("band", "block", "longest")
        )
    )
    candidates = banded.filter(F.col("band").between(first, last))
    return blocked.join(scan_pairs, "block").filter(
        "longest >= reach"
    ), candidates.join(scan_pairs, "band")


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, count: int = 5, scale: int = 256
) -> DataFrame:
    """Return the ``count`` highest-scoring candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantised to
    ``floor(scale * x)``, and the score is the exact inner product of the quantised vectors. Ties go to
    the smaller id, and self-matches are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. To prevent
    overflow, components saturate at ``2 ** 62`` and scores at the limits of a long. Vectors with fewer
    dimensions are zero-padded. Queries are deduplicated, duplicate candidates can appear more than once,
    and distinct queries with the same id share one result list. The result is empty if either input is
    empty. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("count must be positive.")
    query_snapshot = _snapshot_with_size_metrics(
        _quantise_embeddings(queries, scale).distinct()
    )
    candidate_snapshot = _snapshot_with_size_metrics(
        _quantise_embeddings(candidates, scale)
    )
    if not query_snapshot.metrics["count"] or not candidate_snapshot.metrics["count"]:
        return candidates.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    scanner = _BandScanner(
        *_fit_rotation(
            candidate_snapshot.rows,
            max(
                query_snapshot.metrics["width"], candidate_snapshot.metrics["width"], 1
            ),
        ),
        count,
    )
    banded = _assign_bands(candidate_snapshot)
    bands = _assign_waves(
        banded.rows,
        candidate_snapshot.metrics["count"]
        * BAND_BYTES
        / candidate_snapshot.metrics["bytes"],
    )
    discard(candidate_snapshot)

    # Minimum candidate norm that could still meet a query's score threshold.
    min_norm = F.coalesce(
        F.try_divide("floor", F.col("length") * (1 + BOUND_TOLERANCE)), F.lit(-math.inf)
    )
    queries_with_threshold = query_snapshot.rows.withColumn("floor", F.lit(-math.inf))
    top_k = None
    snapshots_to_discard = [query_snapshot]
    waves = bands.rows.groupBy("wave").agg(
        F.min("band"), F.max("band"), F.max("longest")
    )
    for _, first_band, last_band, max_norm in sorted(waves.collect()):
        active_queries = snapshot(
            queries_with_threshold.withColumn("reach", min_norm).filter(
                F.col("reach") <= max_norm
            )
        )
        if not active_queries.metrics["count"]:
            break
        blocked = _assign_query_blocks(active_queries.rows)
        matches = apply_cogrouped(
            *_visits(blocked.rows, banded.rows, bands, first_band, last_band),
            ["band", "block"],
            scanner,
            _MATCH_SCHEMA,
        )
        matches = matches if top_k is None else matches.union(top_k.drop("rank"))
        top_k_snapshot = snapshot(
            top_n_per_group(
                matches, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
            )
        )
        discard(blocked, *snapshots_to_discard)
        top_k = top_k_snapshot.rows
        snapshots_to_discard = [active_queries, top_k_snapshot]
        thresholds = top_k.filter(F.col("rank") == count).selectExpr(
            "query_id AS id", "CAST(score AS double) AS floor"
        )
        queries_with_threshold = (
            active_queries.rows.drop("floor")
            .join(thresholds, "id", "left")
            .fillna({"floor": -math.inf})
        )
    discard(banded, bands)
    return top_k.select("query_id", "rank", "vec_id", "score")
