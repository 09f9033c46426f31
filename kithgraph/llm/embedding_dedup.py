"""Near-duplicate embedding detection using inverted lists with product-quantised residuals (IVF-PQ).

Every vector is a member of its nearest list and, as a query, probes a few lists. The probe count is
calibrated at the threshold. Members are shuffled as PQ codes and queries as int8 sketches, each with its
quantisation error. Lookup tables give approximate distances, and the triangle inequality prunes pairs
with no false negatives. Full vectors are fetched only for the remaining candidates, which are reranked
by exact cosine similarity. A pair is missed only if neither vector probes the other's list.

Identical vectors are deduplicated before the search, and long lists are partitioned into tiles. Each tile
emits its candidates, and later link counts and a spanning forest. It never emits its pairs, so the output
stays linear in the tile size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.arrays import binary_array, label_connected_components, list_array
from kithgraph.llm.components import find_component_roots, assign_component_ids
from kithgraph.llm.frames import (
    apply_cogrouped,
    discard,
    explode_slices,
    broadcast_if_small,
    hash_slice,
    slice_count,
    snapshot,
)
from kithgraph.llm.quantiser import SUBSPACE_WIDTH, Quantiser
from kithgraph.llm.vectors import is_finite, to_matrix, row_norms
from kithgraph.plans.scratch import Snapshot

TILE_MEMBERS = 2_048
TILE_QUERIES = 8_192
QUERIES_AT_ONCE = 512

# Larger than the single-precision rounding error in the lookup tables.
ROUNDING_TOLERANCE = 1e-4

_TILE_KEY = ["grid", "row", "column"]


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = to_matrix(vectors, width)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / row_norms(matrix)[:, None]


def _fit_quantiser(
    nodes: Snapshot, threshold: float, recall: float, sample_rows: int
) -> Quantiser:
    width = math.ceil(nodes.metrics["width"] / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    sample = (
        nodes.rows.select("embedding")
        .orderBy(F.xxhash64("embedding"))
        .limit(sample_rows)
        .toArrow()
    )
    max_label_size = nodes.rows.groupBy("label").count().agg(F.max("count")).first()[0]
    num_lists = 1 if recall == 1 else math.isqrt(max_label_size)
    return Quantiser.fit(
        _normalize_vectors(sample["embedding"], width), num_lists, threshold, recall
    )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def _unpack_matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), kind).reshape(len(column), -1)


def _encode_vectors(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Add each node's probed lists, its member ``codes``, its query ``sketch`` and their quantisation errors."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _normalize_vectors(batch["embedding"], quantiser.width)
            probed, codes, errors = quantiser.encode(vectors)
            sketches = np.rint(
                vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))
            )
            yield (
                batch.append_column(
                    "probed",
                    list_array(
                        probed.ravel(), np.arange(len(batch) + 1) * probed.shape[1]
                    ),
                )
                .append_column("codes", _pack_matrix(codes))
                .append_column("code_error", pa.array(errors))
                .append_column("sketch", _pack_matrix(sketches.astype(np.int8)))
                .append_column(
                    "sketch_error",
                    pa.array(
                        row_norms(vectors - sketches / row_norms(sketches)[:, None])
                    ),
                )
            )

    added_fields = "probed array<long>, codes binary, code_error double, sketch binary, sketch_error double"
    return nodes.mapInArrow(encode, f"{nodes.schema.toDDL()}, {added_fields}")


def _build_tiles(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign queries and members to a tile grid per label and list, with members in rows and queries in columns."""
    members = encoded.withColumn("list", F.col("probed")[0])
    queries = encoded.select("*", F.posexplode("probed").alias("turn", "list"))
    member_count = F.count_if(F.col("turn") == 0)
    grid_shapes = queries.groupBy("label", "list").agg(
        F.when(member_count > 0, slice_count(member_count, TILE_MEMBERS)).alias("rows"),
        slice_count(F.count("*"), TILE_QUERIES).alias("columns"),
    )
    grids = broadcast_if_small(
        snapshot(
            grid_shapes.dropna().withColumn("grid", F.monotonically_increasing_id())
        )
    )
    grid_queries = queries.join(grids, ["label", "list"]).withColumn(
        "column", hash_slice(F.col("columns"), "node")
    )
    grid_members = members.join(grids, ["label", "list"]).withColumn(
        "row", hash_slice(F.col("rows"), "node")
    )
    return (
        grid_queries.withColumn("row", explode_slices(F.col("rows"))).select(
            *_TILE_KEY, "node", "sketch", "sketch_error"
        ),
        grid_members.withColumn("column", explode_slices(F.col("columns"))).select(
            *_TILE_KEY, "node", "list", "codes", "code_error"
        ),
    )


def _filter_tile_candidates(
    queries: pa.Table, members: pa.Table, quantiser: Quantiser, threshold: float
) -> pa.Table:
    """Return the queries and members that could match another node in the tile, based on quantised distances."""
    query_mask, member_mask = np.zeros(len(queries), dtype=bool), np.zeros(
        len(members), dtype=bool
    )
    if len(queries) and len(members):
        query_vectors = _unpack_matrix(queries["sketch"], np.int8).astype(float)
        codes = _unpack_matrix(members["codes"], np.uint8)
        query_vectors /= row_norms(query_vectors)[:, None]
        errors = (
            members["code_error"].to_numpy() + queries["sketch_error"].to_numpy().max()
        )
        max_sq_dist = (
            math.sqrt(2 - 2 * threshold) + errors[:, None]
        ) ** 2 + ROUNDING_TOLERANCE
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            batch = slice(start, start + QUERIES_AT_ONCE)
            is_candidate = (
                quantiser.squared_distances(
                    query_vectors[batch], members["list"][0].as_py(), codes
                )
                <= max_sq_dist
            )
            is_candidate &= (
                queries["node"].to_numpy()[batch] != members["node"].to_numpy()[:, None]
            )
            query_mask[batch], member_mask = is_candidate.any(
                axis=0
            ), member_mask | is_candidate.any(axis=1)
    candidates = (
        side.select([*_TILE_KEY, "node"]).filter(mask)
        for side, mask in ((queries, query_mask), (members, member_mask))
    )
    return pa.concat_tables(candidates).append_column(
        "asks", [np.repeat([True, False], [query_mask.sum(), member_mask.sum()])]
    )


def _rerank_tile(tile: pa.Table, width: int, probes: int, threshold: float) -> pa.Table:
    """Compare a tile's candidates by exact cosine similarity and return ``(node, links, root)`` for linked nodes.

    If two nodes probe each other's list, the pair is counted only where the smaller node is the query.
    """
    nodes, first_indices, inverse = np.unique(
        tile["node"].to_numpy(), return_index=True, return_inverse=True
    )
    is_query = tile["asks"].to_numpy()
    distinct = tile.take(first_indices)
    vectors = _normalize_vectors(distinct["embedding"], width)
    copies = distinct["copies"].to_numpy()
    probed = to_matrix(distinct["probed"], probes)
    query_indices = inverse[is_query]
    member_indices = inverse[~is_query]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(query_indices), QUERIES_AT_ONCE):
        batch = query_indices[start : start + QUERIES_AT_ONCE]
        nearest_lists, list_indices = np.unique(probed[batch, 0], return_inverse=True)
        is_mutual = (probed[member_indices, :, None] == nearest_lists).any(axis=1)[
            :, list_indices
        ]
        linked = (vectors[member_indices] @ vectors[batch].T >= threshold) & (
            ~is_mutual | (batch < member_indices[:, None])
        )
        link_counts[member_indices] += linked @ copies[batch]
        link_counts[batch] += copies[member_indices] @ linked
        rows, columns = np.nonzero(linked)
        roots = label_connected_components(
            len(nodes), roots[member_indices[rows]], roots[batch[columns]]
        )[roots]
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": nodes[roots[link_counts > 0]],
        }
    )


def _links(nodes: DataFrame, quantiser: Quantiser, threshold: float) -> Snapshot:
    encoded = snapshot(_encode_vectors(nodes, quantiser))
    filter_candidates = partial(
        _filter_tile_candidates, quantiser=quantiser, threshold=threshold
    )
    rerank = partial(
        _rerank_tile,
        width=quantiser.width,
        probes=quantiser.probes,
        threshold=threshold,
    )
    schema = "grid long, row long, column long, node long, asks boolean"
    candidates = snapshot(
        apply_cogrouped(
            *_build_tiles(encoded.rows), _TILE_KEY, filter_candidates, schema
        )
    )
    candidate_vectors = encoded.rows.select(
        "node", "embedding", "copies", "probed"
    ).join(broadcast_if_small(candidates), "node")
    tiles = candidate_vectors.groupBy(*_TILE_KEY)
    links = snapshot(
        tiles.applyInArrow(
            lambda tile: rerank(tile), "node long, links long, root long"
        )
    )
    discard(encoded, candidates)
    return links


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    sample_rows: int = 16_384,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors with the same label are linked if the search finds their double-precision cosine similarity to
    be at least ``threshold``. ``recall`` is the target recall for pairs at the threshold; closer pairs are
    found more often. With a ``recall`` of 1, all vectors probe a single list, so the result is exact and
    the cost is quadratic. The quantiser is fitted on ``sample_rows`` vectors, and every vector is indexed.
    The number of lists is the square root of the largest label's size.

    A row is never linked if its label is null, or if its vector is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows are linked to each other. A component's id
    is null only if all its vector ids are null. Empty input produces empty output, and other columns
    are ignored.
    """
    if not -1 <= threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("The threshold must be a cosine and the recall a share.")
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    is_valid = F.col("label").isNotNull() & is_finite("embedding") & is_nonzero
    hash_cols = (
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    )
    hashed = embeddings.select("vec_id", "label", "embedding", *hash_cols)
    deduplicated = (
        hashed.filter(is_valid)
        .groupBy("high", "low", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    nodes = snapshot(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        width=F.max(F.size("embedding")),
    )
    results = hashed.filter(~is_valid).select(
        "vec_id",
        F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"),
    )
    if nodes.metrics["count"]:
        quantiser = _fit_quantiser(nodes, threshold, recall, sample_rows)
        links = _links(
            nodes.rows.select("node", "label", "embedding", "copies"),
            quantiser,
            threshold,
        )
        link_counts = links.rows.groupBy("node").agg(F.sum("links").alias("links"))
        components = assign_component_ids(
            nodes.rows, find_component_roots(links.rows.select("node", "root"))
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        node_results = snapshot(
            components.join(link_counts, "node", "left").select(
                "high", "low", n_links, "component_id"
            )
        )
        discard(nodes, links)
        results = results.union(
            hashed.filter(is_valid)
            .join(node_results.rows, ["high", "low"])
            .select(*results.columns)
        )
    return results.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
