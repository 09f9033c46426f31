"""Near-duplicate document detection using a multi-index Hamming join on 16-bit MinHash signatures.

Two signatures differ in about ``1 - Jaccard`` of their symbols. If they differ in fewer than
``chunks * (errors + 1)``, some chunk has at most ``errors`` mismatches. Each signature is therefore
indexed by every chunk with every combination of ``errors`` symbols omitted, so all pairs within that
radius share a bucket. Candidate pairs are verified against the full shingle sets.

Buckets are never expanded into all pairs. Identical sets are first deduplicated into one node. Each
node is then compared with its nearest bucket pivots, which connects near-duplicate clusters in linear
work and leaves only cross-component pairs. A node is pruned if too few of its shingles occur in other
components, for example when it only shares licence boilerplate. The remaining nodes are compared in
tiles of bounded size, and each tile returns only the edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.arrays import (
    blocks,
    label_connected_components,
    list_array,
    lengths_to_offsets,
    run_starts,
    tokenize_stream,
    to_word_stream,
)
from kithgraph.llm.components import (
    find_component_roots,
    assign_component_ids,
    with_roots,
)
from kithgraph.llm.frames import (
    ROW_KEY,
    discard,
    join_by_row_key,
    broadcast_if_small,
    hash_slice,
    row_key,
    slice_count,
    snapshot,
    text_bytes,
)
from kithgraph.plans.ordering import top_n_per_group
from kithgraph.plans.scratch import Snapshot

BLOCK_BYTES = 1 << 20
SHINGLES_PER_BATCH = 2048
PIVOTS_TRIED = 2
SLICE_NODES = 256
SHINGLES_PER_SLICE = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HammingIndex:
    """Configuration of the signature length and bucketing scheme.

    The default radius is 31 of 64 symbols. A pair with similarity 0.75 exceeds it with a probability
    of about 1 in 70,000, and a pair with similarity 0.8 about 1 in ten million.
    """

    chunks: int = 16
    chunk_symbols: int = 4
    errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1

    def buckets(self, signature: Column) -> Column:
        """Return one bucket key per chunk and combination of positions that must match."""
        chunks = np.arange(self.symbols).reshape(self.chunks, -1).tolist()
        subsets = [
            subset
            for chunk in chunks
            for subset in combinations(chunk, self.chunk_symbols - self.errors)
        ]
        keys = (
            F.xxhash64(F.lit(i), *(signature[pos] for pos in subset))
            for i, subset in enumerate(subsets)
        )
        return F.array(*keys)

    @staticmethod
    def distance(signature: Column | str, other: Column | str) -> Column:
        """Return the Hamming distance between two signatures."""
        return F.size(
            F.filter(
                F.zip_with(signature, other, lambda a, b: a != b),
                lambda differs: differs,
            )
        )


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Fewer than ``width`` words form one shingle."""
    hashes, tokens, offsets = tokenize_stream(to_word_stream(texts))
    word_hashes = hashes[tokens]
    for start, end in zip(offsets[:-1].tolist(), (offsets[1:] - 1).tolist()):
        count = max(end - start - width + 1, min(end - start, 1))
        shingles = np.zeros(count, np.uint64)
        for pos in range(start, min(start + width, end)):
            shingles *= _ODD_MULTIPLIER
            shingles += word_hashes[pos : pos + count]
        shingles.sort()
        yield shingles[run_starts(shingles)]


def compute_signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of the minimum hash under each ``(odd multiplier, increment)`` permutation."""
    multipliers, increments = permutations
    min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        permuted = multipliers * shingles[start : start + SHINGLES_PER_BATCH].astype(
            np.uint32
        )
        permuted += increments
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(np.int16)


def _compute_sketches(documents: DataFrame, width: int, num_symbols: int) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each row's shingle set."""
    permutations = np.random.default_rng(0).integers(
        1 << 32, size=(2, num_symbols, 1), dtype=np.uint32
    ) | np.uint32(1)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            sets = list(shingle_sets(block["text"].to_pylist(), width))
            signatures = np.concatenate(
                [compute_signature(shingles, permutations) for shingles in sets]
            )
            yield from (
                block.drop_columns("text")
                .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
                )
                .append_column(
                    "signature",
                    list_array(signatures, np.arange(len(sets) + 1) * num_symbols),
                )
                .to_batches()
            )

    keyed = documents.select("doc_id", *row_key(), text_bytes())
    schema = f"{keyed.drop('text').schema.toDDL()}, n_shingles long, digest binary, signature array<short>"
    return keyed.mapInArrow(sketch_batches, schema)


def _compute_node_shingles(
    documents: DataFrame, nodes: Snapshot, width: int
) -> DataFrame:
    """Return ``(node, shingles)`` for nodes that reference a document by ``ROW_KEY``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            sets = list(shingle_sets(block["text"].to_pylist(), width))
            shingles = list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(s) for s in sets]),
            )
            yield pa.record_batch(
                {"node": block["node"].combine_chunks(), "shingles": shingles}
            )

    texts = (
        documents.select(*row_key(), text_bytes())
        .join(broadcast_if_small(nodes), ROW_KEY)
        .select("node", "text")
    )
    return texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _join_both_endpoints(
    pairs: DataFrame, node_attrs: DataFrame, col_name: str
) -> DataFrame:
    """Join a node attribute to both endpoints of ``(node, other)``, as ``col_name`` and ``other_<col_name>``."""
    lookup = node_attrs.select("node", col_name)
    return pairs.join(lookup, "node").join(
        lookup.toDF("other", f"other_{col_name}"), "other"
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes for two lists of sets by multiplying incidence matrices."""
    values = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    common, coordinates = np.intersect1d(*values), []
    for side, side_values in zip((left, right), values):
        mask = np.isin(side_values, common)
        coordinates.append(
            (
                pc.list_parent_indices(side).to_numpy()[mask],
                np.searchsorted(common, side_values[mask]),
            )
        )
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common), SHINGLES_PER_BATCH):
        left_matrix, right_matrix = (
            np.zeros((len(side), SHINGLES_PER_BATCH), np.float32)
            for side in (left, right)
        )
        for matrix, (rows, columns) in zip((left_matrix, right_matrix), coordinates):
            in_batch = (columns >= start) & (columns < start + SHINGLES_PER_BATCH)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += left_matrix @ right_matrix.T
    return overlaps


def _join_tile(tile: pa.Table, radius: int, threshold: float) -> pa.Table:
    """Return acyclic edges between the component roots of a tile's two slices, which may be the same slice."""
    left, right = (
        tile.filter(pc.equal(tile["slice"], tile[side])) for side in ("left", "right")
    )
    left_sigs, right_sigs = (
        pc.list_flatten(side["signature"]).to_numpy().reshape(len(side), -1)
        for side in (left, right)
    )
    roots_differ = left["root"].to_numpy()[:, None] != right["root"].to_numpy()
    is_candidate = roots_differ & (
        (left_sigs[:, None] != right_sigs).sum(axis=2) <= radius
    )
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    left, right = left.take(rows), right.take(columns)
    overlaps = _intersection_sizes(left["shingles"], right["shingles"])
    union_sizes = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlaps
    row, column = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (overlaps / union_sizes >= threshold)
    )
    roots, endpoints = np.unique(
        [left["root"].to_numpy()[row], right["root"].to_numpy()[column]],
        return_inverse=True,
    )
    merged_roots = roots[
        label_connected_components(len(roots), *endpoints.reshape(2, -1))
    ]
    return pa.table(
        {
            "node": roots[merged_roots != roots],
            "other": merged_roots[merged_roots != roots],
        }
    )


class _BucketSearch:
    """Two-pass similarity search over nodes that share a bucket."""

    def __init__(
        self,
        nodes: DataFrame,
        members: DataFrame,
        sets: DataFrame,
        index: HammingIndex,
        threshold: float,
    ):
        self._nodes = nodes
        self._members = members
        self._sets = sets
        self._index = index
        self._threshold = threshold

    def links_to_pivots(self) -> Snapshot:
        """Return verified edges from each node to its nearest pivots. A pivot is a bucket's minimum node id."""
        pairs = (
            self._members.filter("node != pivot")
            .select("node", F.col("pivot").alias("other"))
            .distinct()
        )
        distance = self._index.distance("signature", "other_signature").alias(
            "distance"
        )
        distances = _join_both_endpoints(pairs, self._nodes, "signature").select(
            "node", "other", distance
        )
        candidates = distances.filter(F.col("distance") <= self._index.radius)
        nearest = top_n_per_group(
            candidates, ["node"], ["distance", "other"], PIVOTS_TRIED
        ).select("node", "other")
        overlap = F.size(F.array_intersect("shingles", "other_shingles"))
        is_match = (
            overlap
            / (F.size("shingles").cast("long") + F.size("other_shingles") - overlap)
            >= self._threshold
        )
        return snapshot(
            _join_both_endpoints(nearest, self._sets, "shingles")
            .filter(is_match)
            .select("node", "other")
        )

    @staticmethod
    def _in_mixed_buckets(members: DataFrame) -> Snapshot:
        """Return members of multi-component buckets. ``outsider`` flags those not in the bucket's largest component."""
        root_counts = members.groupBy("bucket", "root").count().groupBy("bucket")
        stats = root_counts.agg(
            F.max_by("root", "count").alias("leader"),
            F.count("*").alias("roots"),
            F.sum("count"),
        )
        mixed_buckets = snapshot(
            stats.filter("roots > 1").drop("roots").toDF("bucket", "leader", "crowd")
        )
        mixed_members = members.join(broadcast_if_small(mixed_buckets), "bucket")
        return snapshot(
            mixed_members.withColumn("outsider", F.col("root") != F.col("leader")).drop(
                "leader"
            )
        )

    def _contenders(self, nodes: DataFrame) -> Snapshot:
        """Return ``(node, size)`` for nodes sharing enough shingles with other components to reach the threshold."""
        sets = self._sets.join(nodes, "node")
        shingles = sets.select(
            "node",
            "root",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        flagged_shingles = shingles.groupBy("shingle").agg(
            (F.min("root") != F.max("root")).alias("crosses")
        )
        shared_shingles = snapshot(flagged_shingles.filter("crosses").select("shingle"))
        shared_counts = (
            shingles.join(broadcast_if_small(shared_shingles), "shingle")
            .groupBy("node", "size")
            .count()
        )
        candidates = snapshot(
            shared_counts.filter(
                F.col("count") / F.col("size") >= self._threshold
            ).drop("count")
        )
        discard(shared_shingles)
        return candidates

    @staticmethod
    def _slices(members: DataFrame) -> Snapshot:
        """Return ``(node, root, size, slice)``, grouping nodes by their largest bucket and hashing them into slices."""
        largest_bucket = F.max(F.struct("crowd", "bucket", "outsider")).alias("home")
        keyed = snapshot(
            members.groupBy("node", "root", "size")
            .agg(largest_bucket)
            .withColumn("home", F.xxhash64("home"))
        )
        num_slices = F.greatest(
            slice_count(F.count("*"), SLICE_NODES),
            slice_count(F.sum("size"), SHINGLES_PER_SLICE),
        )
        counts = snapshot(keyed.rows.groupBy("home").agg(num_slices.alias("slices")))
        slice_id = F.xxhash64("home", hash_slice(F.col("slices"), "node")).alias(
            "slice"
        )
        return snapshot(
            keyed.rows.join(broadcast_if_small(counts), "home").select(
                "node", "root", "size", slice_id
            )
        )

    def links_across(self, roots: Snapshot) -> Snapshot | None:
        """Return enough edges to merge all current components that have a matching pair within the radius."""
        unresolved = self._in_mixed_buckets(
            with_roots(self._members.drop("pivot"), roots)
        )
        if not unresolved.metrics["count"]:
            return None
        candidates = self._contenders(unresolved.rows.select("node", "root").distinct())
        postings = unresolved.rows.select("bucket", "node", "root").join(
            broadcast_if_small(candidates), "node"
        )
        members = self._in_mixed_buckets(postings)
        if not members.metrics["count"]:
            return None
        slices = self._slices(members.rows)
        bucket_slices = members.rows.join(
            broadcast_if_small(slices).select("node", "slice"), "node"
        ).groupBy("bucket", "slice")
        bucket_slices = snapshot(
            bucket_slices.agg(F.max("outsider").alias("outsider"))
        ).rows
        pairs = (
            bucket_slices.filter("outsider")
            .selectExpr("bucket", "slice AS other")
            .join(bucket_slices, "bucket")
        )
        tiles = pairs.selectExpr(
            "least(slice, other) AS left", "greatest(slice, other) AS right"
        ).distinct()
        tile_slices = tiles.withColumn(
            "slice", F.explode(F.array_distinct(F.array("left", "right")))
        )
        node_attrs = slices.rows.join(
            self._nodes.select("node", "signature"), "node"
        ).join(self._sets, "node")
        radius = self._index.radius
        threshold = self._threshold
        by_tile = node_attrs.join(tile_slices, "slice").groupBy("left", "right")
        return snapshot(
            by_tile.applyInArrow(
                lambda tile: _join_tile(tile, radius, threshold),
                "node long, other long",
            )
        )


def _find_duplicate_roots(
    documents: DataFrame,
    nodes: DataFrame,
    width: int,
    index: HammingIndex,
    threshold: float,
) -> Snapshot:
    postings = nodes.select(
        "node", F.explode(index.buckets(F.col("signature"))).alias("bucket")
    )
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = snapshot(bucket_stats.filter("size > 1").drop("size"))
    members = snapshot(postings.join(broadcast_if_small(shared_buckets), "bucket"))
    candidates = snapshot(
        nodes.join(members.rows.select("node").distinct(), "node").select(
            "node", *ROW_KEY
        )
    )
    sets = snapshot(_compute_node_shingles(documents, candidates, width))
    search = _BucketSearch(nodes, members.rows, sets.rows, index, threshold)
    pivot_edges = search.links_to_pivots()
    roots = find_component_roots(pivot_edges.rows)
    cross_edges = search.links_across(roots)
    if cross_edges and cross_edges.metrics["count"]:
        roots = find_component_roots(roots.rows.union(cross_edges.rows))
    discard(shared_buckets, members, candidates, sets, pivot_edges)
    return roots


def _label_duplicates(
    documents: DataFrame, threshold: float, width: int, index: HammingIndex
) -> DataFrame:
    if (
        not 0 < threshold <= 1
        or width < 1
        or not 0 <= index.errors < index.chunk_symbols
    ):
        raise ValueError(
            "The threshold must be in (0, 1], the width positive, and a chunk longer than its errors."
        )
    sketches = snapshot(_compute_sketches(documents, width, index.symbols)).rows
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = snapshot(
        by_digest.agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(*ROW_KEY, "signature")).alias("example"),
        )
        .select("digest", "first_id", "example.*")
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots = _find_duplicate_roots(documents, nodes.rows, width, index, threshold)
    components = snapshot(
        assign_component_ids(nodes.rows, roots).select("digest", "component_id")
    )
    discard(nodes, roots)
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    labeled = sketches.join(components.rows, "digest", "left").withColumn(
        "component_id", component_id
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return labeled.select(
        "doc_id", "n_shingles", "component_id", is_canonical, *ROW_KEY
    )


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Documents match if the Jaccard similarity of their ``width``-word shingle sets, with A-Z lower-cased,
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``kept`` flags the rows with that id. Lower thresholds need an ``index`` with a larger radius.

    A text shorter than ``width`` words is one shingle. Null and blank texts have no shingles and never
    match. Matching uses only the text, so duplicate rows get the same result and a shared id alone is not
    a match. ``component_id`` is null only if the component has no non-null id. Very long texts are not
    truncated, empty input gives empty output, and other columns are ignored.
    """
    return _label_duplicates(documents, threshold, width, index).drop(*ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return the rows :func:`near_duplicates` keeps, with their original columns. Exact duplicates appear once."""
    key_counts = (
        _label_duplicates(documents, threshold, width, index)
        .filter("kept")
        .groupBy(*ROW_KEY)
        .count()
    )
    canonical_keys = snapshot(
        key_counts.withColumnRenamed("count", "repeats"), most=F.max("repeats")
    )
    nested = documents.select("doc_id", "text", F.struct("*").alias("document"))
    deduplicated = join_by_row_key(
        nested, canonical_keys.rows.filter("repeats = 1"), ROW_KEY, "inner"
    )
    if (canonical_keys.metrics["most"] or 0) > 1:
        duplicates = join_by_row_key(
            nested, canonical_keys.rows.filter("repeats > 1"), ROW_KEY, "inner"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(ROW_KEY))
    return deduplicated.select("document.*")
