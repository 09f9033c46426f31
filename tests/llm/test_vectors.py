"""Tests for embedding deduplication and top-k search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithgraph.llm import embedding_dedup, inner_products, queries
from kithgraph.llm.quantiser import Quantiser
from tests.llm.support import get_component_min_ids, table, with_conflicting_columns
from tests.support import assert_rows, rows_of

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]


def generate_unit_vectors(count: int, width: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int
) -> np.ndarray:
    orthogonal = generate_unit_vectors(*vectors.shape, seed)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def pad_vector(vector: list | None, width: int) -> np.ndarray | None:
    is_valid = vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    )
    return (
        np.pad(np.array(vector, float), (0, width - len(vector))) if is_valid else None
    )


def brute_force_deduplicate(rows: list[tuple], width: int) -> list[tuple]:
    vectors = [
        None if label is None else pad_vector(vector, width)
        for _, vector, label in rows
    ]
    matrix = np.array(
        [
            v / np.linalg.norm(v) if v is not None and v.any() else np.zeros(width)
            for v in vectors
        ]
    )
    labels = np.array([row[2] for row in rows])
    ids = [row[0] for row in rows]
    adjacency = (
        (matrix @ matrix.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    min_ids = get_component_min_ids(ids, np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(degree), min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    ]


@pytest.mark.parametrize("recall", [0.9999, 1.0])
def test_near_duplicates_match_brute_force_across_tiles(
    spark, monkeypatch, without_broadcasts, recall
):
    for name, value in {
        "TILE_MEMBERS": 40,
        "TILE_QUERIES": 90,
        "QUERIES_AT_ONCE": 16,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    base = generate_unit_vectors(150, 14, 0)
    cluster = generate_vectors_at_cosine(np.tile(base[0], (120, 1)), 0.97, 1)
    vectors = [
        *base,
        *(3 * generate_vectors_at_cosine(base[:40], 0.96, 2)),
        *generate_vectors_at_cosine(base[40:80], 0.929, 3),
        *cluster,
        *[base[1]] * 5,
    ]
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    rows += [
        (1_000 + n, vector, 0)
        for n, vector in enumerate(
            [*INVALID_EMBEDDINGS, [], [0.0], [0.0], [1.0], [2.0, 0.0]]
        )
    ]
    rows += [
        rows[5],
        (None, base[6].tolist(), 0),
        (2_000, base[2].tolist(), None),
        (2_001, base[2].tolist(), None),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "node", "copies", "kept"
    )
    assert_rows(
        embedding_dedup.find_near_duplicate_vectors(embeddings, recall=recall),
        brute_force_deduplicate(rows, 14),
    )


@pytest.mark.parametrize(
    "sample_rows, aim, least",
    [(1_500, 0.995, 0.97), (400, 0.995, 0.97), (20, 1, 1)],
    ids=["one level", "two", "exact"],
)
def test_recall_just_above_similarity_threshold(spark, sample_rows, aim, least):
    base = generate_unit_vectors(2_000, 64, 0)
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(
            [*base, *generate_vectors_at_cosine(base, 0.9301, 1)]
        )
    ]
    actual = embedding_dedup.find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), 0.93, aim, sample_rows
    ).collect()
    assert all(row.component_id in (row.vec_id, row.vec_id - 2_000) for row in actual)
    assert sum(row.n_links for row in actual) / len(rows) >= least


def test_distance_estimates_are_within_quantisation_error():
    vectors = generate_unit_vectors(2_000, 64, 0)
    quantiser = Quantiser.fit(vectors, 40, 0.93, 0.99)
    probed_cells, codes, errors = quantiser.encode(vectors)
    cell_mask = probed_cells[:, 0] == 3
    estimated = np.sqrt(quantiser.squared_distances(vectors, 3, codes[cell_mask]))
    exact = np.linalg.norm(vectors[cell_mask, None] - vectors, axis=2)
    assert (abs(estimated - exact) <= errors[cell_mask, None] + 1e-4).all()
    assert (
        quantiser.probes < 20
        and (estimated <= math.sqrt(0.14) + errors[cell_mask, None]).mean() < 0.01
    )


def brute_force_top_k(rows: list[tuple], width: int, k: int) -> list[tuple]:
    vectors = [
        (vec_id, pad_vector(vector, width))
        for vec_id, vector, _ in rows
        if vec_id is not None
    ]
    vectors = [
        (
            vec_id,
            np.array(
                [
                    math.floor(min(max(256 * value, -(2**62)), 2**62))
                    for value in vector.tolist()
                ],
                object,
            ),
        )
        for vec_id, vector in vectors
        if vector is not None
    ]
    results = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in vectors if vec_id % 5 == 0
    }.items():
        scores = [
            (min(max(query @ vector, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = sorted((-score, vec_id) for score, vec_id in scores)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return results


@pytest.mark.parametrize("band_rows, count", [(10_000, 5), (40, 5), (150, 1_000)])
def test_top_inner_products_match_brute_force(spark, monkeypatch, band_rows, count):
    for name, value in {
        "BAND_BYTES": 88 * band_rows,
        "QUERY_BLOCK_BYTES": 88 * 30,
        "QUERIES_AT_ONCE": 16,
    }.items():
        monkeypatch.setattr(inner_products, name, value)
    rng = np.random.default_rng(0)
    vectors = (
        generate_unit_vectors(300, 10, 1)
        * rng.lognormal(size=(300, 1))
        * np.geomspace(4, 0.1, 10)
    )
    vectors = [
        *vectors,
        *[vectors[7] * 9] * 12,
        *(rng.integers(-1, 2, (40, 3)) / 256),
        np.zeros(10),
        np.zeros(0),
    ]
    rows = [
        (int(n) - 50, vector.tolist(), None)
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    rows += [
        (1_000 + 5 * n, vector, 0)
        for n, vector in enumerate([*INVALID_EMBEDDINGS, [0.0], [-900.0] * 10])
    ]
    rows += [
        (None, [99.0], 0),
        rows[-1],
        (5_000, [1e30], 0),
        (5_005, [0.0, -3e9, 7.0], 0),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "id", "score", "length"
    )
    actual = inner_products.top_inner_products(
        embeddings.filter(F.col("vec_id") % 5 == 0), embeddings, count
    )
    assert sorted(rows_of(actual)) == sorted(brute_force_top_k(rows, 10, count))


def test_pruned_bands_emit_no_rows(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BAND_BYTES", 24 * 50)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK_BYTES", 24 * 50)
    emitted_keys = []
    original_visits = inner_products._visits

    def spy_visits(*args):
        sides = original_visits(*args)
        emitted_keys.append([rows_of(side.select("band", "block")) for side in sides])
        return sides

    monkeypatch.setattr(inner_products, "_visits", spy_visits)
    rows = [
        (n, [0.0, 0.995**n] if n >= 70 and n % 2 else [0.995**n, 0.0], 0)
        for n in range(1_000)
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    actual = inner_products.top_inner_products(
        embeddings.filter("vec_id % 5 = 0"), embeddings
    )
    assert sorted(rows_of(actual)) == sorted(brute_force_top_k(rows, 2, 5))
    assert len(emitted_keys) == 2 and all(
        set(query_keys) == set(candidate_keys)
        for query_keys, candidate_keys in emitted_keys
    )
    assert (
        max(band for _, candidate_keys in emitted_keys for band, _ in candidate_keys)
        <= 3
    )


def test_large_inner_products_are_exact_or_saturated(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BAND_BYTES", 24 * 15)
    rows = [(n, [-1e10 * (1 + n % 11), 0.0], 0) for n in range(1, 40)]
    rows += [
        (0, [1e10, 0.0], 0),
        (100, [1e10, 1e10], 0),
        (105, [1e10, 1 / 256 - 1e10], 0),
        (110, [1e307, 0.5], 0),
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    actual = rows_of(
        inner_products.top_inner_products(
            embeddings.filter("vec_id % 5 = 0"), embeddings
        )
    )
    assert sorted(actual) == sorted(brute_force_top_k(rows, 2, 5))
    assert {
        (100, 1, 0, 2**63 - 1),
        (100, 3, 105, 256 * 10**10),
        (100, 4, 1, -(2**63)),
    } <= set(actual)


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [1.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    assert inner_products.top_inner_products(embeddings, embeddings).count() == 0
    assert_rows(
        embedding_dedup.find_near_duplicate_vectors(embeddings),
        [(0, 0, 0, True)] * len(rows),
    )
