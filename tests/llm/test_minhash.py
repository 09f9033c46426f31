"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithgraph.llm import components, minhash, queries
from tests.llm.support import (
    replace_random_words,
    get_component_min_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + 5])
                for i in range(max(len(words) - 4, min(len(words), 1)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(
            ids, shingle_sets, get_component_min_ids(ids, edges)
        )
    ]


def make_edge_case_documents() -> list[tuple]:
    words = [f"w{n}" for n in range(400)]
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "spam " * 900,
        "spam " * 5,
    ]
    texts += [
        " ".join(words[:16]),
        " ".join(words[:13]),
        " ".join(words[100:116]),
        " ".join(words[100:112]),
    ]
    texts += [" ".join(words[200 + 8 * step : 280 + 8 * step]) for step in range(12)]
    texts += [replace_random_words(generate_text(1, 150), n, n % 6) for n in range(40)]
    texts += [
        f"{generate_text(2, 80)} {generate_text(100 + n, 4 + 2 * n)}" for n in range(25)
    ]
    texts += [
        generate_text(3, 30_000),
        replace_random_words(generate_text(3, 30_000), 0, 300),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:3],
        (None, generate_text(1, 150)),
        (None, generate_text(4, 9)),
        (5, generate_text(5, 9)),
    ]


@pytest.mark.parametrize("pivots", [minhash.PIVOTS_TRIED, 0])
def test_components_match_brute_force_with_and_without_pivots(
    spark, monkeypatch, without_broadcasts, pivots
):
    monkeypatch.setattr(minhash, "PIVOTS_TRIED", pivots)
    monkeypatch.setattr(minhash, "SLICE_NODES", 7)
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        table(spark, rows), "node", "digest", "kept", "id_hash"
    )
    assert_rows(minhash.near_duplicates(docs_df), brute_force_deduplicate(rows))


@pytest.mark.parametrize(
    "index", [minhash.HammingIndex(), minhash.HammingIndex(4, 5, 2)]
)
def test_signatures_within_hamming_radius_share_a_bucket(spark, index):
    rng = np.random.default_rng(0)
    beyond_radius = np.arange(index.symbols) % index.chunk_symbols <= index.errors
    at_radius = [
        np.where(np.arange(index.symbols) == pos, False, beyond_radius)
        for pos in np.flatnonzero(beyond_radius)
    ]
    at_radius += [rng.permutation(index.symbols) < index.radius for _ in range(50)]
    signatures_df = table(
        spark,
        [(mask.astype(int).tolist(),) for mask in (*at_radius, beyond_radius)],
        "other array<int>",
    )
    zero_signature = F.array_repeat(F.lit(0), index.symbols)
    shares_bucket = F.arrays_overlap(
        index.buckets(zero_signature), index.buckets(F.col("other"))
    )
    actual_df = signatures_df.select(
        index.distance(zero_signature, "other"), shares_bucket
    ).distinct()
    assert_rows(actual_df, [(index.radius, True), (index.radius + 1, False)])


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 0, 1)),
        (5, generate_text(1, 100)),
        (6, None),
        (7, None),
        (None, "alone"),
    ]
    deduplicated_df = minhash.drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "count", "document", "id_hash")
    )
    assert_rows(
        deduplicated_df, [(*row, *["extra"] * 4) for row in (rows[0], *rows[3:])]
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert minhash.drop_near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 100])
def test_long_shuffled_chain_forms_one_component(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(0).sample(range(1, 1_000), 999)
    edges = random.Random(1).sample(
        [*zip(nodes, nodes[1:]), (2_001, 2_000), (7, 7)], 1_000
    )
    roots = components.find_component_roots(
        table(spark, edges, "one long, other long", 8)
    )
    assert_rows(roots.rows, [(node, 1) for node in range(2, 1_000)] + [(2_001, 2_000)])
