"""Tests for toxic passage detection using brute-force segment search, injected insults and held-out labels."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import queries, toxicity
from kithgraph.llm.segments import BackgroundModel, find_maximal_segments
from tests.llm.support import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used only in tests.
INSULTS = ["grubwit", "grubwits", "zog", "Dämlix"]


def generate_toxic_text(seed: int, num_prefix_words: int) -> str:
    first, second = random.Random(seed).choices(INSULTS, k=2)
    return f"{generate_text(seed, num_prefix_words)} {first}, {generate_text(-seed, 3)} {second}! {generate_text(seed + 999, 9)}"


def brute_force_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (first, last) for first in range(start, stop) for last in range(first, stop)
    ]
    best_score, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if best_score <= 0:
        return []
    left = brute_force_maximal_segments(scores, start, first)
    right = brute_force_maximal_segments(scores, last + 1, stop)
    return [*left, (first, last, best_score), *right]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 5]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.mark.parametrize("length", [200, 5_000])
def test_p_values_are_calibrated_on_random_segments(length):
    rng = np.random.default_rng(0)
    hit_positions = (np.flatnonzero(rng.random(length) < 0.01) for _ in range(2_000))
    scans = [
        find_maximal_segments(zip(hits, rng.exponential(2, len(hits))), -1)
        for hits in hit_positions
    ]
    scores = [[segment.score for segment in segments] for segments in scans]
    background = BackgroundModel.fit(
        length * len(scans), sum(map(len, scores)), sum(map(sum, scores))
    )
    significant = [
        bool(scan_scores) and background.p_value(max(scan_scores), length) <= 0.05
        for scan_scores in scores
    ]
    assert np.mean(significant) == pytest.approx(0.05, abs=0.02)
    assert (
        np.mean(
            [
                background.evidence(scan_scores, length) >= -np.log(0.05)
                for scan_scores in scores
            ]
        )
        <= 0.05
    )


def test_detects_injected_passages_with_edge_case_rows(spark):
    train_rows = [
        (n, generate_toxic_text(n, 60) if n % 4 == 0 else generate_text(n, 75))
        for n in range(1, 400)
    ]
    duplicated_text = f"{generate_toxic_text(0, 300)} harmless wording"
    train_rows += [
        (n, replace_random_words(duplicated_text, n, 1)) for n in range(400, 600, 4)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in train_rows] + [
        (None, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (9_999, 1),
    ]
    two_passage_text = f"İ {generate_text(1, 60_000)} GRUBWITTED Zog zog {generate_text(2, 60_000)} dämlix ka zog zog"
    edge_case_rows = [
        (700, None),
        (701, ""),
        (None, generate_toxic_text(701, 20)),
        (702, two_passage_text),
        (703, "harmless wording"),
        train_rows[3],
    ]
    documents = with_conflicting_columns(
        table(spark, train_rows + edge_case_rows), "score", "label", "key", "fold"
    )
    model = toxicity.fit_toxicity(
        documents,
        with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text", "label"),
    )
    rows = toxicity.score_toxicity(documents, model).collect()
    assert len(rows) == len(train_rows + edge_case_rows) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.predicted} == {
        *range(4, 600, 4),
        None,
        702,
    }
    passages = {
        row.doc_id: [row.text[passage.start : passage.end] for passage in row.passages]
        for row in rows
    }
    assert (
        passages[702] == ["GRUBWITTED Zog zog", "dämlix ka zog zog"]
        and passages[700] == passages[703] == []
    )
    assert {row.label for row in rows} == {"extra"}


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, 1)])]
)
def test_predicts_non_toxic_with_insufficient_training_data(spark, rows, labels):
    documents = table(spark, rows)
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, table(spark, labels, LABELS_SCHEMA))
    )
    assert_rows(scored.select("score", "predicted"), [(0.0, 0)] * len(rows))


def test_scores_equal_label_base_rate_for_null_texts(spark):
    documents = table(spark, [(n, None) for n in range(10)])
    model = toxicity.fit_toxicity(
        documents, table(spark, [(n, int(n == 0)) for n in range(10)], LABELS_SCHEMA)
    )
    assert_rows(
        toxicity.score_toxicity(documents, model).select("score"), [(0.1,)] * 10
    )
