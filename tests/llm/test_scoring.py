"""Tests for PPM scoring against a dictionary-based reference model."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from kithgraph.llm import ppm, queries, scoring
from kithgraph.llm.arrays import sum_by_key, to_word_stream
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import rows_of


def tokenize_text(text: str | None) -> list[bytes]:
    return [
        word + b" "
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ] + [b"\n"]


class ReferenceModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize_text(text))
        self.seen = defaultdict(Counter)
        for context, byte in (step for text in texts for step in self.steps(text)):
            for backoff in range(order + 1):
                self.seen[context[backoff:]][byte] += 1
                if self.seen[context[backoff:]][byte] > 1:
                    break

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = b"\n" * self.order + b"".join(tokenize_text(text))
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = self.seen.get(context[backoff:], {})
            discounted = {
                symbol: count - 0.5
                for symbol, count in counts.items()
                if symbol not in excluded
            }
            if discounted:
                total = sum(discounted.values()) + len(counts) / 2
                if byte in discounted:
                    return escape_prob * discounted[byte] / total
                escape_prob, excluded = (
                    escape_prob * len(counts) / 2 / total,
                    excluded | discounted.keys(),
                )
        return escape_prob / (256 - len(excluded))

    def row(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokenize_text(text)]
        total = self.words.total()
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(self.words) + 1)))
            for count in counts
        )
        score = sum(math.log10(self.probability(*step)) for step in self.steps(text))
        return len(counts), sum(map(bool, counts)), total, base_score, score


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:-2])) for rows in (actual, expected))
    ):
        assert actual_row[:-2] == expected_row[:-2] and actual_row[
            -2:
        ] == pytest.approx(expected_row[-2:], rel=1e-6)


def test_next_byte_probabilities_sum_to_one():
    stream = to_word_stream([generate_text(0, 500).encode(), b"", b"A"])
    ngrams = ppm.extract_ngrams(stream, 5, 0, len(stream))
    levels = ppm.build_backoff_levels(
        sum_by_key(ngrams, np.ones(len(ngrams), np.int64)), 5, 0
    )
    for context in [*(ngrams[::97] >> 8), *(ngrams[::97] >> 8 & 0xFFFF), 0]:
        assert (
            10 ** ppm.log10_probabilities(levels, (context << 8) + np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [3, 6])
def test_scores_match_reference_model_across_blocks_and_shards(
    spark, monkeypatch, without_broadcasts, order
):
    limits = {
        "PART_BYTES": 333,
        "PARTS_PER_BLOCK": 3,
        "FAN_OUT": 2,
        "KEYS_PER_SHARD": 900,
        "ASKED_PER_TASK": 700,
    }
    for name, value in limits.items():
        monkeypatch.setattr(scoring, name, value)
    train_rows = [(n, generate_text(n, 10 * n)) for n in range(12)] + [
        (None, None),
        (3, generate_text(3, 30)),
        (20, " A\tb\n\nC\0 "),
    ]
    rows = [
        *train_rows,
        (21, "Unseen 🙂 words"),
        (22, generate_text(40, 3_000)),
        (23, "x"),
        (23, ""),
    ]
    model = scoring.train(
        with_conflicting_columns(table(spark, train_rows), "key", "count"), order
    )
    scores = scoring.score(
        with_conflicting_columns(table(spark, rows), "score", "block"), model
    )
    reference = ReferenceModel([text for _, text in train_rows], order)
    assert_close(
        rows_of(scores), [(doc_id, *reference.row(text)) for doc_id, text in rows]
    )


def test_lookup_rows_per_block_are_capped_by_fan_out(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FAN_OUT", 4)
    monkeypatch.setattr(scoring, "KEYS_PER_SHARD", 20)
    row_counts, build_lookups = [], scoring._questions
    monkeypatch.setattr(
        scoring,
        "_questions",
        lambda *args: row_counts.append(build_lookups(*args).count())
        or build_lookups(*args),
    )
    documents = table(
        spark, [(n, generate_text(n, 100)) for n in range(10)], partitions=1
    )
    model = scoring.train(documents)
    assert scoring.score(documents, model).count() == 10
    assert model.keys > 100 * scoring.KEYS_PER_SHARD and row_counts == [4]


def test_empty_model_assigns_uniform_byte_probabilities(spark):
    model = scoring.train(table(spark, []))
    assert_close(
        rows_of(scoring.score(table(spark, [(1, "ab")]), model)),
        [(1, 2, 0, 0, 0.0, -4 * math.log10(256))],
    )
    assert scoring.score(table(spark, []), model).count() == 0


def test_reloaded_model_scores_training_word_order_higher(spark, tmp_path):
    model = scoring.train(table(spark, [(n, "red fox ran far off") for n in range(5)]))
    model.counts.write.parquet(str(tmp_path / "model"))
    reloaded_model = scoring.LanguageModel.of(
        spark.read.parquet(str(tmp_path / "model")), model.order
    )
    documents = table(spark, [(1, "red fox ran far off"), (2, "off far ran fox red")])
    original, shuffled = (
        scoring.score(documents, reloaded_model).orderBy("doc_id").collect()
    )
    assert (
        original.base_score == pytest.approx(shuffled.base_score)
        and original.score > shuffled.score + 5
    )
