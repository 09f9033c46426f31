"""Test source mixing: targets against exact fractions, and samples against targets and inclusion probabilities."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kithgraph.llm import mixing, queries
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows, rows_of

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_exact_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(sorted_sources)}
    remaining_budget = Fraction(3, 2) * sizes.total()
    targets = {}
    for source in sorted(sizes, key=lambda name: Fraction(sizes[name], weights[name])):
        targets[source] = min(
            2 * sizes[source],
            remaining_budget * weights[source] / sum(weights.values()),
        )
        remaining_budget -= targets[source]
        del weights[source]
    return targets


def assert_near_targets(actual: list, input_rows: list[tuple]) -> None:
    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in input_rows
    )
    for source, target in compute_exact_targets(input_rows).items():
        source_rows = by_source[source]
        assert all(
            row.target == pytest.approx(float(target)) and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def make_edge_case_documents() -> list[tuple]:
    sources = ["hot", "hot", "hot", "Zed", "é", "\U0001f642", "￿", "", None]
    rows = [(n, "w\x0b" * (n * n % 41), sources[n % 9]) for n in range(400)]
    return [
        *rows,
        rows[3],
        (None, "a\xa0b c", "hot"),
        (500, None, "blank"),
        (501, "w " * 9_000, "hot"),
        (502, "w", "one"),
    ]


def test_edge_case_allocation_is_near_targets_and_deterministic(
    spark, without_broadcasts
):
    rows = make_edge_case_documents()
    weight_fn = mixing.cyclic_weights([3, 1, 2])
    extra_columns = ("size", "Target", "copies", "cut", "row", "whole")
    first_df, second_df = (
        mixing.allocate_copies(
            with_conflicting_columns(
                table(spark, rows, SOURCED_DOCUMENTS_SCHEMA, partitions), *extra_columns
            ),
            weight_fn,
            1.5,
        )
        for partitions in (2, 5)
    )
    assert_near_targets(first_df.collect(), rows)
    assert_rows(second_df, rows_of(first_df))
    assert first_df.select("cut", "row", "whole", "`a.b`").distinct().collect() == [
        ("extra",) * 4
    ]


def test_inclusion_probability_is_proportional_to_size(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'all' AS source", "array(1, 2, 40)[int(id % 3)] AS n"
    )
    allocation_df = mixing.allocate_copies(
        docs_df, mixing.named_weights({"all": 1}), 0.2, size=F.col("n")
    )
    inclusion_rates = dict(allocation_df.groupBy("size").agg(F.avg("copies")).collect())
    assert inclusion_rates == pytest.approx(
        {size: 0.2 * 43 * size / 1_605 for size in (1, 2, 40)}, abs=0.004
    )


def test_sample_matches_reference_pareto_sampling(spark):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", "'all' AS source", "1 + id * id % 97 AS size"
    )
    rows = rows_of(
        docs_df.selectExpr("doc_id", "size", "xxhash64(5, doc_id, source, size)")
    )
    remainder = 0.3 * sum(row[1] for row in rows)
    sum_of_squares = sum(row[1] ** 2 for row in rows)

    def compute_pareto_rank(row: tuple) -> float:
        uniform = (row[2] % 2**64 // 2**12 + 0.5) / 2**52
        probability = remainder * row[1] / sum_of_squares
        return (uniform / (1 - uniform)) / (probability / (1 - probability))

    ranked_rows = sorted(rows, key=compute_pareto_rank)
    num_sampled = min(
        range(600),
        key=lambda count: abs(sum(row[1] for row in ranked_rows[:count]) - remainder),
    )
    allocation_df = mixing.allocate_copies(
        docs_df, mixing.named_weights({"all": 1}), 1.3, size=F.col("size"), seed=5
    )
    assert_rows(
        allocation_df.select("doc_id", "copies"),
        [(row[0], 1 + (i < num_sampled)) for i, row in enumerate(ranked_rows)],
    )


def test_duplicate_rows_are_sampled_individually(spark):
    docs_df = table(
        spark, [(1, "a b c d", "web")] * 1_000, SOURCED_DOCUMENTS_SCHEMA
    ).withColumn("extra", F.create_map("text", "text"))
    assert mixing.mix_sources(docs_df, mixing.cyclic_weights([1]), 1.5).count() == 1_500


def test_mix_sources_upsamples_rows_and_drops_unweighted_sources(spark):
    rows = [(1, "a b", "kept"), (2, "c", None), (3, "d e f", "other")]
    docs_df = with_conflicting_columns(
        table(spark, rows, SOURCED_DOCUMENTS_SCHEMA), "copies", "document"
    )
    mixed_df = mixing.mix_sources(
        docs_df, mixing.named_weights({"kept": 1, None: 1}), 5.0, max_copies=3
    )
    assert_rows(mixed_df, [(*row, *["extra"] * 3) for row in rows[:2]] * 3)


def test_mix_sources_handles_empty_input(spark):
    assert (
        mixing.mix_sources(
            table(spark, [], SOURCED_DOCUMENTS_SCHEMA), mixing.cyclic_weights([1])
        ).count()
        == 0
    )
