"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from kithgraph.plans.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, CORPUS_SCHEMA), "score", "size", "spans", "kept", "copies"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(60)}
    passage = generate_text(99, 55)
    # Deliberately corrupted documents that the quality filter should drop.
    low_quality = {
        n: generate_text(n, 80).replace(" ", "!!! ") for n in range(100, 115)
    }
    duplicates = {200: clean[1], 201: replace_random_words(clean[2], 0, 1)}
    overlapping = {
        n: f"{generate_text(n, 99)} {delimiter}{passage}{delimiter}"
        for n, delimiter in ((301, "x"), (312, "y"))
    }
    texts = [
        *(clean | low_quality | duplicates | overlapping).items(),
        (3, clean[3]),
        (None, generate_text(400, 90)),
        (401, None),
        (402, ""),
    ]
    labels = [(n, 1) for n in (*range(40), 401, 402)] + [
        (n, 0) for n in range(100, 110)
    ]
    data_dir = write_corpus(spark, tmp_path, texts, labels)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or output_df.schema.toNullable() == docs_df.schema
        docs_df, results[name] = output_df, output_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert id_counts["quality"] == Counter(
        doc_id for doc_id, _ in texts if doc_id not in low_quality
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["repeated_passages"]
        == Counter(id_counts["quality"].keys() - duplicates.keys())
    )
    cleaned_texts = {row.doc_id: row.text for row in results["repeated_passages"]}
    assert cleaned_texts == {
        doc_id: text and text.replace(passage, "")
        for doc_id, text in texts
        if doc_id in cleaned_texts
    }
    assert all(
        row.n_chars == len(row.text) for row in results["repeated_passages"] if row.text
    )
    assert max(id_counts["source_mix"].values()) == 2
    word_counts = [
        sum(len((row.text or "").split()) for row in results[name])
        for name in ("repeated_passages", "source_mix")
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert_packed(
        results["packing"], [(row.doc_id, row.text) for row in results["source_mix"]]
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_very_long_null_and_duplicate_rows(spark, tmp_path, name, stage):
    texts = [
        (0, generate_text(0, 150_000)),
        (3, None),
        (None, ""),
        *[(6, generate_text(6, 80))] * 2,
    ]
    data_dir = write_corpus(spark, tmp_path, texts, [])
    rows = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    ).collect()
    if name == "packing":
        return assert_packed(rows, texts)
    output_counts = Counter((row.doc_id, row.text) for row in rows)
    input_counts = Counter(texts)
    expected = {
        "quality": texts,
        "near_duplicates": texts[:4],
        "repeated_passages": texts[:3],
    }
    assert (
        output_counts == Counter(expected[name])
        if name in expected
        else input_counts <= output_counts <= input_counts + input_counts
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
