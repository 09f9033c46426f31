"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ne su ta ri ö é 漢 on el".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables, so that phrases are unlikely to repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*column_names, "a.b"))
    )


def get_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def get_component_min_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
