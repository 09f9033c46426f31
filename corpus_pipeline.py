"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. Every stage except the last preserves its input columns, including arbitrary extra columns.
All stages process full texts of any length and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm import minhash, mixing, packing, quality, queries, repeats
from kithgraph.llm.frames import prompt_shuffle_cleanup
from kithgraph.plans.scratch import make_scoped_snapshot_factory, temporary_snapshots


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if the labels lack either class.

    Null text is scored as empty text. Identical texts get the same result regardless of their ids.
    """
    return quality.fit_and_filter_high_quality(
        docs, queries.training_labels(spark, sf_dir)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id, even if its row is duplicated.

    Null and blank texts are never treated as duplicates and are always kept.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages, drop documents left empty, and recompute ``n_chars``.

    Null, empty and short texts are unchanged. Duplicate rows match each other in full, so all are dropped.
    """
    cleaned_docs = repeats.remove_repeats(docs, repeats.PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return cleaned_docs
    n_chars = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return cleaned_docs.withColumn(
        "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights.

    Null is a separate source, null and empty texts have size 0, and duplicate rows are sampled individually.
    """
    return mixing.mix_sources(
        docs,
        mixing.cyclic_weights(queries.SOURCE_WEIGHTS),
        queries.MIX_SHARE,
        queries.MAX_COPIES,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their token ids and positions in the packed sequences.

    Null or empty text yields a single EOS token. Duplicate rows are each packed with their own ``copy_id``.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Snapshots are stored in the shared directory, and each is deleted once the next one is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_snapshot = None
    create_snapshot = make_scoped_snapshot_factory()
    for _, stage in STAGES:
        with temporary_snapshots(), prompt_shuffle_cleanup(spark):
            snapshot = create_snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
