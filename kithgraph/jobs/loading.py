"""Load raw graph and topic files into typed tables and quarantine invalid lines.

Each load fully overwrites its table, so reloading the same files is idempotent. Readers see the
previous version until the new one is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.interests import TOPICS, merge_profiles
from kithgraph.operators.structure import count_edge_occurrences
from kithgraph.sources import text
from kithgraph.sources.tables import BatchTable


def get_edges_table(spark: SparkSession, table_path: str) -> BatchTable:
    """Return the table populated by :func:`load_edge_files`."""
    return BatchTable(spark, table_path, "follower long, followee long, copies long")


def get_profiles_table(spark: SparkSession, table_path: str) -> BatchTable:
    """Return the table populated by :func:`load_topic_files`."""
    topic_fields = ", ".join(f"{topic} double" for topic in TOPICS)
    return BatchTable(spark, table_path, f"user_id long, {topic_fields}, copies long")


def get_quarantine_table(spark: SparkSession, quarantine_path: str) -> BatchTable:
    """Return the table holding a load's invalid lines and their source file names."""
    return BatchTable(spark, quarantine_path, "file_name string, raw_line string")


def _quarantine_invalid_lines(
    parsed_df: DataFrame, quarantine_path: str, strict: bool
) -> None:
    invalid_df = text.invalid_lines(parsed_df)
    if strict:
        text.reject_invalid(parsed_df)
        invalid_df = invalid_df.limit(0)
    get_quarantine_table(parsed_df.sparkSession, quarantine_path).replace(invalid_df)


def load_edge_files(
    spark: SparkSession,
    graph_path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> None:
    """Load graph files into a table of distinct edges and their occurrence counts."""
    parsed_df = text.parse_graph_lines(text.read_lines(spark, graph_path))
    _quarantine_invalid_lines(parsed_df, quarantine_path, strict)
    get_edges_table(spark, table_path).replace(count_edge_occurrences(parsed_df))


def load_topic_files(
    spark: SparkSession,
    topics_path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> None:
    """Load topic files into one profile per user, keeping the maximum frequency for each topic."""
    parsed_df = text.parse_topic_lines(text.read_lines_after_header(spark, topics_path))
    _quarantine_invalid_lines(parsed_df, quarantine_path, strict)
    get_profiles_table(spark, table_path).replace(merge_profiles(parsed_df))
