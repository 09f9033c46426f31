"""Explicit schemas and a reader for the Parquet tables of a follower dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "follow_edges": "follower long, followee long",
    "topic_profiles": "user_id long, games double, movies double, music double",
    "follow_events": (
        "event_id long, follower long, followee long, event_kind string, event_time timestamp, received_time timestamp"
    ),
    "profile_updates": (
        "update_id long, user_id long, topic string, freq double, event_time timestamp, received_time timestamp"
    ),
    "user_scores": "user_id long, score double",
    "account_reviews": "user_id long, verdict string",
    "watchlists": "list_name string, user_id long",
    "follow_lines": "file_name string, line_no long, raw_line string",
    "topic_lines": "file_name string, line_no long, raw_line string",
    "result_lines": "folder string, file_name string, line_no long, raw_line string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )
