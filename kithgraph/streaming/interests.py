"""Streaming job that maintains users' current interests across any number of topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kithgraph.operators.changes import UPDATE_ORDER, frequency_changes, latest
from kithgraph.operators.interests import INTEREST_THRESHOLD
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.tables import BatchTable
from kithgraph.streaming.base import StreamJob, merge_stateful


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return latest(updates, ["user_id", "topic"], UPDATE_ORDER)


class CurrentInterests(StreamJob):
    """Maintains current interests from a stream of frequency updates.

    Spark's state store holds the latest update per user and topic, so stale or duplicate updates have
    no effect. Only the latest values are upserted; a null or below-threshold frequency deletes the row.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = INTEREST_THRESHOLD
    ):
        super().__init__(spark, folder)
        schema = "user_id long, topic string, freq double, event_time timestamp, update_id long"
        self._interests = BatchTable(
            spark,
            f"{self.folder}/interests",
            schema,
            lambda df: _get_latest_updates(df).filter(F.col("freq") >= threshold),
        )

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return _get_latest_updates(
            frequency_changes(
                reader.schema(SCHEMAS["profile_updates"]).parquet(input_dir)
            )
        )

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        merge_stateful(self._interests, batch, batch_name)

    def read(self) -> DataFrame:
        """Return ``(user_id, topic, freq, updated_at)`` for each current interest."""
        return self._interests.read().select(
            "user_id", "topic", "freq", F.col("event_time").alias("updated_at")
        )
