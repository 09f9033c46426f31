"""Base classes that give each streaming job a working directory, a checkpoint and idempotent batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kithgraph.plans.scratch import temporary_snapshots
from kithgraph.sources.dataset import SCHEMAS
from kithgraph.sources.tables import BatchTable

FILES_PER_BATCH = 1_000

# By default Spark ignores files a week older than the newest one, which can skip late-arriving files.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    On restart, Spark replays the in-progress batch with the same rows and the same name.
    Tables skip batches that are already committed, so no row is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_name: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if omitted."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        stream_df = self.source(reader, input_dir)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, input_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_snapshots():
            self.apply(batch, f"batch-{batch_id}")


class EventJob(StreamJob):
    """A streaming job that reads follow events from Parquet files."""

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return reader.schema(SCHEMAS["follow_events"]).parquet(input_dir)


def merge_stateful(table: BatchTable, batch: DataFrame, batch_name: str) -> None:
    """Merge the output of a stateful stream. A replayed batch must still be evaluated to rebuild its state."""
    if not table.merge(batch, batch_name):
        batch.write.format("noop").mode("append").save()
