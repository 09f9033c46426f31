"""Lineage truncation by writing intermediate results to the cluster's shared storage.

Snapshots are Parquet tables under ``spark.checkpoint.dir``. They survive executor loss and give
the optimizer accurate size statistics, so it broadcasts a snapshot only when it really is small.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kithgraph.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_roots: dict[str, str] = {}
_scoped_snapshots: ContextVar[list[Snapshot] | None] = ContextVar(
    "snapshots in scope", default=None
)
_active_writers: dict[SparkSession, int] = {}
_active_writers_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to the system temporary directory
    without changing the session configuration.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _app_scratch_roots:
        root = f"{shared_dir}/kithgraph-{uuid.uuid4().hex}"
        file_system, hadoop_path = files.resolve_hadoop_path(spark, root)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _app_scratch_roots[shared_dir] = root
    return f"{_app_scratch_roots[shared_dir]}/{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries that finish in this context, unless already configured.

    Shuffle files otherwise remain until the driver's next garbage collection, so they would accumulate
    across iterations. When several threads use this context, the last to exit unsets the config.
    """
    with _active_writers_lock:
        owns_config = (
            spark in _active_writers
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_config:
            _active_writers[spark] = _active_writers.get(spark, 0) + 1
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if owns_config:
            with _active_writers_lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def write_measured(
    rows: DataFrame, folder: str, metrics: dict[str, Column], *layout: str
) -> dict[str, Any]:
    """Write rows as Parquet and return aggregate metrics computed in the same pass.

    Metrics are collected in the write tasks, which Spark counts only once even if they are retried.
    """
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    with _shuffle_cleanup(rows.sparkSession):
        writer = rows.write.option("parquet.enable.dictionary", "false")
        writer.parquet(folder, partitionBy=list(layout) or None, compression="zstd")
    return observation.get if metrics else {}


class Snapshot:
    """A DataFrame materialized in the shared directory, with optional metrics given as keyword arguments.

    ``Snapshot(ranks, mass=F.sum("rank"))`` runs one query. Afterwards ``rows`` reads the written
    table and ``metrics["mass"]`` holds the sum. ``layout`` lists the table's partition columns.
    """

    def __init__(self, rows: DataFrame, /, *layout: str, **metrics: Column):
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark)
        self.metrics = write_measured(rows, self._folder, metrics, *layout)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        if (scope := _scoped_snapshots.get()) is not None:
            scope.append(self)

    @staticmethod
    def union(snapshots: Sequence[Snapshot]) -> DataFrame:
        """Read snapshots that share a schema in a single scan."""
        first_df = snapshots[0].rows
        paths = (snapshot._folder for snapshot in snapshots)
        return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)

    def discard(self) -> None:
        """Delete this snapshot's directory. Its rows cannot be read afterwards."""
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Snapshot a DataFrame so that it can be reused without recomputation."""
    return Snapshot(rows).rows


class LoopState:
    """Checkpointed state of an iterative job. Only the latest snapshot is kept, which bounds scratch space."""

    def __init__(self) -> None:
        self._latest: Snapshot | None = None
        self.metrics: dict[str, Any] = {}

    def save(self, state: DataFrame, /, **metrics: Column) -> DataFrame:
        """Write the next state, record its :attr:`metrics`, and return it with truncated lineage."""
        previous, self._latest = self._latest, Snapshot(state, **metrics)
        if previous:
            previous.discard()
        self.metrics = self._latest.metrics
        return self._latest.rows


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """Delete the snapshots created in this context on exit. Results must be written before then.

    Snapshots otherwise remain until the application exits, which a streaming job or notebook may never do.
    """
    snapshots: list[Snapshot] = []
    token = _scoped_snapshots.set(snapshots)
    try:
        yield
    finally:
        _scoped_snapshots.reset(token)
        for snapshot in snapshots:
            snapshot.discard()


def make_scoped_snapshot_factory() -> Callable[..., Snapshot]:
    """Return a snapshot factory bound to the current cleanup scope, for objects that materialize lazily."""
    context = copy_context()
    return lambda rows, /, **metrics: context.copy().run(Snapshot, rows, **metrics)
