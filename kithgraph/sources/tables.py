"""Parquet tables updated in atomic, named batches.

Each batch is written to its own directory and committed by creating an empty marker file. An
interrupted run therefore never leaves a partially applied batch, and commits are idempotent by
batch name. Nothing is renamed or overwritten, so these guarantees also hold on object stores.
A table supports only one writer at a time.

A writer deletes its own superseded directories after a delay of one compaction, so in-flight readers
can finish. It never deletes data from earlier runs; ``superseded`` lists that data for a retention job.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import cache, partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.plans import skew
from kithgraph.plans.buckets import scan_slots, write_slotted
from kithgraph.plans.literals import create_literal_df
from kithgraph.sources import files

COMPACT_AFTER = 30
BUCKET_BYTES = 32 << 20
SLOT_BYTES = 512 << 10

# A keyed table's base is rewritten once its deltas exceed this fraction of the base size.
COMPACTION_RATIO = 0.25

_COMMITS_DIR = "_commits"
_WHOLE = "whole"
_CHANGES = "changes"
_PART = "part"


class Commit(NamedTuple):
    """A committed batch whose data is identified by ``attempt``.

    ``extent`` determines which earlier batches it supersedes: all, those since the last full snapshot, or none.
    """

    attempt: str
    extent: str
    name: str


def _get_active_commits(commits: Iterable[Commit]) -> list[Commit]:
    active: list[Commit] = []
    for commit in commits:
        if commit.extent != _PART:
            active = [
                previous
                for previous in active
                if previous.extent == _WHOLE and commit.extent == _CHANGES
            ]
        active.append(commit)
    return active


class CommitLog:
    """Tracks a table's commits: those present when the log was opened and those made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self.root = spark, root.rstrip("/")
        markers = (
            marker.split("+")
            for marker in files.list_names(spark, f"{self.root}/{_COMMITS_DIR}")
        )
        self.commits = {
            unquote(name): Commit(attempt_id, extent, unquote(name))
            for attempt_id, extent, name in markers
        }
        self._own_attempts: set[str] = set()

    def __contains__(self, batch_name: str) -> bool:
        return batch_name in self.commits

    def folder(self, batch_name: str) -> str:
        """Return a batch's data directory. Does not apply to tables with a custom layout."""
        return f"{self.root}/{self.commits[batch_name].attempt}"

    def commit(
        self, batch_name: str, write: Callable[[str], object], extent: str = _PART
    ) -> bool:
        """Call ``write`` with a new attempt ID and commit the batch. Return False if already committed."""
        if batch_name in self:
            return False
        commit = Commit(
            f"v{len(self.commits):09d}-{uuid.uuid4().hex[:12]}", extent, batch_name
        )
        self._own_attempts.add(commit.attempt)
        write(commit.attempt)
        marker = "+".join((commit.attempt, commit.extent, quote(batch_name, safe="")))
        files.write_small_file(self._spark, f"{self.root}/{_COMMITS_DIR}/{marker}")
        self.commits[batch_name] = commit
        return True

    def live(self, before: str | None = None) -> list[Commit]:
        """Return the active (not superseded) commits, optionally as of just before the given batch."""
        commits = list(self.commits.values())
        return _get_active_commits(
            commits[: commits.index(self.commits[before])]
            if before in self
            else commits
        )

    def remove_own(self, attempt_dirs: Iterable[str]) -> None:
        """Delete the given attempt directories, skipping any that this instance did not write."""
        for attempt_dir in attempt_dirs:
            if (
                attempt_dir.rpartition("/")[2].removeprefix("attempt=")
                in self._own_attempts
            ):
                fs, hadoop_path = files.resolve_hadoop_path(self._spark, attempt_dir)
                fs.delete(hadoop_path, True)


class BatchTable:
    """A merge-on-read table that supports full overwrites and merges that write only the new batch.

    ``fold`` merges the stored rows into the table's current state, such as the latest row per key, and
    must preserve their schema. It is applied on read, and periodic compaction persists its result.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark, self._fold = spark, fold
        self._empty = create_literal_df(spark, [], schema)
        self._log = CommitLog(spark, root)

    def __contains__(self, batch_name: str) -> bool:
        return batch_name in self._log

    def __len__(self) -> int:
        """Return the number of committed batches, which increases monotonically."""
        return len(self._log.commits)

    def _write(self, df: DataFrame, extent: str, path: str) -> None:
        df.write.parquet(path)

    def _commit(self, batch_name: str, df: DataFrame, extent: str) -> bool:
        if extent != _PART and batch_name not in self:
            self._log.remove_own(self.superseded())
        typed_df = df.to(self._empty.schema)
        return self._log.commit(
            batch_name,
            lambda attempt_id: self._write(
                typed_df, extent, f"{self._log.root}/{attempt_id}"
            ),
            extent,
        )

    def superseded(self) -> list[str]:
        """Return the data directories of superseded commits."""
        stale_attempts = {commit.attempt for commit in self._log.commits.values()} - {
            commit.attempt for commit in self._log.live()
        }
        return [
            f"{self._log.root}/{name}"
            for name in files.list_names(self._spark, self._log.root)
            if name in stale_attempts
        ]

    def replace(self, df: DataFrame, batch_name: str | None = None) -> bool:
        """Overwrite the table with ``df``. Return False if the batch was already committed."""
        return self._commit(batch_name or uuid.uuid4().hex, df, _WHOLE)

    def merge(self, df: DataFrame, batch_name: str) -> bool:
        """Append ``df`` as a delta to be merged on read. Return False if the batch was already committed."""
        if batch_name not in self:
            self.compact_if_due()
        return self._commit(batch_name, df, _PART)

    def compact_if_due(self) -> None:
        """Compact the table if it has more than ``COMPACT_AFTER`` active batches."""
        if len(self._log.live()) > COMPACT_AFTER:
            self.replace(self.read())

    def _scan(self, commits: Collection[Commit]) -> DataFrame:
        reader = self._spark.read.schema(self._empty.schema).option(
            "recursiveFileLookup", "true"
        )
        return (
            reader.parquet(*(self._log.folder(commit.name) for commit in commits))
            if commits
            else self._empty
        )

    def batch(self, batch_name: str) -> DataFrame:
        """Return the rows written by one batch, which remain readable until the batch expires."""
        return self._scan([self._log.commits[batch_name]])

    def stored(self, before: str | None = None) -> DataFrame:
        """Return the unmerged rows, optionally as of just before the given batch."""
        return self._scan(self._log.live(before))

    def read(self) -> DataFrame:
        """Return the table's current state."""
        is_compacted = [commit.extent for commit in self._log.live()] == [_WHOLE]
        return self.stored() if is_compacted else self._fold(self.stored())


class KeyedTable(BatchTable):
    """A :class:`BatchTable` merged on the ID columns in ``key``, stored as a sorted, bucketed base plus deltas.

    A lookup reads only the base slots for its keys, and a full read merges only the changed keys.
    The base is rewritten when the deltas exceed ``COMPACTION_RATIO`` of its size, which bounds
    write amplification. Until then, only the deltas are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root, schema, fold)
        self._key = list(key)
        self._size = cache(
            lambda commit: files.get_directory_size(
                spark, self._log.folder(commit.name)
            )
        )

    def _layers(self, before: str | None = None) -> tuple[list[Commit], list[Commit]]:
        active = self._log.live(before)
        return [commit for commit in active if commit.extent == _WHOLE], [
            commit for commit in active if commit.extent != _WHOLE
        ]

    def _write(self, df: DataFrame, extent: str, path: str) -> None:
        if extent != _WHOLE:
            return super()._write(df, extent, path)
        num_buckets = max(
            math.ceil(sum(map(self._size, self._log.live())) / BUCKET_BYTES), 1
        )
        return write_slotted(
            df, self._key, path, num_buckets, math.ceil(BUCKET_BYTES / SLOT_BYTES)
        )

    def compact_if_due(self, folded: str | None = None) -> None:
        """Rewrite the base if the deltas are too large, or compact the deltas if there are too many.

        ``folded`` names a batch with unique keys. If it is the only active batch, the merge step is skipped.
        """
        base, deltas = self._layers()
        if sum(map(self._size, deltas)) > max(
            BUCKET_BYTES, COMPACTION_RATIO * sum(map(self._size, base))
        ):
            self.replace(
                self.stored()
                if [commit.name for commit in base + deltas] == [folded]
                else self.read()
            )
        elif len(deltas) > COMPACT_AFTER:
            self._commit(uuid.uuid4().hex, self._fold(self._scan(deltas)), _CHANGES)

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the merged rows for the keys in ``keys_df``, optionally as of just before the given batch."""
        keys_df, (base, deltas) = keys_df.select(*self._key), self._layers(before)
        slot_scans = (
            scan
            for commit in base
            for scan in scan_slots(
                self._log.folder(commit.name), self._empty.schema, keys_df
            )
        )
        return self._fold(
            skew.filter_by_keys(
                reduce(DataFrame.union, slot_scans, self._scan(deltas)), keys_df
            )
        )

    def read(self) -> DataFrame:
        """Return the table's current state. The base is not shuffled if the changed keys can be broadcast."""
        base, deltas = self._layers()
        if not (base and deltas):
            return super().read()
        base_df = self._scan(base)
        delta_df = self._scan(deltas)
        keys_df = delta_df.select(*self._key)
        if delta_df.count() <= skew.BROADCAST_KEYS:
            keys_df = F.broadcast(keys_df)
        matched_df, unmatched_df = (
            base_df.join(keys_df, self._key, how) for how in ("left_semi", "left_anti")
        )
        return self._fold(delta_df.unionByName(matched_df)).unionByName(unmatched_df)


class DatePartitionedTable:
    """An append-only, date-partitioned table that deduplicates redelivered rows by ID.

    Duplicates share the same date, so a batch is checked only against the partitions it touches and
    no deduplication state has to be kept or expired. A partition with more than ``COMPACT_AFTER`` directories
    is compacted into one to bound query plan size. Dates are passed as days since the Unix epoch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        id_column: str,
        date_column: str,
    ):
        self._spark = spark
        self._id = id_column
        self._date = date_column
        self._empty = create_literal_df(spark, [], f"{schema}, attempt string")
        self._log = CommitLog(spark, root)

    def _append(self, df: DataFrame, attempt_id: str) -> None:
        df.withColumn("attempt", F.lit(attempt_id)).write.partitionBy(
            self._date, "attempt"
        ).parquet(self._log.root, "append")

    def _compact(self, days: Collection[int]) -> None:
        for partition_dir in self._date_folders(days):
            active_dirs = self._attempt_folders(partition_dir)
            if len(active_dirs) > COMPACT_AFTER:
                self._log.remove_own(
                    self._attempt_folders(partition_dir, superseded=True)
                )
                self._log.commit(
                    uuid.uuid4().hex,
                    partial(self._append, self._scan(active_dirs).hint("rebalance")),
                    _WHOLE,
                )

    def land(self, df: DataFrame, batch_name: str) -> list[int]:
        """Append rows not already in the table, once per batch name. Return all days present in ``df``."""
        df = df.select(*self._empty.drop("attempt").columns)
        id_ranges = (
            df.groupBy(F.unix_date(self._date))
            .agg(F.min(self._id), F.max(self._id))
            .collect()
        )
        days = sorted(row[0] for row in id_ranges)
        if days and batch_name not in self._log:
            self._compact(days)
            in_range = F.col(self._id).between(
                min(row[1] for row in id_ranges), max(row[2] for row in id_ranges)
            )
            existing_ids = skew.filter_by_keys(
                self.read(days).filter(in_range).select(self._id), df.select(self._id)
            )
            self._log.commit(
                batch_name,
                partial(
                    self._append,
                    df.distinct().join(existing_ids, self._id, "left_anti"),
                ),
            )
        return days

    def _date_folders(self, days: Collection[int] | None) -> list[str]:
        """Return the partition directories that may hold the given days, pruning the rest to avoid listing them."""
        prefix = f"{self._date}="
        partitions = [
            name
            for name in files.list_names(self._spark, self._log.root)
            if name.startswith(prefix)
        ]
        if days is not None:
            epoch = date(1970, 1, 1).toordinal()
            ordinals = {day + epoch for day in days}
            if all(1 <= ordinal <= date.max.toordinal() for ordinal in ordinals):
                requested_partitions = {
                    f"{prefix}{date.fromordinal(ordinal)}" for ordinal in ordinals
                }
                partitions = [
                    name for name in partitions if name in requested_partitions
                ]
        return [f"{self._log.root}/{name}" for name in partitions]

    def _attempt_folders(
        self, partition_dir: str, superseded: bool = False
    ) -> list[str]:
        """Return the directories of a partition's active commits, or of its superseded commits if requested."""
        dir_names = set(files.list_names(self._spark, partition_dir))
        commits = [
            commit
            for commit in self._log.commits.values()
            if f"attempt={commit.attempt}" in dir_names
        ]
        active = _get_active_commits(commits)
        return [
            f"{partition_dir}/attempt={commit.attempt}"
            for commit in commits
            if (commit in active) != superseded
        ]

    def superseded(self) -> list[str]:
        """Return the data directories of superseded commits."""
        return [
            path
            for partition_dir in self._date_folders(None)
            for path in self._attempt_folders(partition_dir, superseded=True)
        ]

    def _scan(self, paths: Collection[str]) -> DataFrame:
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._log.root
        )
        return (reader.parquet(*paths) if paths else self._empty).select(
            *self._empty.drop("attempt").columns
        )

    def read(
        self, days: Collection[int] | None = None, batch: str | None = None
    ) -> DataFrame:
        """Return the committed rows, optionally limited to ``days`` or to ``batch``, which must be the latest one."""
        paths = [
            path
            for partition_dir in self._date_folders(days)
            for path in self._attempt_folders(partition_dir)
        ]
        if batch is not None:
            paths = [
                path
                for path in paths
                if path.endswith(self._log.commits[batch].attempt)
            ]
        df = self._scan(paths)
        return df if days is None else df.filter(F.unix_date(self._date).isin(*days))
