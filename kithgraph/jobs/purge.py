"""Purge banned accounts from all stored tables of a dataset, using a commit log to support resuming.

A purge first commits its list of banned users. It then overwrites each table with the remaining rows
in a single batch, reads it back for verification, and commits the row counts. An interruption leaves
each table either unchanged or fully purged, and rerunning with the same name skips completed steps.

Later crawls and logs still reference banned accounts, so new rows are filtered against the ban lists
of all purges, including incomplete ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.graph import EDGE_KEY
from kithgraph.plans.literals import create_literal_df
from kithgraph.plans.scratch import temporary_snapshots
from kithgraph.plans.skew import KeySet
from kithgraph.sources import files
from kithgraph.sources.dataset import SCHEMAS, read_table
from kithgraph.sources.tables import BatchTable, CommitLog

# Maps each table containing user data to its user id columns.
USER_COLUMNS = {
    "follow_edges": EDGE_KEY,
    "follow_events": EDGE_KEY,
    "topic_profiles": ("user_id",),
    "profile_updates": ("user_id",),
    "user_scores": ("user_id",),
}

_START, _BANNED = "start", "banned"
_PURGE_STATS_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_kept long, banned_users long"


class IncompletePurgeError(RuntimeError):
    """Raised if a table still references a banned user after being purged."""


def get_banned_accounts(reviews: DataFrame) -> DataFrame:
    """Return the ``user_id`` of accounts with a bot or farm verdict and no genuine verdict."""
    valid_reviews = reviews.filter(
        F.col("user_id").isNotNull() & F.col("verdict").isin("bot", "farm", "genuine")
    )
    is_cleared = F.bool_or(F.col("verdict") == "genuine").alias("cleared")
    return (
        valid_reviews.groupBy("user_id")
        .agg(is_cleared)
        .filter("NOT cleared")
        .select("user_id")
    )


def _count_matching_users(df: DataFrame, columns: Sequence[str], users: KeySet) -> int:
    """Count the distinct ``users`` that appear in any of ``columns``, reading only those columns."""
    user_ids = df.select(F.explode(F.array(*columns)).alias("user_id"))
    return users.keep(user_ids, "user_id").distinct().count()


class StoredDataset:
    """Mutable copies of the tables in ``USER_COLUMNS``, stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def table(self, name: str) -> BatchTable:
        """Return the named table for reading."""
        return BatchTable(self._spark, f"{self._path}/{name}", SCHEMAS[name])

    def load(self, data_dir: str) -> None:
        """Copy the tables from a dataset directory unchanged, skipping any that are already loaded."""
        for name in USER_COLUMNS:
            self.table(name).replace(read_table(self._spark, data_dir, name), _START)

    def superseded(self) -> list[str]:
        """List superseded version directories. Purged rows stay on disk until a retention job deletes these."""
        return [
            version_dir
            for name in USER_COLUMNS
            for version_dir in self.table(name).superseded()
        ]

    def _record(self, batch_name: str) -> CommitLog:
        return CommitLog(
            self._spark, f"{self._path}/purges/{quote(batch_name, safe='')}"
        )

    def banned(self) -> DataFrame:
        """Return the ``user_id`` of accounts banned by any purge, including incomplete purges."""
        logs = (
            self._record(unquote(name))
            for name in files.list_names(self._spark, f"{self._path}/purges")
        )
        ban_list_dirs = [log.folder(_BANNED) for log in logs if _BANNED in log]
        return (
            self._spark.read.schema("user_id long").parquet(*ban_list_dirs).distinct()
        )

    def add(self, table_name: str, df: DataFrame, name: str) -> bool:
        """Append rows that reference no banned user. Return False if ``name`` was already used for this table."""
        if table_name not in USER_COLUMNS or not len(table := self.table(table_name)):
            raise ValueError(f"{self._path} does not hold {table_name}")
        if (batch_name := f"add-{name}") in table:
            return False
        with temporary_snapshots():
            return table.merge(
                reduce(KeySet(self.banned()).drop, USER_COLUMNS[table_name], df),
                batch_name,
            )

    def _purge_table(
        self, name: str, banned_keys: KeySet, batch_name: str
    ) -> DataFrame:
        """Purge and verify a table and return its stats. Skip the write if it is clean or the batch exists."""
        table = self.table(name)
        columns = USER_COLUMNS[name]
        before_df = after_df = table.stored(before=batch_name)
        if banned_count := _count_matching_users(before_df, columns, banned_keys):
            table.replace(reduce(banned_keys.drop, columns, before_df), batch_name)
            after_df = self.table(name).batch(batch_name)
            if remaining_count := _count_matching_users(after_df, columns, banned_keys):
                raise IncompletePurgeError(
                    f"{name} still names {remaining_count} banned users."
                )
        rows_before = before_df.count()
        rows_kept = after_df.count()
        return create_literal_df(
            self._spark,
            [(name, rows_before, rows_before - rows_kept, rows_kept, banned_count)],
            _PURGE_STATS_SCHEMA,
        )

    def purge(self, banned_df: DataFrame, name: str) -> DataFrame:
        """Delete rows that reference a banned ``user_id``. Keep all others, including duplicates and nulls.

        Returns one row per table with ``table_name``, ``rows_before``, ``rows_removed``, ``rows_kept`` and
        ``banned_users`` (the number found). Reusing a name resumes an incomplete purge with its original ban
        list, or returns the saved stats of a completed one. Tables without banned users are never rewritten.
        """
        if missing_tables := [
            table for table in USER_COLUMNS if not len(self.table(table))
        ]:
            raise ValueError(f"{self._path} does not hold {', '.join(missing_tables)}")
        batch_name = f"purge-{name}"
        log = self._record(batch_name)
        banned_ids = banned_df.select(F.col("user_id").cast("long")).dropna()

        def commit_step(step_name: str, compute_result: Callable[[], DataFrame]) -> str:
            log.commit(
                step_name,
                lambda attempt: compute_result().write.parquet(f"{log.root}/{attempt}"),
            )
            return log.folder(step_name)

        with temporary_snapshots():
            banned_keys = KeySet(
                self._spark.read.parquet(commit_step(_BANNED, lambda: banned_ids))
            )
            stats_dirs = [
                commit_step(
                    table, partial(self._purge_table, table, banned_keys, batch_name)
                )
                for table in USER_COLUMNS
            ]
        return self._spark.read.schema(_PURGE_STATS_SCHEMA).parquet(*stats_dirs)


def store_dataset_job(spark: SparkSession, data_dir: str, store_path: str) -> None:
    """Copy the graph, profiles, logs and scores from a dataset directory into tables that can be purged."""
    StoredDataset(spark, store_path).load(data_dir)


def add_rows_job(
    spark: SparkSession, table: str, rows_path: str, store_path: str, name: str
) -> None:
    """Append Parquet rows to a stored dataset table, excluding purged accounts; idempotent per batch name."""
    StoredDataset(spark, store_path).add(table, spark.read.parquet(rows_path), name)


def purge_accounts_job(
    spark: SparkSession, reviews_path: str, store_path: str, name: str
) -> DataFrame:
    """Purge accounts reviewed as bots or farms from a stored dataset; rerun with the same name to resume."""
    reviews = spark.read.schema(SCHEMAS["account_reviews"]).parquet(reviews_path)
    return StoredDataset(spark, store_path).purge(get_banned_accounts(reviews), name)
