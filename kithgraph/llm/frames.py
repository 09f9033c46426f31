"""DataFrame helpers shared by the operators: snapshots, row keys and size-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyarrow import Table
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.plans.scratch import Snapshot

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_ROWS = 200_000

# Key columns that identify rows even if ids are null or duplicated. Exact duplicates share a key.
ROW_KEY = ["id_hash", "text_hash"]
ROW_KEY_SCHEMA = "id_hash long, text_hash long"


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query run in this context as soon as it finishes.

    Otherwise Spark keeps those files until the application's next garbage collection, and over a
    few steps they can grow to several times the corpus size.
    """
    previous = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous)


def snapshot(df: DataFrame, /, **metrics: Column) -> Snapshot:
    """Materialise ``df`` as a :class:`Snapshot` with a row count metric, and clean up its shuffle files."""
    with prompt_shuffle_cleanup(df.sparkSession):
        return Snapshot(df, count=F.count("*"), **metrics)


def discard(*snapshots: Snapshot) -> None:
    """Release snapshots that will not be read again."""
    for snap in snapshots:
        snap.discard()


def broadcast_if_small(snap: Snapshot) -> DataFrame:
    """Return the snapshot's DataFrame, with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows.

    Rows are assumed to be narrow. Larger snapshots are shuffled, and adaptive query execution can split
    skewed join keys because the snapshot is a plain scan.
    """
    return (
        F.broadcast(snap.rows) if snap.metrics["count"] <= BROADCAST_ROWS else snap.rows
    )


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a documents table."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def with_serial_id(df: DataFrame) -> DataFrame:
    """Add ``serial``, a tiebreaker that lets a sort spread equal rows across tasks. It is stable only once written."""
    return df.withColumn("serial", F.monotonically_increasing_id())


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name)


def quote_identifier(name: str) -> str:
    """Quote a column name so it is safe to select even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_columns(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[tuple[Column, Column]],
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``columns`` from ``lookup`` onto ``df``, replacing any columns with the same names.

    ``on`` pairs an expression over ``given.<name>`` (``df``) with one over ``found.<name>`` (``lookup``).
    The join is null-safe.
    """
    replaced = {name.lower() for name in columns}
    retained_cols = [
        f"given.{quote_identifier(name)}"
        for name in df.columns
        if name.lower() not in replaced
    ]
    joined = df.alias("given").join(
        lookup.alias("found"), [left.eqNullSafe(right) for left, right in on], how
    )
    return joined.select(*retained_cols, *(f"found.{name}" for name in columns))


def join_by_row_key(
    documents: DataFrame, lookup: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply :func:`join_columns` with a lookup table that has at most one row per ``ROW_KEY``.

    Such a table grows with the corpus, so it is never broadcast. A trial on a small corpus therefore
    uses the same query plan as the full run and reflects its costs.
    """
    on = [
        (F.xxhash64("given.doc_id"), F.col("found.id_hash")),
        (F.xxhash64("given.text"), F.col("found.text_hash")),
    ]
    return join_columns(documents, lookup.hint("merge"), on, columns, how)


def slice_count(row_count: Column, rows_per_slice: int) -> Column:
    """Return the number of slices needed for ``row_count`` rows, with a minimum of one."""
    return F.greatest(F.ceil(row_count / rows_per_slice), F.lit(1))


def explode_slices(count: Column | int) -> Column:
    """Return a generator column that replicates a row across slices 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count).cast("long") - 1))


def hash_slice(count: Column | int, *key: Column | str) -> Column:
    """Assign a row to one of ``count`` slices by hashing ``key``, which is deterministic across retries."""
    return F.pmod(F.xxhash64(*key), F.lit(count).cast("long"))


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[Table, Table], Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``func`` to each group. The sides may derive from the same DataFrame."""
    left_groups, right_groups = (
        side.toDF(*side.columns).groupBy(*keys) for side in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda lhs, rhs: func(lhs, rhs), schema
    )
