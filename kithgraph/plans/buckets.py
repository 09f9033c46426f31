"""Tables hash-partitioned by key into bucket directories, for key lookups without a full scan."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import filter_by_keys
from kithgraph.sources import files

BUCKET_COLUMN = "bucket"
ROWS_PER_BUCKET = 250_000

SLOT_COLUMN = "slot"
PAGE_ROWS = 2_000

# Read whole buckets if the keys span more than MAX_SLOTS slots, or more than DENSE_SHARE of their buckets' slots.
MAX_SLOTS = 1_000_000
DENSE_SHARE = 0.5


def bucket_for_key(key: Sequence[str], num_buckets: int) -> Column:
    """Return the hash bucket for a key made of id columns."""
    return F.pmod(
        F.xxhash64(*(F.col(name).cast("long") for name in key)), F.lit(num_buckets)
    ).cast("int")


def repartition_by_bucket(
    df: DataFrame, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add ``BUCKET_COLUMN``, then rebalance and sort for a partitioned write. Skewed buckets span several tasks."""
    return (
        df.withColumn(BUCKET_COLUMN, bucket_for_key(key, num_buckets))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN, *key)
    )


def collect_key_buckets(keys: DataFrame, num_buckets: int) -> list[int]:
    """Collect the distinct bucket ids of ``keys``. At most ``num_buckets`` values reach the driver."""
    return [
        row[0]
        for row in keys.select(bucket_for_key(keys.columns, num_buckets))
        .distinct()
        .collect()
    ]


def _slot_for_key(key: Sequence[str], num_slots: int) -> Column:
    return F.pmod(F.hash(*(F.col(name).cast("long") for name in key)), F.lit(num_slots))


def write_slotted(
    df: DataFrame, key: Sequence[str], path: str, num_buckets: int, num_slots: int
) -> None:
    """Write Parquet partitioned by bucket and sorted by slot (a second key hash), so each slot has its own pages."""
    bucketed = df.withColumns(
        {
            BUCKET_COLUMN: bucket_for_key(key, num_buckets),
            SLOT_COLUMN: _slot_for_key(key, num_slots),
        }
    )
    writer = (
        bucketed.hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN, SLOT_COLUMN, *key)
        .write.partitionBy(BUCKET_COLUMN)
    )
    writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
        f"{path}/{num_buckets}x{num_slots}"
    )


def _buckets_by_slot(
    keys: DataFrame, num_buckets: int, num_slots: int
) -> dict[int | None, list[int]]:
    """Map each slot to the buckets that must be read for ``keys``. A slot of ``None`` means all slots."""
    if num_slots > 1:
        location_cols = (
            bucket_for_key(keys.columns, num_buckets).alias(BUCKET_COLUMN),
            _slot_for_key(keys.columns, num_slots).alias(SLOT_COLUMN),
        )
        locations = keys.select(*location_cols).distinct()
        matched_slot_count, matched_bucket_count = locations.agg(
            F.count("*"), F.count_distinct(BUCKET_COLUMN)
        ).first()
        if matched_slot_count <= min(
            MAX_SLOTS, DENSE_SHARE * num_slots * matched_bucket_count
        ):
            return dict(
                locations.groupBy(SLOT_COLUMN)
                .agg(F.collect_list(BUCKET_COLUMN))
                .collect()
            )
    return {None: collect_key_buckets(keys, num_buckets)}


def scan_slots(path: str, schema: StructType, keys: DataFrame) -> Iterator[DataFrame]:
    """Yield pruned scans of :func:`write_slotted` output with all rows for ``keys`` and few other rows.

    Parquet skips pages for a single-value filter but not for a long IN list, so each slot gets its
    own scan over the buckets in which it is needed.
    """
    spark = keys.sparkSession
    (layout,) = files.list_names(spark, path)
    num_buckets, _, num_slots = layout.partition("x")
    existing_dirs = set(files.list_names(spark, f"{path}/{layout}"))
    for slot, bucket_ids in _buckets_by_slot(
        keys, int(num_buckets), int(num_slots or 1)
    ).items():
        if bucket_dirs := existing_dirs.intersection(
            f"{BUCKET_COLUMN}={bucket}" for bucket in bucket_ids
        ):
            reader = spark.read.schema(f"{schema.toDDL()}, {SLOT_COLUMN} int").option(
                "recursiveFileLookup", "true"
            )
            df = reader.parquet(*(f"{path}/{layout}/{name}" for name in bucket_dirs))
            yield (df if slot is None else df.filter(F.col(SLOT_COLUMN) == slot)).drop(
                SLOT_COLUMN
            )


class UserIndexedSnapshot:
    """A snapshot of ``count`` rows, bucketed by ``user_id`` for efficient lookups of a few users."""

    def __init__(self, df: DataFrame, count: int):
        self._buckets = max(math.ceil(count / ROWS_PER_BUCKET), 1)
        self._snapshot = Snapshot(
            repartition_by_bucket(df, ["user_id"], self._buckets), BUCKET_COLUMN
        )

    def rows_of(self, users: DataFrame) -> DataFrame:
        """Return the rows whose ``user_id`` is in ``users``, reading only the matching buckets."""
        user_ids = users.select("user_id")
        pruned = self._snapshot.rows.filter(
            F.col(BUCKET_COLUMN).isin(collect_key_buckets(user_ids, self._buckets))
        )
        return filter_by_keys(pruned.drop(BUCKET_COLUMN), user_ids)

    def discard(self) -> None:
        """Remove the snapshot."""
        self._snapshot.discard()
