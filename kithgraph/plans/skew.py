"""Salted joins for skewed keys that have too many rows for one task.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. That
excludes joins on cached edges or freshly aggregated lookups, which make up most graph joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kithgraph.plans.scratch import Snapshot, materialize

SALT_COLUMN = "_salt"
ROWS_PER_PARTITION = 1_000_000
ROWS_PER_SORT = 500_000
MIN_HOT_ROWS = 2_000
BROADCAST_KEYS = 1_000_000

# Salts are hash-partitioned, so use several per partition to even out collisions.
SALTS_PER_PARTITION = 4

# An aggregate function that can also merge its own partial results: sum, min or max.
AggregateFn = Callable[[Column | str], Column]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for ``row_count`` rows, capped at the session's shuffle partitions."""
    target = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_PARTITION)
    )
    return min(get_shuffle_partitions(spark), target)


def bounded_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that bounds the rows per task, for stages that run several sorts.

    Unlike :func:`choose_partition_count`, this can exceed the session's shuffle partitions.
    """
    return max(
        choose_partition_count(spark, row_count), math.ceil(row_count / ROWS_PER_SORT)
    )


def hot_key_threshold(row_count: int, partitions: int) -> int:
    """Return the maximum number of rows a key can have without being salted."""
    return max(row_count // partitions, MIN_HOT_ROWS)


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that have more rows than the table's average partition.

    By definition, hot keys cannot outnumber partitions, so they fit in a literal list.
    Keys are stored as hashes; a collision only salts an extra key and does not affect results.
    """

    hashes: tuple[int, ...]
    partitions: int

    @classmethod
    def find(cls, rows: DataFrame, *key: str) -> HotKeys:
        """Detect hot keys by counting rows per key with map-side aggregation."""
        spark = rows.sparkSession
        counts = rows.select(F.xxhash64(*key).alias("hash")).rollup("hash").count()
        top_counts = counts.orderBy(F.desc("count")).take(
            get_shuffle_partitions(spark) + 1
        )
        row_count = top_counts[0]["count"] if top_counts else 0
        partitions = choose_partition_count(spark, row_count)
        threshold = hot_key_threshold(row_count, partitions)
        hot_hashes = (
            row["hash"]
            for row in top_counts
            if row["hash"] is not None and row["count"] > threshold
        )
        return cls(tuple(hot_hashes), partitions)

    @classmethod
    def of_counts(cls, counts: DataFrame, key: str, partitions: int) -> HotKeys:
        """Detect hot keys from precomputed row counts with ``key`` and ``count`` columns."""
        threshold = hot_key_threshold(
            counts.agg(F.sum("count")).first()[0] or 0, partitions
        )
        hot_hashes = counts.filter(F.col("count") > threshold).select(F.xxhash64(key))
        return cls(tuple(row[0] for row in hot_hashes.collect()), partitions)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def _salts(self) -> int:
        return self.partitions * SALTS_PER_PARTITION

    def holds(self, *key: Column | str) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return F.xxhash64(*key).isin(*self.hashes)

    def scatter(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across all partitions.

        The salt is a hash of the row, so it is deterministic across task retries.
        """
        if not self:
            return rows
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(self._salts)).cast("int")
        return rows.withColumn(SALT_COLUMN, F.when(self.holds(key), salt).otherwise(0))

    def replicate(
        self, lookup: DataFrame, key: str, salted_rows: DataFrame
    ) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value.

        Hashes depend on the data type, so integer keys are cast to their type in ``salted_rows`` before hashing.
        """
        if not self:
            return lookup
        key_type = salted_rows.schema[key].dataType
        is_hot = self.holds(
            F.col(key).try_cast(key_type) if isinstance(key_type, IntegralType) else key
        )
        max_salt = F.when(is_hot, self._salts - 1).otherwise(0)
        return lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def per_key(
        self, rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply aggregations and windows that all group by ``key``, shuffling non-skewed rows only once.

        Most keys have too few rows per task to benefit from partial aggregation, and a partial result can be much
        wider than its input row, so their rows are repartitioned first. Hot keys use map-side aggregation.
        """
        if not self:
            return aggregate(rows.repartition(self.partitions, key))
        non_skewed_rows = rows.filter(~self.holds(key)).repartition(
            self.partitions, key
        )
        return aggregate(non_skewed_rows).unionByName(
            aggregate(rows.filter(self.holds(key)))
        )

    def salted(self, on: Sequence[str]) -> list[str]:
        """Return the join keys, including the salt column if there are hot keys."""
        return [*on, SALT_COLUMN] if self else list(on)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join skewed rows to a lookup table that has few rows per key.

        Only the first column of ``on`` is checked for hot keys. Lookup rows may be replicated,
        so ``how`` must be an inner, left, semi or anti join. The columns of ``rows`` come first.
        """
        on = [on] if isinstance(on, str) else on
        salted_rows = self.scatter(rows, on[0])
        joined = salted_rows.join(
            self.replicate(lookup, on[0], salted_rows), self.salted(on), how
        )
        return joined.select(
            *rows.columns,
            *(name for name in joined.columns if name not in salted_rows.columns),
        )


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run :meth:`HotKeys.join`. ``rows`` is scanned twice, so it should be cheap to read."""
    return HotKeys.find(rows, on if isinstance(on, str) else on[0]).join(
        rows, lookup, on, how
    )


class KeySet:
    """A set of distinct keys, made up of ID columns, for filtering other tables.

    The keys are counted up front. Up to a million are broadcast to avoid shuffling the table being
    filtered; larger sets use a salted join. For semi joins, a fixed-size Bloom filter removes
    most non-matching rows before the salted join.
    """

    def __init__(self, keys: DataFrame):
        snapshot = Snapshot(keys.distinct(), count=F.count("*"))
        self.rows = snapshot.rows
        self._count = snapshot.metrics["count"]

    def _filter(self, rows: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
        keys = self.rows.toDF(*columns)
        if self._count > BROADCAST_KEYS:
            return skew_join(rows, keys, columns, how)
        return rows.join(F.broadcast(keys), list(columns), how).select(*rows.columns)

    def _likely(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Apply a broadcast Bloom filter, which allows false positives. Each key sets two bits in one word."""

        def get_word_and_mask(key_columns: Sequence[str]) -> tuple[Column, Column]:
            key_hash = F.xxhash64(
                *(F.col(name).try_cast("long") for name in key_columns)
            )
            shifts = (
                F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
                for offset in (0, 6)
            )
            first_bit, second_bit = (
                F.call_function("shiftleft", F.lit(1).cast("long"), shift)
                for shift in shifts
            )
            return F.shiftrightunsigned(key_hash, 12) % max(
                BROADCAST_KEYS, 1
            ), first_bit.bitwiseOR(second_bit)

        word_index, mask = get_word_and_mask(self.rows.columns)
        bloom_filter = materialize(
            self.rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        word_index, mask = get_word_and_mask(columns)
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def keep(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns`` match a key in the set (semi join)."""
        candidates = (
            self._likely(rows, columns) if self._count > BROADCAST_KEYS else rows
        )
        return self._filter(candidates, columns, "left_semi")

    def drop(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns`` match no key in the set (anti join), including rows with null keys."""
        return self._filter(rows, columns, "left_anti")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, using a :class:`KeySet`."""
    return KeySet(keys).keep(rows, *keys.columns)


def with_group_totals(
    users: DataFrame, group_key: str, **totals: tuple[AggregateFn, Column | str]
) -> DataFrame:
    """Add per-group sums, minima or maxima to a user table, equivalent to a window over ``group_key``.

    Pass each aggregate as ``name=(F.sum, column)``. Groups are salted by ``user_id``; the window runs
    only over the partial aggregates, and the result is joined back on the group key and salt.
    """
    num_salts = get_shuffle_partitions(users.sparkSession) * SALTS_PER_PARTITION
    salted = users.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64("user_id"), F.lit(num_salts))
    )
    partial = salted.groupBy(group_key, SALT_COLUMN).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    window = Window.partitionBy(group_key)
    group_totals = partial.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(group_totals, [group_key, SALT_COLUMN]).drop(SALT_COLUMN)
