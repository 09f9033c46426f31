"""Ranking and running aggregates over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import AggregateFn, HotKeys

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame, order: SortOrder, n: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1.

    Each task emits only its local top ``n`` rows, and the window runs only on the final result.
    """
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark plans a ``WindowGroupLimit`` before the shuffle, so each task emits at most ``n`` rows
    per group regardless of group size. This applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    ranked = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col(output_col) <= n)


def running_agg_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    output_col: str,
    agg_fn: AggregateFn,
    value: Column,
    frame_end: int = 0,
) -> DataFrame:
    """Add a running aggregate for groups of any size, ending at offset ``frame_end`` from the current row.

    Each group is range-partitioned, and each partition is seeded with the aggregate of the preceding ones.
    The partitions are materialized first because Spark resamples range boundaries in every job.
    """
    partitioned = df.repartitionByRange(*group_cols, *order).withColumns(
        {"_range": F.spark_partition_id(), "_value": value}
    )
    snapshot = Snapshot(partitioned, last_range=F.max("_range"))
    materialized = snapshot.rows
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = materialized.groupBy(*group_cols, "_range").agg(
        agg_fn("_value").alias("_value")
    )
    prefix_totals = range_totals.withColumns(
        {"_value": agg_fn("_value").over(preceding_ranges), "_carried": F.lit(True)}
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(
        F.desc("_carried"), *order
    )
    return (
        materialized.unionByName(prefix_totals, allowMissingColumns=True)
        .repartitionById((snapshot.metrics["last_range"] or 0) + 1, "_range")
        .withColumn(
            output_col,
            agg_fn("_value").over(
                range_window.rowsBetween(Window.unboundedPreceding, frame_end)
            ),
        )
        .filter(F.col("_carried").isNull())
        .select(*df.columns, output_col)
    )


def running_agg_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    hot_keys: HotKeys,
    output_col: str,
    agg_fn: AggregateFn,
    value: Column,
    with_current: bool = True,
) -> DataFrame:
    """Add a running sum, minimum or maximum of ``value`` per group.

    Groups with hot keys are range-partitioned to avoid skew. All others use a regular window.
    """
    frame_end = Window.currentRow if with_current else -1
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    if not hot_keys:
        return df.withColumn(output_col, agg_fn(value).over(window))
    non_skewed = df.filter(~hot_keys.holds(*group_cols)).withColumn(
        output_col, agg_fn(value).over(window)
    )
    return non_skewed.unionByName(
        running_agg_by_range(
            df.filter(hot_keys.holds(*group_cols)),
            group_cols,
            order,
            output_col,
            agg_fn,
            value,
            frame_end,
        )
    )


def row_number_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    hot_keys: HotKeys,
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1. Use when the hot keys are known."""
    return running_agg_by_group(
        df, group_cols, order, hot_keys, output_col, F.sum, F.lit(1)
    )


def row_number_by_range(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Use when any group may be large or there is only one."""
    return running_agg_by_range(df, group_cols, order, output_col, F.sum, F.lit(1))
