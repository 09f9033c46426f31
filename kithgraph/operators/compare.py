"""Compare two result sets by key, for regression checks on outputs of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from kithgraph.functions.numbers import finite_or_null
from kithgraph.functions.parsing import is_blank, parse_id, parse_number, spaced_fields

RANK_TOLERANCE = 1e-5
SIDES = ("expected", "actual")


def find_mismatches(
    actual: DataFrame,
    expected: DataFrame,
    key: Sequence[str],
    values_match: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the mismatched keys between two DataFrames with ``key`` columns and a ``value`` column.

    ``verdict`` is the first of ``missing``, ``extra``, ``repeated`` and ``differs`` that applies.
    The result includes each side's row count, and its value if it has exactly one row. Both sides are
    unioned and aggregated once, so heavily duplicated keys are reduced before the shuffle.
    """
    combined = actual.withColumn("side", F.lit("actual")).unionByName(
        expected.withColumn("side", F.lit("expected"))
    )
    agg_exprs = []
    for side in SIDES:
        is_side = F.col("side") == side
        single_value = F.when(
            F.count_if(is_side) == 1, F.max(F.when(is_side, F.col("value")))
        )
        agg_exprs += [
            F.count_if(is_side).alias(f"{side}_rows"),
            single_value.alias(f"{side}_value"),
        ]
    verdict = (
        F.when(F.col("actual_rows") == 0, "missing")
        .when(F.col("expected_rows") == 0, "extra")
        .when(F.greatest("actual_rows", "expected_rows") > 1, "repeated")
        .when(
            ~F.coalesce(
                values_match(F.col("actual_value"), F.col("expected_value")),
                F.lit(False),
            ),
            "differs",
        )
    )
    mismatches = (
        combined.groupBy(*key)
        .agg(*agg_exprs)
        .withColumn("verdict", verdict)
        .filter("verdict IS NOT NULL")
    )
    return mismatches.select(
        *key,
        "verdict",
        "expected_rows",
        "actual_rows",
        "expected_value",
        "actual_value",
    )


def compare_results(
    actual: DataFrame, expected: DataFrame, key: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return ``(*key, verdict)`` for each mismatch between two result tables.

    Fractional columns may differ by up to ``tolerance``; all others must be equal. Comparison is null-safe.
    """
    value_fields = [field for field in expected.schema if field.name not in key]

    def values_match(actual_value: Column, expected_value: Column) -> Column:
        all_match = F.lit(True)
        for field in value_fields:
            left = actual_value[field.name]
            right = expected_value[field.name]
            is_close = (
                F.abs(left - right) <= tolerance
                if isinstance(field.dataType, FractionalType)
                else F.lit(False)
            )
            all_match &= left.eqNullSafe(right) | is_close
        return all_match

    value = F.struct(*(field.name for field in value_fields)).alias("value")
    return find_mismatches(
        actual.select(*key, value), expected.select(*key, value), key, values_match
    ).select(*key, "verdict")


def _parse_line_user_id() -> Column:
    return parse_id(spaced_fields(F.col("raw_line"), 1)[0])


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank result lines that do not start with a user id."""
    return lines.filter(~is_blank(F.col("raw_line")) & _parse_line_user_id().isNull())


def _compare_lines(
    actual: DataFrame,
    expected: DataFrame,
    value: Column,
    values_match: Callable[[Column, Column], Column],
) -> DataFrame:
    keyed_dfs = (
        lines.select(
            _parse_line_user_id().alias("user_id"), value.alias("value")
        ).filter("user_id IS NOT NULL")
        for lines in (actual, expected)
    )
    mismatches = find_mismatches(*keyed_dfs, ["user_id"], values_match)
    return mismatches.toDF(
        "user_id",
        "verdict",
        "expected_lines",
        "actual_lines",
        "expected_line",
        "actual_line",
    )


def compare_rank_lines(
    actual: DataFrame, expected: DataFrame, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Return ``(user_id, verdict, expected_lines, actual_lines)`` per mismatch between two ``raw_line`` tables.

    Ranks match if both are finite numbers that differ by at most ``tolerance``.
    """
    rank = finite_or_null(parse_number(spaced_fields(F.col("raw_line"), 2)[1]))
    mismatches = _compare_lines(
        actual, expected, rank, lambda left, right: F.abs(left - right) <= tolerance
    )
    return mismatches.drop("expected_line", "actual_line")


def compare_recommendation_lines(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare like :func:`compare_rank_lines`, but require identical lines and include them in the result."""
    return _compare_lines(
        actual, expected, F.col("raw_line"), lambda left, right: left == right
    )
