"""Verify a run's written output against the expected output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators import compare
from kithgraph.plans.scratch import Snapshot
from kithgraph.sources.text import read_result_lines


class VerificationError(AssertionError):
    """Raised when an output does not match the expected one."""


@dataclass(frozen=True)
class VerificationResult:
    """The mismatched ``users`` and the ``unreadable`` lines with no valid user id, with their counts."""

    users: DataFrame
    unreadable: DataFrame
    user_count: int
    unreadable_count: int

    @property
    def passed(self) -> bool:
        """Whether there are no mismatched users and no malformed lines."""
        return not (self.user_count or self.unreadable_count)

    def describe(self) -> str:
        """Return a one-sentence summary of the result."""
        return f"{self.user_count} users disagree and {self.unreadable_count} lines name no user."

    def raise_if_failed(self) -> None:
        """Raise :class:`VerificationError` unless the check passed."""
        if not self.passed:
            raise VerificationError(self.describe())


def _verify(
    spark: SparkSession,
    actual_path: str,
    expected_path: str,
    compare_lines: Callable[[DataFrame, DataFrame], DataFrame],
) -> VerificationResult:
    actual = read_result_lines(spark, actual_path).withColumn("side", F.lit("actual"))
    expected = read_result_lines(spark, expected_path).withColumn(
        "side", F.lit("expected")
    )
    mismatches = Snapshot(compare_lines(actual, expected), count=F.count("*"))
    malformed = Snapshot(
        compare.find_malformed_lines(actual.unionByName(expected)), count=F.count("*")
    )
    return VerificationResult(
        mismatches.rows,
        malformed.rows,
        mismatches.metrics["count"],
        malformed.metrics["count"],
    )


def verify_rank_files(
    spark: SparkSession,
    actual_path: str,
    expected_path: str,
    tolerance: float = compare.RANK_TOLERANCE,
) -> VerificationResult:
    """Compare two files or directories of ``user rank`` lines, allowing ranks to differ by ``tolerance``."""
    return _verify(
        spark,
        actual_path,
        expected_path,
        partial(compare.compare_rank_lines, tolerance=tolerance),
    )


def verify_recommendation_files(
    spark: SparkSession, actual_path: str, expected_path: str
) -> VerificationResult:
    """Compare two files or directories of recommendations, requiring lines to match exactly."""
    return _verify(
        spark, actual_path, expected_path, compare.compare_recommendation_lines
    )
