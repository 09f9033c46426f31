"""Numeric column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null. Spark orders NaN above infinity, so the check also covers NaN."""
    return F.when(F.abs(value) < math.inf, value)


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(add, columns)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def power_of_two_floor(count: Column) -> Column:
    """Round ``count`` down to a power of two, returning 0 for 0."""
    exponent = F.length(F.bin(count)) - 1
    return F.when(
        count > 0, F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
    ).otherwise(0)


def set_fingerprint(element: Column | str) -> Column:
    """Aggregate a set into an order-independent 128-bit hash without collecting its elements.

    Elements must be distinct within each group.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), element)).alias(half)
        for half in ("high", "low")
    )
    return F.struct(*hashes)
