"""Helpers for building small tables from literals and column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a plan literal. Unlike ``createDataFrame``, this starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [F.struct(*map(F.lit, row)).cast(schema.toNullable()) for row in rows]
    records_array = F.array(*records).cast(ArrayType(schema.toNullable()))
    return spark.range(1, numPartitions=1).select(F.inline(records_array))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one row per record of named expressions."""
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
