"""Shuffling numeric data as compressed columns is lossless and reduces shuffle size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kithgraph.plans import parcels
from tests.support import assert_rows


def test_array_codec_round_trip_is_bit_exact():
    encode, decode = parcels.make_array_codec()
    doubles = np.r_[np.random.default_rng(1).random(2_997), np.nan, -0.0, np.inf]
    matrix = doubles.reshape(-1, 3)
    arrays = [
        doubles,
        matrix,
        matrix.T,
        doubles[::2],
        doubles > 0.5,
        np.arange(-999, 999),
        np.tile(doubles[:9], 99),
    ]
    arrays += [np.empty((0, 3)), np.arange(3)]
    for original, decoded in zip(arrays, decode(encode(arrays)), strict=True):
        assert (original.shape, original.dtype, original.tobytes()) == (
            decoded.shape,
            decoded.dtype,
            decoded.tobytes(),
        )
        assert decoded.flags.writeable


def test_packed_rows_round_trip_with_multiple_batches_per_task(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_PER_BUNDLE", 1)
    key_expr = F.expr(
        f"CASE id WHEN 0 THEN {-(2**63)}L WHEN 3 THEN {2**63 - 1}L ELSE id % 1000 END"
    )
    df = spark.range(25_000, numPartitions=2).select(
        key_expr.alias("key"), (F.col("id") / 7).alias("value")
    )
    packed_df = parcels.pack_rows(
        df.withColumn("block", F.pmod("key", F.lit(3)).cast("int")), "key"
    )
    unpack = parcels.make_row_unpacker("key")
    assert packed_df.count() == 12
    actual = parcels.group_by_block(packed_df, 3).applyInArrow(
        lambda table: pa.table(unpack(table)), df.schema
    )
    assert_rows(actual, df.collect())
