"""Rank ids within each group using compressed bitmaps instead of sorting the rows.

Each id maps to one bit of a 64-bit word, and only words with a set bit are stored. Each task builds
the words for its own rows, and the shuffle merges them with bitwise OR. The words are indexed by a
rank directory of popcounts, in which each level sums blocks of the level below. The rank of an id is
the directory's prefix count for its word, plus the popcount of the lower bits in that word.

No task processes more than one block of a group, so groups can be arbitrarily large.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm.frames import discard, broadcast_if_small, snapshot
from kithgraph.plans.ordering import row_number_by_range

BLOCK_BITS = 12

# Sentinel word index for null ids; sorts before the word index of any non-null id.
_NULL_WORD = -(1 << 63)
_WORD_KEY = ["group", "word"]


class RankResult(NamedTuple):
    """Rows with their ``position``, and whether any id is null or duplicated within its group."""

    rows: DataFrame
    has_ties: bool


def _with_prefix_counts(entries: DataFrame, span: int) -> DataFrame:
    """Add the exclusive prefix sum ``before`` to ``(group, word, count)``; id words are at most ``span`` apart."""
    is_top_level = span < 1 << BLOCK_BITS
    with_block = entries.withColumn(
        "block", F.lit(0) if is_top_level else F.shiftright("word", BLOCK_BITS)
    )
    block_window = Window.partitionBy("group", "block").orderBy("word")
    prefix_counts = with_block.withColumn(
        "before", F.sum("count").over(block_window) - F.col("count")
    )
    if is_top_level:
        return prefix_counts.drop("block")
    totals = snapshot(
        with_block.groupBy("group", F.col("block").alias("word")).agg(
            F.sum("count").alias("count")
        )
    )
    offsets = _with_prefix_counts(totals.rows, span >> BLOCK_BITS).selectExpr(
        "group", "word AS block", "before AS base"
    )
    joined = prefix_counts.join(offsets, ["group", "block"])
    return joined.withColumn("before", F.col("before") + F.col("base")).drop(
        "block", "base"
    )


def rank_ids(df: DataFrame, id_column: str, *tie_break: str) -> RankResult:
    """Add ``position``, the zero-based rank by ascending id within each value of the ``group`` column.

    ``df`` is scanned twice, and ``group`` must not be null. A bitmap cannot represent null or duplicate
    ids, so the directory counts them in their word's ``surplus``, and only the rows of those words are
    ranked by sorting: nulls first, and equal ids by ``tie_break``.
    """
    row_id = F.col(id_column).cast("long")
    keyed = df.withColumns(
        {
            "word": F.coalesce(F.shiftright(row_id, 6), F.lit(_NULL_WORD)),
            "bit": row_id.bitwiseAND(63).cast("int"),
        }
    )
    bitmaps = keyed.groupBy(*_WORD_KEY).agg(
        F.expr("coalesce(bit_or(shiftleft(1L, bit)), 0) AS bits"),
        F.count("*").alias("rows"),
    )
    nonempty_word = F.when(F.col("bits") != 0, F.col("word"))
    words = snapshot(
        bitmaps.select(
            *_WORD_KEY, "bits", (F.col("rows") - F.bit_count("bits")).alias("surplus")
        ),
        span=F.max(nonempty_word) - F.min(nonempty_word),
        surplus=F.sum("surplus"),
    )
    counts = words.rows.withColumn("count", F.bit_count("bits") + F.col("surplus"))
    directory = broadcast_if_small(
        snapshot(_with_prefix_counts(counts, words.metrics["span"] or 0))
    )
    discard(words)

    position = F.expr("before + bit_count(bits & ~shiftleft(-1L, bit)) AS position")
    ranked = keyed.join(directory.filter("surplus = 0"), _WORD_KEY).select(
        *df.columns, position
    )
    if not words.metrics["surplus"]:
        return RankResult(ranked, False)
    fallback = row_number_by_range(
        keyed.join(directory.filter("surplus > 0"), _WORD_KEY),
        _WORD_KEY,
        [row_id, *tie_break],
        "place",
    )
    return RankResult(
        ranked.union(fallback.select(*df.columns, F.expr("before + place - 1"))), True
    )
