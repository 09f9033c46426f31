"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

Each source gets a target word count. All of its documents are first replicated for as many full copies
as fit in the target. The remainder is sampled without replacement: a document with inclusion
probability p and a uniform draw u is ranked by ``(u / (1 - u)) / (p / (1 - p))``, and the cutoff is the
rank where the cumulative word count is closest to the target. Unlike independent draws, this fixes the
sample size, so a source misses its target by at most half of one document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.frames import (
    discard,
    join_columns,
    broadcast_if_small,
    snapshot,
    with_serial_id,
)
from kithgraph.plans.ordering import row_number_by_range, running_agg_by_range
from kithgraph.plans.scratch import Snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLING_KEY = ("doc_id", "source", "size")

# Takes (source, source_size) with one row per source and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def named_weights(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key ``None`` matches the null source."""
    weight = F.lit(float(default))
    for name, value in weights.items():
        weight = F.when(
            F.col("source").eqNullSafe(F.lit(name)), float(value)
        ).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    weight_array = F.lit([float(weight) for weight in weights])

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = row_number_by_range(sources, [], [F.asc_nulls_last("source")], "place")
        return ranked.withColumn(
            "weight", weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
        ).drop("place")

    return assign_weights


def _with_target_sizes(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Add ``target``, each source's weighted share of the budget, redistributing any excess over its cap."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    weighted = sources.filter(weight > 0)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        num_capped, capped_size, uncapped_weight = weighted.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.when(weight > 0, F.least(cap, weight * scale)).otherwise(0.0),
            )
        scale = (budget - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _with_repeat_numbers(
    df: DataFrame, duplicate_keys: Snapshot, *order: Column
) -> DataFrame:
    """Add ``repeat``, the row number within each ``key`` in ``duplicate_keys``, or null for other rows."""
    null_repeat = F.lit(None).cast("long")
    if not duplicate_keys.metrics["count"]:
        return df.withColumn("repeat", null_repeat)
    duplicates, unique = (
        df.join(broadcast_if_small(duplicate_keys), "key", how)
        for how in ("left_semi", "left_anti")
    )
    numbered = row_number_by_range(
        snapshot(with_serial_id(duplicates)).rows, ["key"], [*order, "serial"], "repeat"
    )
    return unique.withColumn("repeat", null_repeat).unionByName(numbered.drop("serial"))


def _pareto_rank(seed: int) -> Column:
    """Return random odds divided by inclusion odds: 0 if inclusion is certain, null if it is impossible."""
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *_SAMPLING_KEY, "repeat"), 12)
        + 0.5
    ) / 2.0**52
    prob = F.col("chance_per_word") * F.col("size")
    return F.when(prob >= 1, 0.0).when(
        prob > 0, (draw / (1 - draw)) / (prob / (1 - prob))
    )


def _source_join_keys() -> list[tuple[Column, Column]]:
    return [(F.col("given.source"), F.col("found.source"))]


def _build_sampling_plan(
    sizes: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_copies: float,
    seed: int,
) -> Snapshot:
    """Return one row per source with its target, number of full copies and cutoff rank for an extra copy."""
    size = F.col("size").cast("double")
    totals = snapshot(
        sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum(size * size).alias("squares")
        )
    )
    quotas = snapshot(
        _with_target_sizes(weight_fn(totals.rows), budget, max_copies)
        .withColumn(
            "whole",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn(
            "remainder", F.col("target") - F.col("whole") * F.col("source_size")
        )
        .withColumn("chance_per_word", F.try_divide("remainder", "squares"))
    )
    with_quotas = join_columns(
        sizes,
        broadcast_if_small(quotas),
        _source_join_keys(),
        ["remainder", "chance_per_word"],
    )
    rank_totals = (
        with_quotas.withColumn("rank", _pareto_rank(seed))
        .filter(F.col("rank").isNotNull())
        .groupBy("source", "remainder", "rank")
        .agg(F.sum("size").alias("words"))
    )
    running = running_agg_by_range(
        rank_totals, ["source"], ["rank"], "words_so_far", F.sum, F.col("words")
    )
    cutoffs = (
        running.filter("words_so_far - words / 2 <= remainder")
        .groupBy("source")
        .agg(F.max("rank").alias("cut"))
    )
    plan = snapshot(join_columns(quotas.rows, cutoffs, _source_join_keys(), ["cut"]))
    discard(totals, quotas)
    return plan


def allocate_copies(
    documents: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times a document is sampled.

    The budget is ``total_share`` times the total size, split across sources by weight and capped at
    ``max_copies`` times each source's size. ``size`` defaults to the word count. The probability of an extra
    copy is proportional to size, so the longest documents always get one and the cutoff falls among shorter ones.

    Null is treated as a separate source, and sources without a positive weight get no copies. Null and
    empty texts have size 0 and never get an extra copy; very long texts are not truncated. Sampling hashes
    the seed, id, source and size, so it is deterministic. Rows with the same sampling key, such as duplicates,
    are numbered and drawn separately. Empty input gives empty output. Other columns are preserved unless an
    added column has the same name. If the sources are few enough to broadcast, only duplicates are shuffled.
    """
    if max_copies < 1 or max_copies != int(max_copies) or total_share < 0:
        raise ValueError(
            "max_copies must be a positive whole number and total_share not negative."
        )
    sized = documents.withColumn(
        "size",
        word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0)),
    )
    key = F.xxhash64(*_SAMPLING_KEY).alias("key")
    sizes = snapshot(sized.select(*_SAMPLING_KEY, key), words=F.sum("size"))
    duplicate_keys = snapshot(
        sizes.rows.groupBy("key").count().filter("count > 1").drop("count")
    )
    budget = total_share * (sizes.metrics["words"] or 0)
    plan = _build_sampling_plan(
        _with_repeat_numbers(sizes.rows, duplicate_keys),
        weight_fn,
        budget,
        max_copies,
        seed,
    )
    discard(sizes)
    nested = sized.select(*_SAMPLING_KEY, key, F.struct("*").alias("row"))
    numbered = _with_repeat_numbers(
        nested, duplicate_keys, F.xxhash64(F.col("row").cast("string"))
    )
    with_plan = join_columns(
        numbered,
        broadcast_if_small(plan),
        _source_join_keys(),
        ["source_size", "target", "whole", "chance_per_word", "cut"],
    )
    copies = F.col("whole") + F.when(_pareto_rank(seed) <= F.col("cut"), 1).otherwise(0)
    new_columns = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "copies": copies,
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return with_plan.select(row.alias("row")).select("row.*")


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its :func:`allocate_copies` count, preserving the original columns."""
    nested = documents.select(
        "doc_id", "source", "text", F.struct("*").alias("document")
    )
    allocated = allocate_copies(nested, weight_fn, total_share, max_copies, seed=seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return allocated.select("document", exploded_copies).select("document.*")
