"""Exact Jaccard self-joins over users' followers or followees.

Identical sets are deduplicated first. Candidate pairs are then generated only from each set's least
frequent members, using the prefix, length and position filters of Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection" (2008). The filters produce no false negatives. Frequent members
sort last in every set, which avoids pairing all the sets that contain them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.numbers import power_of_two_floor, set_fingerprint
from kithgraph.operators.graph import Graph
from kithgraph.plans.ordering import row_number_by_group
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys, skew_join, with_group_totals

CHUNK_MEMBERS = 2_048


def _min_overlap(ratio: Fraction, size: Column, min_shared: int) -> Column:
    """Compute ``max(ceil(ratio * size), min_shared)`` in integer arithmetic so rounding cannot truncate a prefix."""
    rounded_up = F.call_function(
        "div", size * ratio.numerator + ratio.denominator - 1, F.lit(ratio.denominator)
    )
    return F.greatest(rounded_up, F.lit(min_shared))


def _generate_candidate_pairs(
    graph: Graph, members: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return ``(small, small_size, large, large_size)`` for the pairs of sets that pass all filters."""
    ordered = row_number_by_group(
        members, ["user_id"], ["popularity", "member"], graph.hot, "position"
    )
    suffix_length = F.col("size") - F.col("position") + 1
    prefixes = materialize(
        ordered.filter(
            (F.col("popularity") > 1)
            & (suffix_length >= _min_overlap(threshold, F.col("size"), min_shared))
        ).select("member", "user_id", "size", suffix_length.alias("rest"))
    )
    overlap_ratio = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        F.col("rest") >= _min_overlap(2 * overlap_ratio, F.col("size"), min_shared)
    )
    matches = graph.hot.join(
        prefixes.toDF("member", "large", "large_size", "large_rest"),
        index_prefixes.toDF("member", "small", "small_size", "small_rest"),
        "member",
    )
    required_overlap = _min_overlap(
        overlap_ratio, F.col("small_size") + F.col("large_size"), min_shared
    )
    return (
        matches.filter(
            F.expr("(small_size, small) < (large_size, large)")
            & (F.least("small_rest", "large_rest") >= required_overlap)
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _count_shared(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``shared``, the exact size of each candidate pair's intersection.

    Sets are hash-partitioned into chunks of bounded size. Chunk counts are powers of two, so each chunk
    of the larger set can overlap with only one chunk of the smaller set.
    """

    def chunk_count(size_col: str) -> Column:
        return power_of_two_floor(F.ceil(F.col(size_col) / CHUNK_MEMBERS))

    chunks = materialize(
        members.groupBy(
            "user_id", F.pmod(F.xxhash64("member"), chunk_count("size")).alias("chunk")
        ).agg(F.collect_list("member").alias("members"))
    )
    chunk_pairs = materialize(
        candidates.withColumn(
            "large_chunk",
            F.explode(F.sequence(F.lit(0), chunk_count("large_size") - 1)),
        ).withColumn("small_chunk", F.col("large_chunk") % chunk_count("small_size"))
    )
    joined = chunk_pairs
    for side in ("small", "large"):
        lookup = chunks.toDF(side, f"{side}_chunk", f"{side}_members")
        joined = HotKeys.find(chunk_pairs, side).join(
            joined, lookup, [side, f"{side}_chunk"]
        )
    intersection_size = F.sum(
        F.size(F.array_intersect("small_members", "large_members"))
    )
    return joined.groupBy(*candidates.columns).agg(intersection_size.alias("shared"))


def _find_similar_sets(
    graph: Graph,
    key_col: str,
    member_col: str,
    threshold: float,
    min_shared: int,
    min_size: int,
) -> DataFrame:
    """Return ``(user_a, user_b, shared, similarity)`` for similar ``member_col`` sets, grouped by ``key_col``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    exact_threshold = Fraction(str(threshold))
    edges = graph.edges.select(
        F.col(key_col).alias("user_id"), F.col(member_col).alias("member")
    )
    sets = edges.groupBy("user_id").agg(
        F.count("*").alias("size"), set_fingerprint("member").alias("content")
    )
    eligible = sets.filter(F.col("size") >= max(min_size, min_shared))
    canonical_map = materialize(
        with_group_totals(eligible, "content", original=(F.min, "user_id")).drop(
            "content"
        )
    )
    canonical_sets = canonical_map.filter(F.col("user_id") == F.col("original")).select(
        "user_id", "size"
    )
    popularity = graph.degrees.select(
        "user_id", F.col(f"{key_col}s").alias("popularity")
    )
    members = materialize(
        graph.attach(
            graph.attach(edges, "user_id", canonical_sets), "member", popularity
        )
    )

    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    similar_pairs = (
        _count_shared(
            _generate_candidate_pairs(graph, members, exact_threshold, min_shared),
            members,
        )
        .filter(
            F.col("shared") >= _min_overlap(exact_threshold, union_size, min_shared)
        )
        .select(
            "small",
            "large",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )
    duplicate_sets = (
        canonical_map.filter(F.col("user_id") != F.col("original"))
        .select("original", "size")
        .distinct()
    )
    identical_pairs = duplicate_sets.select("original", "original", "size", F.lit(1.0))
    return _expand_duplicate_sets(similar_pairs.union(identical_pairs), canonical_map)


def _expand_duplicate_sets(pairs: DataFrame, canonical_map: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets into the user pairs they represent."""
    small_expanded = materialize(
        canonical_map.selectExpr("original AS small", "user_id AS one").join(
            pairs, "small"
        )
    )
    user_pairs = skew_join(
        small_expanded,
        canonical_map.selectExpr("original AS large", "user_id AS other"),
        "large",
    )
    return user_pairs.filter(
        (F.col("small") != F.col("large")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("user_a"),
        F.greatest("one", "other").alias("user_b"),
        "shared",
        "similarity",
    )


def similar_audiences(
    graph: Graph, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return ``(user_a, user_b, shared_followers, similarity)`` for users with similar follower sets."""
    pairs = _find_similar_sets(
        graph, "followee", "follower", threshold, min_shared, min_size=1
    )
    return pairs.withColumnRenamed("shared", "shared_followers")


def lookalike_followers(
    graph: Graph, threshold: float = 0.8, min_followees: int = 10
) -> DataFrame:
    """Return ``(user_a, user_b, shared_followees, similarity)`` for users with near-identical followee sets."""
    pairs = _find_similar_sets(
        graph, "follower", "followee", threshold, min_shared=1, min_size=min_followees
    )
    return pairs.withColumnRenamed("shared", "shared_followees")
