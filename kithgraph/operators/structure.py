"""Structural metrics for a follower graph: counts, degrees, top-N lists and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.numbers import sum_or_zero
from kithgraph.operators.graph import (
    EDGE_KEY,
    Graph,
    to_bidirectional_links,
    drop_incomplete_pairs,
    compute_degrees,
    distinct_edges,
    explode_endpoints,
    undirected_pairs,
)
from kithgraph.plans.ordering import row_number_by_range, top_n, top_n_per_group
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import skew_join

TOP_USERS = 100


def most_followed_order() -> list[Column]:
    """Return the sort order for top-N lists: follower count descending, then user id ascending."""
    return [F.desc("followers"), F.asc("user_id")]


def count_edge_occurrences(follows: DataFrame) -> DataFrame:
    """Return ``(follower, followee, copies)``: the row count for each distinct edge."""
    return (
        drop_incomplete_pairs(follows)
        .groupBy(*EDGE_KEY)
        .agg(F.count("*").alias("copies"))
    )


def user_degrees(follows: DataFrame) -> DataFrame:
    """Return ``(user_id, followers, followees)`` for every vertex. A self-loop adds one to both degrees."""
    return compute_degrees(distinct_edges(follows))


def _count_edges_by_endpoint(
    follows: DataFrame, endpoint_col: str, count_col: str
) -> DataFrame:
    return (
        distinct_edges(follows)
        .groupBy(F.col(endpoint_col).alias("user_id"))
        .agg(F.count("*").alias(count_col))
    )


def follower_counts(follows: DataFrame) -> DataFrame:
    """Return ``(user_id, followers)`` for every user with at least one follower."""
    return _count_edges_by_endpoint(follows, "followee", "followers")


def followee_counts(follows: DataFrame) -> DataFrame:
    """Return ``(user_id, followees)`` for every user with at least one followee."""
    return _count_edges_by_endpoint(follows, "follower", "followees")


def size_from_degrees(degrees: DataFrame) -> DataFrame:
    """Aggregate per-vertex ``followers`` counts into one row of ``(num_vertices, num_edges)``."""
    return degrees.agg(
        F.count("*").alias("num_vertices"), sum_or_zero("followers").alias("num_edges")
    )


def graph_size(follows: DataFrame) -> DataFrame:
    """Return one row of exact ``(num_vertices, num_edges)`` counts, computed in a single scan."""
    return size_from_degrees(user_degrees(follows))


def top_followed(follows: DataFrame, count: int = TOP_USERS) -> DataFrame:
    """Return ``(user_id, followers, place)`` for the most-followed users, breaking ties by the smaller id."""
    return top_n(follower_counts(follows), most_followed_order(), count)


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b)`` for distinct users who follow each other, smaller id first."""
    return undirected_pairs(follows).filter("mutual").select("user_a", "user_b")


def with_friend_counts(graph: Graph) -> DataFrame:
    """Return each vertex's degrees with a ``friends`` column counting its mutual follows."""
    friends = (
        to_bidirectional_links(mutual_follows(graph.edges))
        .groupBy("user_id")
        .agg(F.count("*").alias("friends"))
    )
    return graph.degrees.join(friends, "user_id", "left").fillna({"friends": 0})


def health_summary(follows: DataFrame) -> DataFrame:
    """Summarize a crawl in one row: size, nulls, duplicates, reciprocity, dangling users and maximum degrees.

    The input is scanned once. Rows are first grouped by unordered pair to detect both duplicates and
    mutual follows, then each pair is aggregated at both of its endpoints.
    """
    is_complete = F.col("follower").isNotNull() & F.col("followee").isNotNull()
    pairs = follows.groupBy(
        F.when(is_complete, F.least(*EDGE_KEY)).alias("follower"),
        F.when(is_complete, F.greatest(*EDGE_KEY)).alias("followee"),
    ).agg(
        F.count("*").alias("rows"),
        (F.count_if(F.col("follower") <= F.col("followee")) > 0).alias("upward"),
        (F.count_if(F.col("follower") >= F.col("followee")) > 0).alias("downward"),
    )
    is_smaller_id = F.col("outgoing")
    is_self_loop = F.col("user_id") == F.col("other")
    follows_other = F.when(is_smaller_id, F.col("upward")).otherwise(F.col("downward"))
    followed_by_other = F.when(is_smaller_id, F.col("downward")).otherwise(
        F.col("upward")
    )
    user_stats = (
        explode_endpoints(pairs, "rows", "upward", "downward")
        .filter(is_smaller_id | ~is_self_loop)
        .groupBy("user_id")
        .agg(
            F.sum(F.when(is_smaller_id, F.col("rows"))).alias("rows"),
            F.count_if(follows_other).alias("followees"),
            F.count_if(followed_by_other).alias("followers"),
            F.count_if(is_self_loop).alias("loops"),
            F.count_if(follows_other & followed_by_other & ~is_self_loop).alias(
                "friends"
            ),
        )
    )
    is_vertex = F.col("user_id").isNotNull()
    valid_row_count = sum_or_zero(F.when(is_vertex, F.col("rows")))
    edge_count = sum_or_zero("followees")
    return user_stats.agg(
        sum_or_zero("rows").alias("raw_rows"),
        (sum_or_zero("rows") - valid_row_count).alias("null_rows"),
        (valid_row_count - edge_count).alias("repeated_rows"),
        edge_count.alias("edges"),
        F.count("user_id").alias("vertices"),
        sum_or_zero("loops").alias("self_loops"),
        sum_or_zero("friends").alias("mutual_edges"),
        F.count_if(is_vertex & (F.col("followees") == 0)).alias("dangling_users"),
        F.count_if(is_vertex & (F.col("followers") == 0)).alias("unfollowed_users"),
        F.coalesce(F.max("followers"), F.lit(0)).alias("max_followers"),
        F.coalesce(F.max("followees"), F.lit(0)).alias("max_followees"),
    )


def _degree_histogram(degrees: DataFrame, *directions: str) -> DataFrame:
    """Count users by direction and degree, with running totals in descending degree order.

    A graph with E edges has at most sqrt(2E) + 1 distinct degrees, so window partitions stay small.
    """
    degree_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return (
        degrees.unpivot([], list(directions), "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("users"))
        .withColumn("users_at_least", F.sum("users").over(degree_window))
        .withColumn(
            "edges_at_least",
            F.sum(F.col("users") * F.col("degree")).over(degree_window),
        )
    )


def degree_distribution(follows: DataFrame) -> DataFrame:
    """Return ``(direction, degree, users, users_at_least)`` for follower and followee counts."""
    return _degree_histogram(user_degrees(follows), "followers", "followees").drop(
        "edges_at_least"
    )


def follower_standing(graph: Graph) -> DataFrame:
    """Return ``(user_id, followers, place, cumulative_share)`` for every user, without a global sort of users.

    Tied users get the same ``place``. ``cumulative_share`` is the fraction of all edges whose followee
    ranks at or above that place.
    """
    degree_ranks = _degree_histogram(graph.degrees, "followers").select(
        F.col("degree").alias("followers"),
        (F.col("users_at_least") - F.col("users") + 1).alias("place"),
        (F.col("edges_at_least") / max(graph.edge_count, 1)).alias("cumulative_share"),
    )
    users = skew_join(graph.degrees, degree_ranks, "followers")
    return users.select("user_id", "followers", "place", "cumulative_share")


def notable_followers(graph: Graph, count: int = 3) -> DataFrame:
    """Return ``(user_id, place, follower, their_followers)`` for each user's most-followed followers."""
    in_degrees = graph.degrees.select(
        "user_id", F.col("followers").alias("their_followers")
    )
    candidates = graph.attach(
        graph.edges.filter(F.col("follower") != F.col("followee")),
        "follower",
        in_degrees,
    )
    top_followers = top_n_per_group(
        candidates, ["followee"], [F.desc("their_followers"), "follower"], count
    )
    return top_followers.select(
        F.col("followee").alias("user_id"), "place", "follower", "their_followers"
    )


def sample_followers(graph: Graph, size: int = 10, seed: int = 0) -> DataFrame:
    """Return ``(followee, follower, followers)`` for a uniform sample of each user's followers.

    Edges are ordered by a seeded hash of both endpoints, which makes the sample deterministic
    and independent across followees.
    """
    hashed_edges = graph.edges.withColumn("ticket", F.xxhash64(F.lit(seed), *EDGE_KEY))
    sampled_edges = top_n_per_group(
        hashed_edges, ["followee"], ["ticket", "follower"], size
    )
    in_degrees = graph.degrees.select(F.col("user_id").alias("followee"), "followers")
    return sampled_edges.join(in_degrees, "followee").select(
        "followee", "follower", "followers"
    )


def assign_dense_ids(graph: Graph) -> DataFrame:
    """Return ``(user_id, dense_id)``, assigning contiguous zero-based ids in ``user_id`` order."""
    numbered = row_number_by_range(graph.vertices, [], ["user_id"], "number")
    return materialize(
        numbered.select("user_id", (F.col("number") - 1).alias("dense_id"))
    )


def adjacency_lists(graph: Graph, dense_ids: DataFrame) -> DataFrame:
    """Return ``(user_id, dense_id, followee_list)``, with followees as ascending, comma-separated dense ids.

    Very long lists are sorted and serialized in chunks, one per dense id range, so the final task
    only has to concatenate strings.
    """
    targets = graph.attach(graph.edges, "followee", dense_ids).selectExpr(
        "follower AS user_id", "dense_id AS target"
    )
    combined = targets.unionByName(dense_ids, allowMissingColumns=True)
    source_id = F.max("dense_id").alias("dense_id")
    targets_csv = F.array_join(
        F.sort_array(F.collect_list("target")).cast("array<string>"), ","
    )
    if not graph.hot:
        return combined.groupBy("user_id").agg(
            source_id, targets_csv.alias("followee_list")
        )
    id_range = F.floor(F.col("target") / graph.vertex_count * graph.hot.partitions)
    chunk_id = F.when(graph.hot.holds("user_id"), id_range).otherwise(0).alias("piece")
    chunks = combined.groupBy("user_id", chunk_id).agg(
        source_id, F.nullif(targets_csv, F.lit("")).alias("text")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", "text")))["text"]
    return chunks.groupBy("user_id").agg(
        source_id, F.array_join(sorted_chunks, ",").alias("followee_list")
    )
