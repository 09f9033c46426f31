"""Topic profiles: user interests and their distribution across the graph.

A profile table has ``user_id`` and one frequency column per topic. If a user has several rows, the
maximum non-null frequency is used. Following Spark semantics, NaN is greater than any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.numbers import finite_or_null, sum_or_zero, total
from kithgraph.operators.graph import Graph, vertices
from kithgraph.operators.structure import TOP_USERS
from kithgraph.plans.literals import explode_records
from kithgraph.plans.ordering import top_n_per_group

# The topics of a profile file in column order, and the minimum frequency that counts as an interest.
TOPICS = ("games", "movies", "music")
INTEREST_THRESHOLD = 3.0


def merge_profiles(profiles: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Deduplicate by ``user_id``, keeping the maximum frequency per topic and the row count as ``copies``."""
    max_freqs = (F.max(topic).alias(topic) for topic in topics)
    valid_profiles = profiles.filter(F.col("user_id").isNotNull())
    return valid_profiles.groupBy("user_id").agg(
        *max_freqs, F.count("*").alias("copies")
    )


def merge_finite_profiles(
    profiles: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return one row per user with the maximum finite frequency per topic, for use in arithmetic."""
    finite_profiles = profiles.withColumns(
        {topic: finite_or_null(F.col(topic)) for topic in topics}
    )
    return merge_profiles(finite_profiles, topics).drop("copies")


def unpivot_profiles(profiles: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Unpivot profiles to ``(user_id, topic, freq)`` without deduplicating users."""
    return profiles.filter(F.col("user_id").isNotNull()).unpivot(
        "user_id", list(topics), "topic", "freq"
    )


def extract_interests(
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return ``(user_id, topic, freq)`` for each user and topic with a frequency of at least ``threshold``."""
    interests = unpivot_profiles(profiles, topics).filter(F.col("freq") >= threshold)
    return interests.groupBy("user_id", "topic").agg(F.max("freq").alias("freq"))


def is_interested(topic: str, threshold: float = INTEREST_THRESHOLD) -> Column:
    """Return whether a merged profile meets the threshold for ``topic``; false for a missing frequency or profile."""
    return F.coalesce(F.col(topic) >= threshold, F.lit(False))


def build_interest_flags(
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return one row per profiled user, with a boolean interest flag per topic."""
    flags = (is_interested(topic, threshold).alias(topic) for topic in topics)
    return merge_profiles(profiles, topics).select("user_id", *flags)


def build_interest_bitmasks(profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, likes)``, each profiled user's interests as a bitmask to intersect with ``&``."""
    bits = (
        F.col(topic).cast("int") * 2**position for position, topic in enumerate(TOPICS)
    )
    return build_interest_flags(profiles).select("user_id", total(bits).alias("likes"))


def mark_in_graph(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Add an ``in_graph`` flag indicating whether ``user_id`` is an endpoint of any edge."""
    graph_users = vertices(follows).withColumn("in_graph", F.lit(True))
    return users.join(graph_users, "user_id", "left").fillna({"in_graph": False})


def profile_coverage(
    follows: DataFrame,
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Count users by recommendation eligibility or exclusion reason, as ``(category, users, repeated_users)``."""
    graph_users = vertices(follows).withColumn("member", F.lit(True))
    users = graph_users.join(merge_profiles(profiles, topics), "user_id", "full")
    in_graph = F.col("member").isNotNull()
    has_profile = F.col("copies").isNotNull()
    has_interest = F.array_contains(
        F.array(*(is_interested(topic, threshold) for topic in topics)), True
    )
    categories = {
        "no_profile": ~has_profile,
        "no_interest": in_graph & has_profile & ~has_interest,
        "interested": in_graph & has_interest,
        "not_in_graph": ~in_graph,
    }
    counts = users.agg(
        *(F.count_if(condition).alias(name) for name, condition in categories.items()),
        *(
            F.count_if(condition & (F.col("copies") > 1)).alias(f"{name}_repeated")
            for name, condition in categories.items()
        ),
    )
    return counts.select(
        explode_records(
            {
                "category": F.lit(name),
                "users": F.col(name),
                "repeated_users": F.col(f"{name}_repeated"),
            }
            for name in categories
        )
    )


def _count_topic_fans(
    graph: Graph, profiles: DataFrame, threshold: float, topics: Sequence[str]
) -> DataFrame:
    """Count each followed user's ``followers`` and ``<topic>_fans``, the followers interested in each topic."""
    return (
        graph.attach(
            graph.edges,
            "follower",
            build_interest_flags(profiles, threshold, topics),
            "left",
        )
        .groupBy(F.col("followee").alias("user_id"))
        .agg(
            F.count("*").alias("followers"),
            *(F.count_if(topic).alias(f"{topic}_fans") for topic in topics),
        )
    )


def audience_interests(
    graph: Graph,
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return ``followers``, ``<topic>_fans`` and ``main_topic`` for each followed user.

    ``main_topic`` is the topic with the most fans, with ties broken alphabetically, or null if there are no fans.
    """
    sort_keys = (
        F.struct((-F.col(f"{topic}_fans")).alias("lack"), F.lit(topic).alias("topic"))
        for topic in topics
    )
    top_topic = F.array_min(F.array(*sort_keys))
    fan_counts = _count_topic_fans(graph, profiles, threshold, topics)
    return fan_counts.withColumn(
        "main_topic", F.when(top_topic["lack"] < 0, top_topic["topic"])
    )


def topic_leaders(
    graph: Graph,
    profiles: DataFrame,
    top_n: int = TOP_USERS,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return ``(topic, user_id, place, topic_followers, freq)`` for each topic's ``top_n`` interested users.

    Users are ranked by the number of their followers who share the interest.
    """
    merged_profiles = merge_profiles(profiles, topics)
    per_topic = explode_records(
        {
            "topic": F.lit(topic),
            "topic_followers": F.col(f"{topic}_fans"),
            "freq": F.col(topic),
        }
        for topic in topics
    )
    candidates = (
        _count_topic_fans(graph, profiles, threshold, topics)
        .join(merged_profiles, "user_id")
        .select("user_id", per_topic)
        .filter((F.col("freq") >= threshold) & (F.col("topic_followers") > 0))
    )
    leaders = top_n_per_group(
        candidates, ["topic"], [F.desc("topic_followers"), "user_id"], top_n
    )
    return leaders.select("topic", "user_id", "place", "topic_followers", "freq")


def topic_subgraph_sizes(
    graph: Graph,
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Count the users and edges that can propagate each topic's recommendations.

    A ``within_share`` well above ``user_share`` indicates homophily: users tend to follow others
    who share the interest.
    """
    merged_profiles = merge_profiles(profiles, topics)
    users = graph.vertices.join(merged_profiles, "user_id", "left").join(
        _count_topic_fans(graph, profiles, threshold, topics), "user_id", "left"
    )
    topic_aggs = []
    for topic in topics:
        has_interest = is_interested(topic, threshold)
        fan_count = F.col(f"{topic}_fans")
        topic_aggs.append(
            F.struct(
                F.lit(topic).alias("topic"),
                F.count_if(has_interest).alias("interested_users"),
                sum_or_zero(fan_count).alias("edges_out"),
                sum_or_zero(F.when(has_interest, fan_count)).alias("edges_within"),
            )
        )
    sizes = users.agg(F.array(*topic_aggs).alias("topics")).select(F.inline("topics"))
    return sizes.withColumns(
        {
            "within_share": F.try_divide("edges_within", "edges_out"),
            "user_share": F.try_divide("interested_users", F.lit(graph.vertex_count)),
        }
    )
