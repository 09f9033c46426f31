"""Anomaly scoring of accounts based on their follow behaviour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.learning.linear import DIGITS
from kithgraph.operators.activity import sessionize_follows, filter_valid_follows
from kithgraph.operators.changes import edge_changes
from kithgraph.operators.graph import EDGE_KEY, Graph
from kithgraph.operators.interests import build_interest_bitmasks
from kithgraph.operators.structure import with_friend_counts
from kithgraph.plans.scratch import Snapshot, materialize
from kithgraph.plans.skew import HotKeys, skew_join

# Sets share an LSH bucket with probability of about 0.9 at Jaccard similarity 0.8, and about 1/60 at 0.4.
BANDS, HASHES_PER_BAND = 10, 7


def _count_unreciprocated_follows(graph: Graph) -> DataFrame:
    """Count each account's followees who do not follow back, a sign of mass following."""
    return with_friend_counts(graph).selectExpr("user_id", "followees - friends")


def _count_similar_accounts(graph: Graph) -> DataFrame:
    """Count other accounts with near-identical followees from the largest MinHash bucket, without building pairs.

    The bucket key includes the set size to within a factor of two, so sharing one popular followee
    with many low-degree accounts does not count. Each band offsets the size boundaries differently.
    """
    band_hashes = [
        F.xxhash64(
            F.floor(F.log2(F.count("*")) + band / BANDS),
            *(
                F.min(F.xxhash64(F.lit(band), F.lit(row), "followee"))
                for row in range(HASHES_PER_BAND)
            ),
        )
        for band in range(BANDS)
    ]

    def compute_signatures(edges: DataFrame) -> DataFrame:
        accounts = edges.groupBy(F.col("follower").alias("user_id"))
        return accounts.agg(
            F.count("*").alias("support"), F.array(*band_hashes).alias("buckets")
        )

    accounts = materialize(
        graph.hot.per_key(graph.edges, "follower", compute_signatures)
    )
    buckets = accounts.select("user_id", F.explode("buckets").alias("bucket"))
    sizes = materialize(buckets.groupBy("bucket").count().filter("count > 1"))
    hot_keys = HotKeys.of_counts(sizes, "bucket", graph.hot.partitions)
    similar = (
        hot_keys.join(buckets, sizes, "bucket")
        .groupBy("user_id")
        .agg((F.max("count") - 1).alias("mates"))
    )
    return accounts.join(similar, "user_id", "left").select(
        "user_id", F.coalesce("mates", F.lit(0)), "support"
    )


def _off_topic_percent(graph: Graph, profiles: DataFrame) -> DataFrame:
    """Among followees with interests, compute the percentage that share none with the account."""
    interests = materialize(build_interest_bitmasks(profiles).filter("likes != 0"))
    edges = graph.attach(graph.edges, "followee", interests.toDF("user_id", "theirs"))
    edges = graph.attach(edges, "follower", interests.toDF("user_id", "own"), "left")
    counts = edges.groupBy("follower").agg(
        F.count("*").alias("known"),
        F.count_if(F.expr("coalesce(own, 0) & theirs = 0")).alias("off_topic"),
    )
    return counts.selectExpr(
        "follower", "100 * off_topic div known", "known AS support"
    )


def _longest_follow_burst(events: DataFrame) -> DataFrame:
    """Return each account's highest follow count in one session (no gap longer than ten minutes)."""
    return (
        sessionize_follows(filter_valid_follows(events).distinct())
        .groupBy("follower")
        .agg(F.max("follow_count"))
    )


def _count_follow_churn(events: DataFrame) -> DataFrame:
    """Count the users each account followed and later unfollowed, a sign of follow-back farming."""
    first_follow = F.min(F.when(F.col("following"), F.col("event_time")))
    last_unfollow = F.max(F.when(~F.col("following"), F.col("event_time")))
    pairs = (
        edge_changes(events)
        .groupBy(*EDGE_KEY)
        .agg((last_unfollow > first_follow).alias("undone"))
    )
    return pairs.groupBy("follower").agg(F.count_if("undone"))


def _to_signal_rows(signal: str, df: DataFrame) -> DataFrame:
    """Convert to ``(user_id, signal, value, band)``. The band is ``floor(log2(support))``, or 0 without support."""
    user, value, *support = (df[i] for i in range(len(df.columns)))
    band = F.floor(F.log2(support[0])) if support else F.lit(0).cast("long")
    return df.select(
        user.alias("user_id"),
        F.lit(signal).alias("signal"),
        value.alias("value"),
        band.alias("band"),
    )


def score_account_anomalies(
    graph: Graph, events: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return ``user_id``, ``anomaly_score``, ``main_signal`` and signals for accounts in the graph or active since.

    Each signal is scored as ``-log10`` of its empirical upper-tail probability, so 3 means one account
    in a thousand, and the scores are summed (Li et al., "ECOD", 2022). No labels or feature scaling are
    needed. Signals are small integers, so tail probabilities are computed from compact histograms.

    Every account is scored, however few users it follows. A signal based on followees is compared
    only across accounts with a similar or higher followee count, so a common coincidence among
    accounts with one followee neither scores high nor masks a bot farm whose accounts follow five.
    """
    signals = {
        "unreturned_follows": _count_unreciprocated_follows(graph),
        "farm_mates": _count_similar_accounts(graph),
        "off_topic_percent": _off_topic_percent(graph, profiles),
        "longest_spree": _longest_follow_burst(events),
        "undone_follows": _count_follow_churn(events),
    }
    signal_rows = materialize(
        reduce(
            DataFrame.union, (_to_signal_rows(name, df) for name, df in signals.items())
        )
    )
    pivot_cols = (
        F.max(F.when(F.col("signal") == name, F.col("value"))).alias(name)
        for name in signals
    )
    accounts = Snapshot(
        signal_rows.groupBy("user_id").agg(*pivot_cols).fillna(0), count=F.count("*")
    )

    histogram = (
        signal_rows.filter("value > 0").groupBy("signal", "band", "value").count()
    )
    expanded_histogram = histogram.withColumn(
        "band", F.explode(F.sequence(F.lit(0), "band"))
    )
    tail_count = F.sum("count").over(
        Window.partitionBy("signal", "band").orderBy(F.desc("value"))
    )
    surprisal = F.log10(accounts.metrics["count"] / tail_count).alias("surprise")
    tail_scores = expanded_histogram.select(
        "signal", "band", "value", surprisal
    ).distinct()
    scores = (
        skew_join(
            signal_rows.filter("value > 0"), tail_scores, ["value", "signal", "band"]
        )
        .groupBy("user_id")
        .agg(
            F.round(F.sum("surprise"), DIGITS).alias("anomaly_score"),
            F.max(F.struct("surprise", "signal"))["signal"].alias("main_signal"),
        )
    )
    scored = accounts.rows.join(scores, "user_id", "left").fillna(
        {"anomaly_score": 0.0}
    )
    return scored.select("user_id", "anomaly_score", "main_signal", *signals)
