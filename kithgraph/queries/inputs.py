"""Loaders for the input tables shared by most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.graph import Graph
from kithgraph.sources.dataset import read_table


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ``(follower, followee)`` edges from the crawl."""
    return read_table(spark, data_dir, "follow_edges")


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the follow graph from the crawled edges."""
    return Graph(follows(spark, data_dir))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw topic profiles."""
    return read_table(spark, data_dir, "topic_profiles")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the follow and unfollow events logged since the crawl."""
    return read_table(spark, data_dir, "follow_events")


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the frequency updates logged since the profile snapshot."""
    return read_table(spark, data_dir, "profile_updates")


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external influence scores."""
    return read_table(spark, data_dir, "user_scores")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the moderation verdicts for reviewed accounts."""
    return read_table(spark, data_dir, "account_reviews")


def load_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually curated user watchlists."""
    return read_table(spark, data_dir, "watchlists")
