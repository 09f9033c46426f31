"""Queries for graph size and structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs import reports
from kithgraph.operators import structure
from kithgraph.operators.graph import vertices
from kithgraph.plans.scratch import new_scratch_path
from kithgraph.queries import inputs
from kithgraph.queries.common_sql import CRAWL, GRAPH


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's distinct directed edges with their occurrence counts."""
    return structure.count_edge_occurrences(inputs.follows(spark, data_dir))


DISTINCT_EDGES_SQL = (
    f"SELECT follower, followee, count(*) AS copies FROM ({CRAWL}) GROUP BY ALL"
)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users that appear as a follower or followee."""
    return vertices(inputs.follows(spark, data_dir))


GRAPH_VERTICES_SQL = (
    f"SELECT follower AS user_id FROM ({CRAWL}) UNION SELECT followee FROM ({CRAWL})"
)


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vertex and edge counts."""
    return structure.graph_size(inputs.follows(spark, data_dir))


GRAPH_SIZE_SQL = f"""
    WITH {GRAPH}
    SELECT (SELECT count(*) FROM degrees) AS num_vertices, (SELECT count(*) FROM edges) AS num_edges"""


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower and followee counts for each vertex."""
    return structure.user_degrees(inputs.follows(spark, data_dir))


USER_DEGREES_SQL = f"WITH {GRAPH} SELECT * FROM degrees"


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower count for each user with at least one follower."""
    return structure.follower_counts(inputs.follows(spark, data_dir))


FOLLOWER_COUNTS_SQL = (
    f"WITH {GRAPH} SELECT user_id, followers FROM degrees WHERE followers > 0"
)


def followee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the followee count for each user with at least one followee."""
    return structure.followee_counts(inputs.follows(spark, data_dir))


FOLLOWEE_COUNTS_SQL = (
    f"WITH {GRAPH} SELECT user_id, followees FROM degrees WHERE followees > 0"
)


def top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-followed users."""
    return structure.top_followed(inputs.follows(spark, data_dir))


TOP_FOLLOWED_SQL = f"""
    WITH {GRAPH}
    SELECT user_id, followers, row_number() OVER (ORDER BY followers DESC, user_id)::INT AS place
    FROM degrees WHERE followers > 0 QUALIFY place <= 100"""


def graph_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the crawl's size, data quality, reciprocity, dangling users and maximum degrees."""
    return structure.health_summary(inputs.follows(spark, data_dir))


GRAPH_HEALTH_SUMMARY_SQL = f"""
    WITH {GRAPH}
    SELECT (SELECT count(*) FROM follow_edges) AS raw_rows,
           (SELECT count(*) FROM follow_edges WHERE follower IS NULL OR followee IS NULL) AS null_rows,
           (SELECT count(*) FROM ({CRAWL})) - (SELECT count(*) FROM edges) AS repeated_rows,
           (SELECT count(*) FROM edges) AS edges,
           count(*) AS vertices,
           (SELECT count(*) FROM edges WHERE follower = followee) AS self_loops,
           (SELECT count(*) FROM edges a JOIN edges b ON a.follower = b.followee AND a.followee = b.follower
            WHERE a.follower <> a.followee) AS mutual_edges,
           count(*) FILTER (followees = 0) AS dangling_users,
           count(*) FILTER (followers = 0) AS unfollowed_users,
           coalesce(max(followers), 0) AS max_followers,
           coalesce(max(followees), 0) AS max_followees
    FROM degrees"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users with exactly, and at least, each follower count and followee count."""
    return structure.degree_distribution(inputs.follows(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
    WITH {GRAPH}
    SELECT direction, degree, count(*) AS users,
           sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)::BIGINT AS users_at_least
    FROM (SELECT 'followers' AS direction, followers AS degree FROM degrees
          UNION ALL SELECT 'followees', followees FROM degrees)
    GROUP BY direction, degree"""


def follower_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rank by follower count and the cumulative share of follows through that rank."""
    return structure.follower_standing(inputs.load_graph(spark, data_dir))


FOLLOWER_STANDING_SQL = f"""
    WITH {GRAPH}
    SELECT user_id, followers, rank() OVER (ORDER BY followers DESC) AS place,
           sum(followers) OVER (ORDER BY followers DESC) / sum(followers) OVER () AS cumulative_share
    FROM degrees"""


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users who follow each other."""
    return structure.mutual_follows(inputs.follows(spark, data_dir))


MUTUAL_FOLLOWS_SQL = """
    SELECT follower AS user_a, followee AS user_b FROM follow_edges WHERE follower < followee
    INTERSECT SELECT followee, follower FROM follow_edges"""


def notable_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three followers, ranked by their own follower counts."""
    return structure.notable_followers(inputs.load_graph(spark, data_dir))


NOTABLE_FOLLOWERS_SQL = f"""
    WITH {GRAPH}
    SELECT followee AS user_id,
           row_number() OVER (PARTITION BY followee ORDER BY followers DESC, follower)::INT AS place,
           follower, followers AS their_followers
    FROM edges JOIN degrees d ON d.user_id = follower WHERE follower <> followee QUALIFY place <= 3"""


def sample_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to ten followers per user."""
    return structure.sample_followers(inputs.load_graph(spark, data_dir))


def dense_id_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph as adjacency lists with contiguous IDs and read it back."""
    output_path = new_scratch_path(spark)
    reports.export_dense_graph(inputs.load_graph(spark, data_dir), output_path)
    return reports.read_dense_graph(spark, output_path)


DENSE_ID_EXPORT_SQL = f"""
    WITH {GRAPH}, ids AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS dense_id FROM degrees)
    SELECT a.user_id, a.dense_id,
           coalesce(string_agg(b.dense_id::VARCHAR, ',' ORDER BY b.dense_id), '') AS followee_list
    FROM ids a LEFT JOIN edges ON follower = a.user_id LEFT JOIN ids b ON b.user_id = followee
    GROUP BY a.user_id, a.dense_id"""
