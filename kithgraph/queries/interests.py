"""Analyses of how topic interests are distributed across the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import interests
from kithgraph.queries import inputs
from kithgraph.queries.common_sql import GRAPH, PROFILES


def topic_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and interest, with a flag for whether the user is in the graph."""
    user_interests = interests.extract_interests(inputs.load_profiles(spark, data_dir))
    return interests.mark_in_graph(user_interests, inputs.follows(spark, data_dir))


TOPIC_INTERESTS_SQL = f"""
    WITH {GRAPH}, {PROFILES} SELECT *, user_id IN (SELECT user_id FROM degrees) AS in_graph FROM interests"""


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users eligible for a recommendation, and the ineligible users by reason."""
    return interests.profile_coverage(
        inputs.follows(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )


PROFILE_COVERAGE_SQL = f"""
    WITH {GRAPH}, {PROFILES},
    sorted AS (
        SELECT user_id, copies,
               CASE WHEN copies IS NULL THEN 'no_profile' WHEN followers IS NULL THEN 'not_in_graph'
                    WHEN user_id IN (SELECT user_id FROM interests) THEN 'interested' ELSE 'no_interest' END AS category
        FROM degrees FULL JOIN profiles USING (user_id))
    SELECT category, count(user_id) AS users, count(*) FILTER (copies > 1) AS repeated_users
    FROM (VALUES ('no_profile'), ('no_interest'), ('interested'), ('not_in_graph')) categories(category)
    LEFT JOIN sorted USING (category) GROUP BY category"""


def audience_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each user's followers are interested in each topic."""
    return interests.audience_interests(
        inputs.load_graph(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )


AUDIENCE_INTERESTS_SQL = f"""
    WITH {GRAPH}, {PROFILES},
    audiences AS (
        SELECT followee AS user_id, count(*) AS followers, count(*) FILTER (games >= 3) AS games_fans,
               count(*) FILTER (movies >= 3) AS movies_fans, count(*) FILTER (music >= 3) AS music_fans
        FROM edges LEFT JOIN profiles ON profiles.user_id = follower GROUP BY followee)
    SELECT *, CASE greatest(games_fans, movies_fans, music_fans)
              WHEN 0 THEN NULL WHEN games_fans THEN 'games' WHEN movies_fans THEN 'movies'
              ELSE 'music' END AS main_topic
    FROM audiences"""


def topic_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users interested in each topic, ranked by followers who share that interest."""
    return interests.topic_leaders(
        inputs.load_graph(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )


TOPIC_LEADERS_SQL = f"""
    WITH {GRAPH}, {PROFILES}
    SELECT leader.topic, leader.user_id,
           row_number() OVER (PARTITION BY leader.topic ORDER BY count(*) DESC, leader.user_id)::INT AS place,
           count(*) AS topic_followers, leader.freq
    FROM edges JOIN interests fan ON fan.user_id = follower
    JOIN interests leader ON leader.user_id = followee AND leader.topic = fan.topic
    GROUP BY leader.topic, leader.user_id, leader.freq QUALIFY place <= 100"""


def topic_subgraph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each topic's induced subgraph, through which its recommendations propagate."""
    return interests.topic_subgraph_sizes(
        inputs.load_graph(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )


TOPIC_SUBGRAPH_SIZES_SQL = f"""
    WITH {GRAPH}, {PROFILES},
    sizes AS (
        SELECT topic,
               (SELECT count(*) FROM interests i JOIN degrees USING (user_id)
                WHERE i.topic = t.topic) AS interested_users,
               (SELECT count(*) FROM edges JOIN interests i ON i.user_id = follower
                WHERE i.topic = t.topic) AS edges_out,
               (SELECT count(*) FROM edges JOIN interests i ON i.user_id = follower
                JOIN interests j ON j.user_id = followee AND j.topic = i.topic WHERE i.topic = t.topic) AS edges_within
        FROM (VALUES ('games'), ('movies'), ('music')) t(topic))
    SELECT *, edges_within / nullif(edges_out, 0) AS within_share,
           interested_users / nullif((SELECT count(*) FROM degrees), 0) AS user_share
    FROM sizes"""
