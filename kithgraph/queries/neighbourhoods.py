"""Analyses of user neighbourhoods and their similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import neighbourhoods, similarity
from kithgraph.queries import inputs
from kithgraph.queries.common_sql import GRAPH


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five follow suggestions per user, ranked by how many of the user's followees follow them."""
    return neighbourhoods.friends_of_friends(inputs.load_graph(spark, data_dir))


FRIENDS_OF_FRIENDS_SQL = f"""
    WITH {GRAPH},
    paths AS (SELECT a.follower, b.followee, count(*) AS via_users
              FROM edges a JOIN edges b ON b.follower = a.followee WHERE a.follower <> b.followee GROUP BY ALL)
    SELECT follower AS user_id,
           row_number() OVER (PARTITION BY follower ORDER BY via_users DESC, followee)::INT AS place,
           followee AS suggested_id, via_users
    FROM paths ANTI JOIN edges USING (follower, followee) QUALIFY place <= 5"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return neighbourhoods.triangle_counts(inputs.load_graph(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
    WITH {GRAPH},
    pairs AS MATERIALIZED (SELECT DISTINCT least(follower, followee) AS a, greatest(follower, followee) AS b
                           FROM edges WHERE follower <> followee),
    corners AS (SELECT unnest([x.a, x.b, y.b]) AS user_id
                FROM pairs x JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = x.a AND z.b = y.b),
    counts AS (
        SELECT user_id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles FROM degrees
        LEFT JOIN (SELECT user_id, count(*) AS neighbours FROM (SELECT unnest([a, b]) AS user_id FROM pairs)
                   GROUP BY user_id) USING (user_id)
        LEFT JOIN (SELECT user_id, count(*) AS triangles FROM corners GROUP BY user_id) USING (user_id))
    SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering FROM counts"""


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with at least three shared followers and follower Jaccard similarity >= 0.5."""
    return similarity.similar_audiences(inputs.load_graph(spark, data_dir))


SIMILAR_AUDIENCES_SQL = f"""
    WITH {GRAPH},
    shared AS (SELECT a.followee AS user_a, b.followee AS user_b, count(*) AS shared_followers
               FROM edges a JOIN edges b ON a.follower = b.follower AND a.followee < b.followee GROUP BY ALL)
    SELECT shared.*, shared_followers / (a.followers + b.followers - shared_followers) AS similarity
    FROM shared JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b
    WHERE shared_followers >= 3 AND similarity >= 0.5"""


def lookalike_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all account pairs with 10+ followees each and followee Jaccard similarity >= 0.8, as in follower farms."""
    return similarity.lookalike_followers(inputs.load_graph(spark, data_dir))


LOOKALIKE_FOLLOWERS_SQL = f"""
    WITH {GRAPH},
    busy AS (SELECT follower, followee, followees FROM edges JOIN degrees ON user_id = follower WHERE followees >= 10)
    SELECT a.follower AS user_a, b.follower AS user_b, count(*) AS shared_followees,
           count(*) / (a.followees + b.followees - count(*)) AS similarity
    FROM busy a JOIN busy b ON a.followee = b.followee AND a.follower < b.follower
    GROUP BY a.follower, b.follower, a.followees, b.followees HAVING similarity >= 0.8"""
