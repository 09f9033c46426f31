"""Analyses of account reach and of how follows and interests spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import cascades, origins, reach
from kithgraph.queries import inputs
from kithgraph.queries.common_sql import CHANGES, GRAPH, PROFILES, to_utc_sql


def widest_reach_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 25 accounts by greedy maximum coverage, each adding the most followers not yet covered."""
    return reach.greedy_max_coverage(inputs.load_graph(spark, data_dir))


_GREEDY_PICKS = ",".join(
    f"""
    picks_{iteration} AS MATERIALIZED (
        SELECT * FROM picks_{iteration - 1}
        UNION ALL (SELECT {iteration}, followee, count(*) AS gain FROM edges
                   WHERE follower NOT IN (SELECT follower FROM edges JOIN picks_{iteration - 1} ON followee = user_id)
                   GROUP BY followee ORDER BY gain DESC, followee LIMIT 1))"""
    for iteration in range(1, 26)
)

WIDEST_REACH_ACCOUNTS_SQL = f"""
    WITH {GRAPH}, picks_0 AS (SELECT 0 AS place, user_id, followers AS new_followers FROM degrees LIMIT 0),
    {_GREEDY_PICKS}
    SELECT place, user_id, followers, new_followers, sum(new_followers) OVER (ORDER BY place)::BIGINT AS reached_users
    FROM picks_25 JOIN degrees USING (user_id)"""


def follow_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribution signals for each new follow: reciprocity, triadic closure and followee popularity."""
    return origins.follow_origins(
        inputs.follows(spark, data_dir), inputs.load_events(spark, data_dir)
    )


FOLLOW_ORIGINS_SQL = f"""
    WITH {CHANGES},
    spells AS MATERIALIZED (
        SELECT follower AS tail, followee AS head, coalesce(event_time, '-infinity') AS since,
               lead(event_time, 1, 'infinity') OVER (PARTITION BY follower, followee
                                                     ORDER BY event_time NULLS FIRST, event_id) AS until
        FROM timeline QUALIFY is_follow),
    asked AS (SELECT * FROM changes WHERE is_follow AND follower <> followee),
    sent AS (SELECT event_id, head AS other FROM asked
             JOIN spells ON tail = follower AND since < event_time AND event_time <= until),
    received AS (SELECT event_id, tail AS other FROM asked
                 JOIN spells ON head = followee AND since < event_time AND event_time <= until)
    SELECT event_id, follower, followee,
           EXISTS (FROM spells WHERE tail = followee AND head = follower AND since < event_time
                                 AND event_time <= until) AS returns_follow,
           (SELECT count(*) FROM sent JOIN received USING (event_id, other)
            WHERE event_id = asked.event_id) AS via_users,
           (SELECT count(*) FROM received WHERE event_id = asked.event_id) AS prior_followers
    FROM asked WHERE NOT EXISTS (FROM sent WHERE event_id = asked.event_id AND other = followee)"""


def interest_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how new topic interests spread from users to their followers, and find each cascade's root user."""
    adoptions = cascades.find_adoptions(
        inputs.load_profiles(spark, data_dir), inputs.load_updates(spark, data_dir)
    )
    return cascades.interest_cascades(inputs.load_graph(spark, data_dir), adoptions)


INTEREST_CASCADES_SQL = f"""
    WITH RECURSIVE {GRAPH}, {PROFILES},
    adopted AS MATERIALIZED (
        SELECT user_id, topic, min({to_utc_sql("event_time")}) AS adopted_at
        FROM profile_updates ANTI JOIN interests USING (user_id, topic)
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND topic IN ('games', 'movies', 'music') AND freq >= 3
        GROUP BY ALL),
    sources AS MATERIALIZED (
        SELECT own.user_id, own.topic, followee AS source_id
        FROM adopted own JOIN edges ON follower = own.user_id
        JOIN adopted seen ON seen.user_id = followee AND seen.topic = own.topic AND seen.adopted_at < own.adopted_at
        QUALIFY row_number() OVER (PARTITION BY follower, own.topic ORDER BY seen.adopted_at DESC, followee DESC) = 1),
    chains AS (
        SELECT user_id, topic, NULL::BIGINT AS source_id, user_id AS root_id, 0 AS depth
        FROM adopted ANTI JOIN sources USING (user_id, topic)
        UNION ALL
        SELECT sources.*, root_id, depth + 1
        FROM chains JOIN sources ON sources.source_id = chains.user_id AND sources.topic = chains.topic)
    SELECT *, count(*) OVER (PARTITION BY topic, root_id) AS cascade_size
    FROM adopted JOIN chains USING (user_id, topic)"""
