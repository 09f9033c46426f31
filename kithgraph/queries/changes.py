"""Analyses of how the graph and the profiles change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.jobs import upkeep
from kithgraph.operators import changes, ranking
from kithgraph.operators.graph import Graph
from kithgraph.operators.interests import TOPICS, extract_interests
from kithgraph.operators.recommend import recommend_by_interests
from kithgraph.plans.parallel import run_concurrently
from kithgraph.plans.scratch import new_scratch_path
from kithgraph.queries import inputs
from kithgraph.queries.common_sql import (
    CHANGES,
    CURRENT_FREQUENCIES,
    GRAPH,
    graph_ctes,
    recommendation_ctes,
    pagerank_ctes,
)

_OLD_AND_NEW_GRAPHS = (
    f"""{GRAPH}, {CHANGES}, {graph_ctes("SELECT * FROM current_edges", "new_")}"""
)

_DAILY_EDGES = f"""{CHANGES},
    dates AS (SELECT DISTINCT event_time::DATE AS event_date FROM changes),
    midnights AS (SELECT event_date AS day FROM dates UNION SELECT event_date - 1 FROM dates),
    daily_edges AS MATERIALIZED (
        SELECT day, follower, followee FROM midnights JOIN timeline ON event_time IS NULL OR event_time::DATE <= day
        QUALIFY row_number() OVER (PARTITION BY day, follower, followee
                                   ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1 AND is_follow)"""


def _current_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        changes.current_edges(
            inputs.follows(spark, data_dir), inputs.load_events(spark, data_dir)
        )
    )


def merge_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge follow events into the stored edge table in daily batches and return the table."""
    table = upkeep.EdgeTable(spark, new_scratch_path(spark))
    table.load(inputs.follows(spark, data_dir))
    upkeep.apply_daily_batches(inputs.load_events(spark, data_dir), table.merge)
    return table.read()


MERGE_FOLLOW_EVENTS_SQL = f"WITH {CHANGES} SELECT * FROM current_edges"


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert frequency updates into the stored profile table in daily batches and return the table."""
    table = upkeep.ProfileTable(spark, new_scratch_path(spark))
    table.load(inputs.load_profiles(spark, data_dir))
    upkeep.apply_daily_batches(inputs.load_updates(spark, data_dir), table.merge)
    return table.read()


UPSERT_PROFILES_SQL = f"""
    WITH {CURRENT_FREQUENCIES}
    SELECT user_id, max(freq) FILTER (topic = 'games') AS games, max(freq) FILTER (topic = 'movies') AS movies,
           max(freq) FILTER (topic = 'music') AS music, max(updated_at) AS updated_at
    FROM current_frequencies WHERE topic IN ('games', 'movies', 'music') GROUP BY user_id"""


def follow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table with the start and end of each follow interval."""
    follows = inputs.follows(spark, data_dir)
    events = inputs.load_events(spark, data_dir)
    return upkeep.store_follow_history(follows, events, new_scratch_path(spark))


FOLLOW_HISTORY_SQL = f"""
    WITH {CHANGES},
    turns AS (SELECT * FROM timeline
              WINDOW pair AS (PARTITION BY follower, followee ORDER BY event_time NULLS FIRST, event_id)
              QUALIFY is_follow <> lag(is_follow, 1, false) OVER pair)
    SELECT follower, followee, sum(is_follow::INT) OVER pair::INT AS spell_no,
           event_time AS followed_at, lead(event_time) OVER pair AS unfollowed_at
    FROM turns WINDOW pair AS (PARTITION BY follower, followee ORDER BY event_time NULLS FIRST, event_id)
    QUALIFY is_follow"""


def daily_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact end-of-day vertex and edge counts, with the number of edges added and removed."""
    return changes.daily_graph_size(
        inputs.follows(spark, data_dir), inputs.load_events(spark, data_dir)
    )


DAILY_GRAPH_SIZE_SQL = f"""
    WITH {_DAILY_EDGES},
    day_before AS (SELECT day + 1 AS day, follower, followee FROM daily_edges),
    ends AS (SELECT DISTINCT day, unnest([follower, followee]) FROM daily_edges),
    added AS (SELECT * FROM daily_edges EXCEPT SELECT * FROM day_before),
    removed AS (SELECT * FROM day_before EXCEPT SELECT * FROM daily_edges)
    SELECT event_date,
           (SELECT count(*) FROM ends WHERE day = event_date) AS num_vertices,
           (SELECT count(*) FROM daily_edges WHERE day = event_date) AS num_edges,
           (SELECT count(*) FROM added WHERE day = event_date) AS gained,
           (SELECT count(*) FROM removed WHERE day = event_date) AS lost
    FROM dates"""


def daily_top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-followed users as of the end of each day."""
    return changes.daily_top_followed(
        inputs.follows(spark, data_dir), inputs.load_events(spark, data_dir)
    )


DAILY_TOP_FOLLOWED_SQL = f"""
    WITH {_DAILY_EDGES}
    SELECT event_date, followee AS user_id,
           row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, followee)::INT AS place,
           count(*) AS followers
    FROM dates JOIN daily_edges ON day = event_date GROUP BY event_date, followee QUALIFY place <= 100"""


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's PageRank before and after applying all follow events to the crawl."""
    return ranking.rank_movers(
        inputs.load_graph(spark, data_dir), _current_graph(spark, data_dir)
    )


RANK_MOVERS_SQL = f"""
    WITH {_OLD_AND_NEW_GRAPHS}, {pagerank_ctes()}, {pagerank_ctes(prefix="new_")}
    SELECT user_id, ranks_10.page_rank AS old_rank, new_ranks_10.page_rank AS new_rank,
           new_rank / old_rank AS rank_ratio
    FROM ranks_10 FULL JOIN new_ranks_10 USING (user_id)"""


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored recommendations with follow events and profile updates, and return the changed rows."""
    profiles = inputs.load_profiles(spark, data_dir)
    updates = inputs.load_updates(spark, data_dir).filter(F.col("topic").isin(*TOPICS))
    old_recs, new_recs = run_concurrently(
        spark,
        lambda: recommend_by_interests(
            inputs.load_graph(spark, data_dir), extract_interests(profiles)
        ),
        lambda: recommend_by_interests(
            _current_graph(spark, data_dir),
            changes.current_interests(profiles, updates),
        ),
    )
    table = upkeep.RecommendationTable(spark, new_scratch_path(spark))
    table.refresh(old_recs, "crawl")
    return table.refresh(new_recs, "logs")


_NEW_INTERESTS = "(SELECT * FROM current_frequencies WHERE freq >= 3 AND topic IN ('games', 'movies', 'music'))"

REFRESH_RECOMMENDATIONS_SQL = f"""
    WITH {_OLD_AND_NEW_GRAPHS}, {CURRENT_FREQUENCIES}, {recommendation_ctes()}, {recommendation_ctes(_NEW_INTERESTS, "new_")}
    SELECT user_id, a.rec_id AS old_rec_id, a.rec_freq AS old_rec_freq,
           b.rec_id AS new_rec_id, b.rec_freq AS new_rec_freq
    FROM recommendations a FULL JOIN new_recommendations b USING (user_id)
    WHERE a.rec_id IS DISTINCT FROM b.rec_id OR a.rec_freq IS DISTINCT FROM b.rec_freq"""
