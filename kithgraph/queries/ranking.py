"""Analyses of user influence based on PageRank and HITS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import ranking
from kithgraph.operators.compare import RANK_TOLERANCE, compare_results
from kithgraph.plans.parallel import run_concurrently
from kithgraph.queries import inputs
from kithgraph.queries.common_sql import GRAPH, PROFILES, SCORED_VERTICES, pagerank_ctes


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank after ten iterations."""
    return ranking.pagerank(inputs.load_graph(spark, data_dir))


PAGERANK_SQL = (
    f"WITH {GRAPH}, {pagerank_ctes()} SELECT user_id, page_rank FROM ranks_10"
)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence and return the ranks with the iteration count."""
    return ranking.pagerank_converged(inputs.load_graph(spark, data_dir))


def pagerank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration convergence metrics, to check whether ten iterations are enough."""
    return ranking.pagerank_trace(inputs.load_graph(spark, data_dir))


_ALL_ITERATIONS = " UNION ALL ".join(
    f"SELECT {i} AS round_no, * FROM ranks_{i}" for i in range(1, 11)
)

PAGERANK_ROUND_TRACE_SQL = f"""
    WITH {GRAPH}, {pagerank_ctes()},
    moves AS (SELECT round_no, sum(abs(page_rank - previous)) AS total, max(abs(page_rank - previous)) AS largest,
                     max(dangling) AS dangling_mass, sum(page_rank) AS total_rank
              FROM ({_ALL_ITERATIONS}) GROUP BY round_no)
    SELECT round_no, if(total < 1e-12, 0, total) AS total_change, if(largest < 1e-12, 0, largest) AS max_change,
           dangling_mass, total_rank
    FROM moves"""


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start PageRank from the external scores, which may be stale or incomplete."""
    return ranking.pagerank_from_scores(
        inputs.load_graph(spark, data_dir), inputs.load_scores(spark, data_dir)
    )


_WALK_FROM_SCORES = """
    SELECT '' AS walk, user_id, 1 / count(*) OVER () AS restart,
           if(sum(score) OVER () > 0, score / sum(score) OVER (), 1 / count(*) OVER ()) AS page_rank
    FROM scored"""

PAGERANK_WARM_START_SQL = f"""
    WITH {GRAPH}, {SCORED_VERTICES}, {pagerank_ctes(_WALK_FROM_SCORES)}
    SELECT user_id, ranks_0.page_rank AS start_rank, ranks_10.page_rank FROM ranks_0 JOIN ranks_10 USING (user_id)"""


def warm_start_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose PageRank still depends on the initial ranks after ten iterations.

    Compares a warm start with a uniform start, using the same tolerance as rank file validation.
    """
    graph = inputs.load_graph(spark, data_dir)
    scores = inputs.load_scores(spark, data_dir)
    with graph.packed_links:
        warm_start_ranks, uniform_start_ranks = run_concurrently(
            spark,
            lambda: ranking.pagerank_from_scores(graph, scores),
            lambda: ranking.pagerank(graph),
        )
    return compare_results(
        warm_start_ranks, uniform_start_ranks, ["user_id"], RANK_TOLERANCE
    )


WARM_START_DRIFT_SQL = f"""
    SELECT user_id, 'differs' AS verdict
    FROM ({PAGERANK_WARM_START_SQL}) warm JOIN ({PAGERANK_SQL}) even USING (user_id)
    WHERE abs(warm.page_rank - even.page_rank) > 1e-5"""


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for each watchlist, using its members as the seed set."""
    return ranking.personalized_pagerank(
        inputs.load_graph(spark, data_dir), inputs.load_watchlists(spark, data_dir)
    )


_WALK_FROM_MEMBERS = """
    SELECT walk, d.user_id, if(m.user_id IS NULL, 0, 1 / size) AS restart, restart AS page_rank
    FROM (SELECT walk, count(*) AS size FROM members GROUP BY walk) JOIN degrees d ON true
    LEFT JOIN members m USING (walk, user_id)"""

PERSONALIZED_PAGERANK_SQL = f"""
    WITH {GRAPH},
    members AS (SELECT DISTINCT list_name AS walk, user_id FROM watchlists JOIN degrees USING (user_id)),
    {pagerank_ctes(_WALK_FROM_MEMBERS)}
    SELECT walk AS list_name, user_id, page_rank FROM ranks_10 WHERE page_rank > 0"""


def topic_sensitive_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank per topic, restarting random walks at users interested in that topic."""
    return ranking.topic_pagerank(
        inputs.load_graph(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )


TOPIC_SENSITIVE_PAGERANK_SQL = f"""
    WITH {GRAPH}, {PROFILES},
    members AS (SELECT topic AS walk, user_id FROM interests JOIN degrees USING (user_id)),
    {pagerank_ctes(_WALK_FROM_MEMBERS)}
    SELECT user_id, max(page_rank) FILTER (walk = 'games') AS games_rank,
           max(page_rank) FILTER (walk = 'movies') AS movies_rank,
           max(page_rank) FILTER (walk = 'music') AS music_rank
    FROM degrees LEFT JOIN ranks_10 USING (user_id) GROUP BY user_id"""


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's external score evenly among their followees and sum the contributions per followee."""
    return ranking.rank_contributions(
        inputs.load_graph(spark, data_dir), inputs.load_scores(spark, data_dir)
    )


RANK_CONTRIBUTIONS_SQL = f"""
    WITH {GRAPH}, {SCORED_VERTICES}
    SELECT followee AS user_id, sum(score / followees) AS contribution
    FROM edges JOIN scored ON scored.user_id = follower GROUP BY followee"""


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the external scores of dangling vertices (users who follow nobody)."""
    return ranking.dangling_mass(
        inputs.load_graph(spark, data_dir), inputs.load_scores(spark, data_dir)
    )


DANGLING_MASS_SQL = f"""
    WITH {GRAPH}, {SCORED_VERTICES}
    SELECT count(*) FILTER (followees = 0) AS dangling_users,
           coalesce(sum(score) FILTER (followees = 0), 0) AS dangling_mass, coalesce(sum(score), 0) AS total_mass
    FROM scored"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's HITS hub and authority scores."""
    return ranking.hubs_and_authorities(inputs.load_graph(spark, data_dir))


_HITS_ITERATION_CTES = ",".join(
    f"""
    authorities_{iteration} AS MATERIALIZED (
        SELECT followee AS user_id, sum(hub) / sum(sum(hub)) OVER () AS authority
        FROM edges JOIN hubs_{iteration - 1} ON user_id = follower GROUP BY followee),
    hubs_{iteration} AS MATERIALIZED (
        SELECT follower AS user_id, sum(authority) / sum(sum(authority)) OVER () AS hub
        FROM edges JOIN authorities_{iteration} ON user_id = followee GROUP BY follower)"""
    for iteration in range(1, 11)
)

HUBS_AND_AUTHORITIES_SQL = f"""
    WITH {GRAPH}, hubs_0 AS (SELECT user_id, 1::DOUBLE AS hub FROM degrees), {_HITS_ITERATION_CTES}
    SELECT user_id, coalesce(authority, 0) AS authority, coalesce(hub, 0) AS hub
    FROM degrees LEFT JOIN authorities_10 USING (user_id) LEFT JOIN hubs_10 USING (user_id)"""


def top_ranked_vs_top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 100 users by PageRank with the top 100 by follower count."""
    graph = inputs.load_graph(spark, data_dir)
    return ranking.ranked_vs_followed(graph, ranking.pagerank(graph))


TOP_RANKED_VS_TOP_FOLLOWED_SQL = f"""
    WITH {GRAPH}, {pagerank_ctes()},
    places AS (
        SELECT user_id, page_rank, followers,
               row_number() OVER (ORDER BY round(page_rank * n, 6) DESC, user_id) AS by_rank,
               row_number() OVER (ORDER BY followers DESC, user_id) AS by_followers
        FROM ranks_10 JOIN (SELECT *, count(*) OVER () AS n FROM degrees) USING (user_id))
    SELECT user_id, page_rank, followers, if(by_rank <= 100, by_rank, NULL)::INT AS rank_place,
           if(by_followers <= 100 AND followers > 0, by_followers, NULL)::INT AS follower_place
    FROM places WHERE rank_place IS NOT NULL OR follower_place IS NOT NULL"""


def rank_by_follower_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PageRank by follower count, in power-of-two buckets."""
    graph = inputs.load_graph(spark, data_dir)
    return ranking.rank_by_follower_band(graph, ranking.pagerank(graph))


RANK_BY_FOLLOWER_BAND_SQL = f"""
    WITH {GRAPH}, {pagerank_ctes()}
    SELECT if(followers = 0, 0, pow(2, floor(log2(greatest(followers, 1)))))::BIGINT AS band, count(*) AS users,
           sum(page_rank) AS total_rank, min(page_rank) AS min_rank, max(page_rank) AS max_rank
    FROM ranks_10 JOIN degrees USING (user_id) GROUP BY band"""
