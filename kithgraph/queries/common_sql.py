"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries follow the definitions as directly as SQL allows. They are meant for validating results on
small datasets, not for running at scale.
"""

from __future__ import annotations

CRAWL = "SELECT follower, followee FROM follow_edges WHERE follower IS NOT NULL AND followee IS NOT NULL"


def graph_ctes(edges_sql: str, prefix: str = "") -> str:
    """Build the deduplicated ``edges`` CTE and the ``degrees`` CTE from an edge query."""
    return f"""
    {prefix}edges AS MATERIALIZED (SELECT DISTINCT follower, followee FROM ({edges_sql})),
    {prefix}degrees AS MATERIALIZED (
        SELECT user_id, sum(incoming)::BIGINT AS followers, sum(1 - incoming)::BIGINT AS followees
        FROM (SELECT followee AS user_id, 1 AS incoming FROM {prefix}edges
              UNION ALL SELECT follower, 0 FROM {prefix}edges)
        GROUP BY user_id)"""


def profile_ctes(source_table: str) -> str:
    """Build the ``profiles`` (one row per user), unpivoted ``frequencies`` and ``interests`` CTEs."""
    return f"""
    profiles AS MATERIALIZED (
        SELECT user_id, max(games) AS games, max(movies) AS movies, max(music) AS music, count(*) AS copies
        FROM {source_table} WHERE user_id IS NOT NULL GROUP BY user_id),
    frequencies AS MATERIALIZED (
        SELECT user_id, 'games' AS topic, games AS freq FROM profiles
        UNION ALL SELECT user_id, 'movies', movies FROM profiles
        UNION ALL SELECT user_id, 'music', music FROM profiles),
    interests AS MATERIALIZED (SELECT * FROM frequencies WHERE freq >= 3)"""


GRAPH = graph_ctes(CRAWL)
PROFILES = profile_ctes("topic_profiles")

SCORED_VERTICES = """
    scored AS MATERIALIZED (
        SELECT d.*, coalesce((SELECT max(score) FROM user_scores s
                              WHERE s.user_id = d.user_id AND isfinite(score) AND score > 0), 0) AS score
        FROM degrees d)"""

UNIFORM_WALK = """
    SELECT '' AS walk, user_id, 1 / count(*) OVER () AS restart, 1 / count(*) OVER () AS page_rank
    FROM {prefix}degrees"""


def pagerank_ctes(
    initial_ranks_sql: str = UNIFORM_WALK, prefix: str = "", iterations: int = 10
) -> str:
    """Build CTEs ``ranks_0`` to ``ranks_<iterations>`` from a query with one row per ``walk`` and vertex."""
    ctes = [
        f"{prefix}ranks_0 AS MATERIALIZED ({initial_ranks_sql.format(prefix=prefix)})"
    ]
    for iteration in range(1, iterations + 1):
        previous_cte = f"{prefix}ranks_{iteration - 1}"
        ctes.append(
            f"""
    {prefix}ranks_{iteration} AS MATERIALIZED (
        SELECT walk, user_id, restart,
               0.15 * restart + 0.85 * (coalesce(received, 0) + dangling * restart) AS page_rank,
               page_rank AS previous, dangling
        FROM (SELECT walk, user_id, restart, page_rank FROM {previous_cte})
        LEFT JOIN (SELECT walk, followee AS user_id, sum(page_rank / followees) AS received
                   FROM {previous_cte} r JOIN {prefix}degrees USING (user_id)
                   JOIN {prefix}edges ON follower = r.user_id GROUP BY ALL) USING (walk, user_id)
        JOIN (SELECT walk, coalesce(sum(page_rank) FILTER (followees = 0), 0) AS dangling
              FROM {previous_cte} JOIN {prefix}degrees USING (user_id) GROUP BY walk) USING (walk))"""
        )
    return ",".join(ctes)


def recommendation_ctes(
    interests: str = "interests", prefix: str = "", top_k: int = 1, iterations: int = 10
) -> str:
    """Build the ``candidates`` (``top_k`` per vertex and topic) and ``recommendations`` (best per vertex) CTEs."""
    ctes = [f"""
    {prefix}candidates_0 AS MATERIALIZED (
        SELECT user_id, topic, freq, user_id AS origin, 0 AS hops
        FROM {interests} JOIN {prefix}degrees USING (user_id))"""]
    for iteration in range(1, iterations + 1):
        previous_cte = f"{prefix}candidates_{iteration - 1}"
        ctes.append(
            f"""
    {prefix}candidates_{iteration} AS MATERIALIZED (
        SELECT * FROM (
            SELECT user_id, topic, freq, origin, min(hops) AS hops
            FROM (SELECT * FROM {previous_cte}
                  UNION ALL
                  SELECT followee, c.topic, c.freq, c.origin, c.hops + 1
                  FROM {previous_cte} c JOIN {prefix}edges ON follower = c.user_id
                  JOIN {prefix}candidates_0 fan ON fan.user_id = followee AND fan.topic = c.topic)
            GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY user_id, topic ORDER BY freq DESC, origin DESC) <= {top_k})"""
        )
    ctes.append(
        f"""
    {prefix}candidates AS (SELECT * FROM {prefix}candidates_{iterations}),
    {prefix}recommendations AS (
        SELECT user_id, origin AS rec_id, freq AS rec_freq, topic, hops FROM {prefix}candidates
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY freq DESC, origin DESC, hops, topic) = 1)"""
    )
    return ",".join(ctes)


def to_utc_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


CHANGES = f"""
    changes AS MATERIALIZED (
        SELECT DISTINCT event_id, follower, followee, event_kind = 'follow' AS is_follow,
               {to_utc_sql("event_time")} AS event_time
        FROM follow_events
        WHERE event_kind IN ('follow', 'unfollow')
          AND follower IS NOT NULL AND followee IS NOT NULL AND event_time IS NOT NULL),
    timeline AS MATERIALIZED (
        SELECT * FROM changes
        UNION ALL SELECT DISTINCT NULL, follower, followee, true, NULL FROM ({CRAWL})),
    current_edges AS MATERIALIZED (
        SELECT follower, followee, event_time AS last_follow_time FROM timeline
        QUALIFY row_number() OVER (PARTITION BY follower, followee
                                   ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1 AND is_follow)"""

LAST_UPDATES = f"""
    last_updates AS MATERIALIZED (
        SELECT user_id, topic, freq, {to_utc_sql("event_time")} AS updated_at FROM profile_updates
        WHERE user_id IS NOT NULL AND topic IS NOT NULL AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, topic ORDER BY event_time DESC, update_id DESC) = 1)"""

CURRENT_FREQUENCIES = f"""{PROFILES}, {LAST_UPDATES},
    current_frequencies AS MATERIALIZED (
        SELECT * FROM last_updates
        UNION ALL SELECT *, NULL FROM frequencies ANTI JOIN last_updates USING (user_id, topic))"""


def parse_id_sql(field: str) -> str:
    """Return SQL that parses a text field as a BIGINT ID, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({field}) AS BIGINT) END"


def parse_number_sql(field: str) -> str:
    """Return SQL that parses a text field as a DOUBLE, or null if it is invalid."""
    pattern = r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity) *"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST(trim({field}) AS DOUBLE) END"


def tab_field_sql(position: int) -> str:
    """Return SQL that extracts a tab-separated field (1-based) from ``raw_line``, or an empty string if missing."""
    return f"split_part(raw_line, chr(9), {position})"
