"""Shuffle volume and shuffle file retention of the expensive analyses."""

import re
import time
from contextlib import suppress
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithgraph import Graph
from kithgraph.jobs.resumable import ResumableRun
from kithgraph.jobs.upkeep import EdgeTable
from kithgraph.learning import anomalies
from kithgraph.operators import (
    changes,
    components,
    origins,
    ranking,
)
from kithgraph.plans import links, packed, parcels, scratch, skew
from kithgraph.queries.ranking import warm_start_drift
from tests.support import assert_rows

USERS, FOLLOWS = 20_000, 4
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.fixture
def graph(spark):
    """Build a random graph with a few followees per user and its edges spread over several files."""
    edges = spark.range(USERS * FOLLOWS).selectExpr(
        f"id % {USERS}", f"pmod(xxhash64(id), {USERS})"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield Graph(edges.toDF("follower", "followee")).prepare()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def bytes_per_edge(spark, graph, monkeypatch):
    """Yield a function that runs an analysis and returns the cumulative shuffle bytes per graph edge."""
    existing_files = list_shuffle_files(spark)
    file_sizes = {}
    write = scratch.write_measured

    def record_file_sizes():
        for file in list_shuffle_files(spark) - existing_files - file_sizes.keys():
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def measure(analysis) -> float:
        analysis().write.format("noop").mode("overwrite").save()
        record_file_sizes()
        return sum(file_sizes.values()) / graph.edge_count

    monkeypatch.setattr(
        scratch, "write_measured", lambda *args: (write(*args), record_file_sizes())[0]
    )
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    yield measure
    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


@pytest.fixture
def ring(spark):
    """Build a directed cycle of six users."""
    return Graph(
        spark.range(6, numPartitions=1).selectExpr(
            "id AS follower", "(id + 1) % 6 AS followee"
        )
    )


def get_shuffle_keys(df) -> set[tuple[str, ...]]:
    """Return the hash partitioning column names of each shuffle in the executed plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {
        tuple(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    }


@pytest.fixture
def shuffled_by(monkeypatch):
    """Record the shuffle keys of every snapshot, as returned by :func:`get_shuffle_keys`."""
    keys, write = set(), scratch.write_measured

    def record_keys_and_write(df, *args):
        keys.update(get_shuffle_keys(df))
        return write(df, *args)

    monkeypatch.setattr(scratch, "write_measured", record_keys_and_write)
    return keys


def test_followee_signatures_are_not_shuffled(graph, bytes_per_edge):
    assert bytes_per_edge(lambda: anomalies._count_similar_accounts(graph)) < 200


@pytest.fixture
def sent_rows(monkeypatch):
    """Record the number of state rows that each hop sends along the links."""
    counts, deliver = [], links.Links.deliver
    monkeypatch.setattr(
        links.Links,
        "deliver",
        lambda self, state: (counts.append(state.count()), deliver(self, state))[1],
    )
    return counts


def test_main_component_is_traversed_only_once(spark, monkeypatch):
    """The user with the highest label follows a clique member; that label must not mask the clique's component."""
    outsider, *members = (
        row.id for row in spark.range(5).orderBy(F.desc(F.xxhash64("id"))).collect()
    )
    arcs = [(outsider, members[0]), *permutations(members, 2)]
    seed_counts, run = [], links.LabelPropagation.run
    monkeypatch.setattr(
        links.LabelPropagation,
        "run",
        lambda self, state: (seed_counts.append(state.count()), run(self, state))[1],
    )
    actual = components.strong_components(
        Graph(spark.createDataFrame(arcs, "follower long, followee long"))
    )
    assert_rows(
        actual,
        [
            (outsider, outsider, 1, False),
            *((user, min(members), 4, True) for user in members),
        ],
    )
    assert seed_counts == [2]


@pytest.fixture
def crawl_and_log(spark, monkeypatch):
    """Return a 100-edge chain and an unfollow event for its first edge, with sorts sized at five rows per task."""
    monkeypatch.setattr(skew, "ROWS_PER_SORT", 5, raising=False)
    unfollow_exprs = (
        "1L AS event_id",
        "0L AS follower",
        "1L AS followee",
        "'unfollow' AS event_kind",
    )
    events = spark.range(1).selectExpr(
        *unfollow_exprs, "timestamp_seconds(0) AS event_time"
    )
    return spark.range(100).selectExpr("id AS follower", "id + 1 AS followee"), events


def get_shuffle_partition_counts(df) -> dict[str, set[int]]:
    """Return the explicit shuffle partition counts in the executed plan, keyed by first partitioning column."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    counts = {}
    for key, count in re.findall(
        r"hashpartitioning\((\w+)#[^)]*, (\d+)\), REPARTITION_BY_NUM", plan
    ):
        counts.setdefault(key, set()).add(int(count))
    return counts


def test_daily_graph_size_scales_sort_partitions_with_crawl_size(crawl_and_log):
    actual = changes.daily_graph_size(*crawl_and_log)
    assert get_shuffle_partition_counts(actual) == {"follower": {21}, "user_id": {21}}
    assert_rows(actual.drop("event_date"), [(100, 99, 0, 1)])


def test_follow_history_scales_sort_partitions_with_crawl_size(crawl_and_log):
    actual = changes.follow_history(*crawl_and_log)
    assert get_shuffle_partition_counts(actual) == {"follower": {21}}
    assert_rows(
        actual.groupBy(F.col("unfollowed_at").isNull()).count(),
        [(True, 99), (False, 1)],
    )


@pytest.fixture
def row_passes(monkeypatch):
    """Record each hop that sends one row per link."""
    calls, deliver = [], links.Links.deliver
    monkeypatch.setattr(
        links.Links,
        "deliver",
        lambda self, state: (calls.append(1), deliver(self, state))[1],
    )
    return calls


def test_resumable_run_does_not_shuffle_ranks_as_rows(
    spark, ring, row_passes, tmp_path
):
    profiles = spark.range(6).selectExpr(
        "id AS user_id", "5D AS games", "0D AS movies", "0D AS music"
    )
    run_dir, ranks_dir, results_dir = (
        str(tmp_path / name) for name in ("run", "ranks", "found")
    )
    assert (
        ResumableRun(ring, profiles, run_dir, ranks_dir, results_dir, iterations=1)
        .start()
        .done
    )
    assert_rows(
        spark.read.csv(ranks_dir, "user_id long, rank double", sep="\t").agg(
            F.round(F.sum("rank"), 6)
        ),
        [(1.0,)],
    )
    assert len(row_passes) == 1


def test_ranks_stop_updating_after_converging_between_snapshots(spark, row_passes):
    """User 1 follows user 2, a dangling node."""
    rank, delta, iterations = 0.5, 1.0, 0
    while delta >= 1e-4:
        next_rank = 0.075 + 0.425 * (1 - rank)
        rank, delta, iterations = next_rank, 2 * abs(next_rank - rank), iterations + 1
    actual = ranking.pagerank_converged(
        Graph(spark.range(1).selectExpr("1L AS follower", "2L AS followee"))
    )
    assert_rows(actual, [(1, rank, iterations), (2, 1 - rank, iterations)])
    assert iterations % packed.ROUNDS_PER_SNAPSHOT and not row_passes


def test_current_edges_applies_events_without_sorting_crawl(crawl_and_log):
    actual = changes.current_edges(*crawl_and_log)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.partition("Union")[0]
    assert_rows(actual, [(user, user + 1, None) for user in range(1, 100)])


def test_large_key_set_filters_most_rows_before_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 100)
    input_counts, join = [], skew.skew_join
    monkeypatch.setattr(
        skew,
        "skew_join",
        lambda df, *args: (input_counts.append(df.count()), join(df, *args))[1],
    )
    keys = skew.KeySet(spark.range(-250, 250).selectExpr("int(id)"))
    assert_rows(
        keys.keep(spark.range(-10_000, 10_000), "id"),
        [(key,) for key in range(-250, 250)],
    )
    assert len(input_counts) == 1 and input_counts[0] < 2_000


def test_rank_movers_uses_packed_links_for_both_graphs(spark, ring, row_passes):
    actual = ranking.rank_movers(
        ring, Graph(spark.range(1).selectExpr("0L AS follower", "0L AS followee")), 2
    )
    assert_rows(
        actual,
        [(0, 1 / 6, 1.0, 6.0), *((user, 1 / 6, None, None) for user in range(1, 6))],
    )
    assert not row_passes


def test_warm_and_uniform_starts_share_packed_links(spark, odd_files, monkeypatch):
    refcounts = []
    enter = packed.PackedLinks.__enter__
    monkeypatch.setattr(
        packed.PackedLinks,
        "__enter__",
        lambda self: (refcounts.append(self._holders), enter(self))[1],
    )
    warm_start_drift(spark, odd_files)
    assert len(refcounts) == 3 and refcounts.count(0) == 1


def test_all_topics_share_packed_iterations(spark, ring, row_passes):
    profiles = spark.range(2).selectExpr(
        "id AS user_id", "5D * (1 - id) AS games", "5D * id AS movies", "0D AS music"
    )
    actual = ranking.topic_pagerank(ring, profiles, iterations=1).filter("user_id < 3")
    assert_rows(
        actual, [(0, 0.15, 0.0, None), (1, 0.85, 0.15, None), (2, 0.0, 0.85, None)]
    )
    assert not row_passes


def test_follow_origins_traces_only_followers_of_newly_followed_users(
    crawl_and_log, monkeypatch
):
    """The new edge has its own follow interval and one path; user 2 has one existing and one new follower."""
    sizes, original = [], origins._with_open_weight
    monkeypatch.setattr(
        origins,
        "_with_open_weight",
        lambda *args: (sizes.append(args[1].count()), original(*args))[1],
    )
    crawl, events = crawl_and_log
    follow_event = events.withColumns(
        {"followee": F.col("followee") + 1, "event_kind": F.lit("follow")}
    )
    assert_rows(origins.follow_origins(crawl, follow_event), [(1, 0, 2, False, 1, 1)])
    assert sizes == [2, 2]


def test_hubs_and_authorities_uses_packed_links_in_both_directions(spark, row_passes):
    graph = Graph(
        spark.createDataFrame([(1, 3), (2, 3), (2, 4)], "follower long, followee long")
    )
    actual = ranking.hubs_and_authorities(graph, iterations=2)
    assert_rows(
        actual, [(1, 0.0, 5 / 13), (2, 0.0, 8 / 13), (3, 5 / 8, 0.0), (4, 3 / 8, 0.0)]
    )
    assert not row_passes


def test_large_graph_degrees_are_counted_in_packed_batches(
    graph, bytes_per_edge, monkeypatch
):
    monkeypatch.setattr(packed, "MANY_EDGES", 0)
    monkeypatch.setattr(packed, "LINKS_PER_BLOCK", 9_000)
    assert bytes_per_edge(lambda: Graph._degrees.func(graph).rows) < 6
    assert_rows(Graph(graph.edges).degrees, graph.degrees.collect())


@pytest.fixture
def few_broadcasts(spark):
    """Disable automatic broadcast joins to mimic a large graph, whose per-user tables are too big to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_links_and_ranks_are_shuffled_in_packed_batches(graph, bytes_per_edge):
    assert bytes_per_edge(lambda: ranking.pagerank(graph, iterations=1)) < 13


def test_converging_ranks_are_delta_encoded():
    rule = ranking._convergence_rule(0.85, 1e-4)
    previous_ranks = np.random.default_rng(1).random(10_000)
    state = {
        "page_rank": previous_ranks * (1 + 1e-6),
        "previous": previous_ranks,
        "followees": np.full(10_000, 3),
    }
    deltas, _, _ = rule.tell(state)
    assert (previous_ranks / 3 + deltas[:, 0] == state["page_rank"] / 3).all()
    assert len(parcels.make_array_codec()[0](deltas)) < 5.5 * len(previous_ranks)


def test_dangling_nodes_are_skipped_in_intermediate_iterations(
    spark, graph, bytes_per_edge
):
    """Three quarters of the edges point to a dangling node with no other edge."""
    sink_edges = spark.range(12 * USERS).selectExpr(
        f"pmod(xxhash64(id, 1), {USERS}) AS follower", "-1 - id AS followee"
    )
    sink_graph = Graph(graph.edges.union(sink_edges)).prepare()
    setup_bytes = bytes_per_edge(lambda: sink_graph.vertices)
    short_run_bytes = (
        bytes_per_edge(lambda: ranking.pagerank(sink_graph, iterations=5)) - setup_bytes
    )
    long_run_bytes = (
        bytes_per_edge(lambda: ranking.pagerank(sink_graph, iterations=10))
        - setup_bytes
        - short_run_bytes
    )
    assert (long_run_bytes - short_run_bytes) / 5 < 8


def test_topic_pagerank_shuffle_size_is_bounded(spark, graph, bytes_per_edge):
    profiles = spark.range(0, USERS, 3).selectExpr(
        "id AS user_id", "5D AS games", "id % 6D AS movies", "0D AS music"
    )
    assert (
        bytes_per_edge(lambda: ranking.topic_pagerank(graph, profiles, iterations=1))
        < 20
    )


def test_intra_community_ranks_are_shuffled_once_per_user(
    spark, graph, bytes_per_edge, monkeypatch
):
    """Communities have twenty users with hashed ids, each following about eight other members."""
    monkeypatch.setattr(packed, "LINKS_WORTH_A_TASK", 10)
    user_expr = f"id % {USERS}"
    endpoint_exprs = (
        f"xxhash64({user_expr})",
        f"xxhash64({user_expr} - id % 20 + pmod(xxhash64(id, 1), 20))",
    )
    clustered = Graph(
        spark.range(10 * USERS).selectExpr(*endpoint_exprs).toDF("follower", "followee")
    ).prepare()
    topic_exprs = (
        f"double(pmod(xxhash64(user_id, '{topic}'), 6)) AS {topic}"
        for topic in ("games", "movies", "music")
    )
    profiles = clustered.vertices.selectExpr("user_id", *topic_exprs)
    setup_bytes = bytes_per_edge(lambda: clustered.vertices)
    total_bytes = (
        bytes_per_edge(lambda: ranking.topic_pagerank(clustered, profiles))
        - setup_bytes
    ) * graph.edge_count
    assert total_bytes / clustered.edge_count < 100
