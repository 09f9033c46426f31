"""Scalability properties: balanced partitions, bounded query plans and scratch space cleanup."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kithgraph import Graph, pagerank, temporary_snapshots
from kithgraph.plans import ordering, scratch, skew
from kithgraph.queries import structure
from tests.support import assert_rows, rows_of


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500 + 1) AS key", "id AS user_id", "id % 7 AS value"
    )


def test_only_keys_exceeding_partition_share_are_hot(lopsided):
    hot_keys = skew.HotKeys.find(lopsided, "key")
    assert_rows(lopsided.filter(hot_keys.holds("key")).select("key").distinct(), [(0,)])
    assert not skew.HotKeys.find(lopsided, "user_id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key long, name string"
    )
    assert_rows(
        skew.skew_join(lopsided, lookup, "key", how),
        rows_of(lopsided.join(lookup, "key", how)),
    )


def test_narrower_join_key_type_matches_hot_keys(spark, lopsided):
    int_key_df = spark.createDataFrame([(0, 9.0)], "user_id int, games double")
    graph = Graph(lopsided.selectExpr("key AS follower", "user_id AS followee"))
    assert graph.attach(graph.edges, "follower", int_key_df).count() == 10_000
    with graph.links() as links:
        assert links.deliver(int_key_df).count() == 10_000


def test_inner_loop_preserves_outer_loop_cache(spark):
    graph = Graph(spark.range(4).selectExpr("id AS follower", "id + 1 AS followee"))
    with graph.links() as links:
        pagerank(graph, iterations=1)
        assert "InMemoryTableScan" in get_executed_plan(links.deliver(graph.vertices))


def test_group_totals_match_window_aggregation(lopsided):
    window = Window.partitionBy("key")
    expected = lopsided.withColumns(
        {"total": F.sum("value").over(window), "least": F.min("user_id").over(window)}
    )
    actual = skew.with_group_totals(
        lopsided, "key", total=(F.sum, "value"), least=(F.min, "user_id")
    )
    assert_rows(actual, rows_of(expected))


@pytest.mark.parametrize(("fold", "with_current"), [(F.sum, True), (F.min, False)])
def test_running_aggregates_match_window_aggregation(lopsided, fold, with_current):
    order = [F.desc("value"), "user_id"]
    hot_keys = skew.HotKeys.find(lopsided, "key")
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, with_current - 1)
    )
    actual = ordering.running_agg_by_group(
        lopsided,
        ["key"],
        order,
        hot_keys,
        "so_far",
        fold,
        F.col("user_id"),
        with_current,
    )
    assert_rows(
        actual, rows_of(lopsided.withColumn("so_far", fold("user_id").over(window)))
    )


def test_high_degree_user_is_distributed_across_partitions(lopsided):
    graph = Graph(lopsided.selectExpr("key AS follower", "user_id AS followee"))
    with graph.links() as links:
        partition_sizes = dict(
            rows_of(
                links.deliver(graph.vertices).groupBy(F.spark_partition_id()).count()
            )
        )
    assert (
        sum(partition_sizes.values()) == 30_000
        and max(partition_sizes.values()) < 30_000 / 4
    )


def test_top_k_limit_is_applied_before_shuffle(spark, odd_files):
    assert "TakeOrderedAndProject" in get_executed_plan(
        structure.top_followed(spark, odd_files)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(structure.notable_followers(spark, odd_files)),
    )


@pytest.mark.parametrize(
    "query",
    [
        structure.graph_size,
        structure.graph_health_summary,
        structure.degree_distribution,
    ],
)
def test_summaries_scan_crawl_once(spark, odd_files, query):
    assert get_executed_plan(query(spark, odd_files)).count("FileScan") == 1


def test_loop_truncates_lineage_and_releases_cache_and_snapshots(spark, odd_files):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    cached_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    existing_snapshots = set(checkpoint_dir.glob("kithgraph-*/*"))
    with temporary_snapshots():
        plan = get_executed_plan(
            pagerank(
                Graph(spark.read.parquet(f"{odd_files}/follow_edges.parquet")),
                iterations=3,
            )
        )
        assert "Join" not in plan and "Exchange" not in plan
        assert len(set(checkpoint_dir.glob("kithgraph-*/*")) - existing_snapshots) == 3
    assert set(checkpoint_dir.glob("kithgraph-*/*")) == existing_snapshots
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_rdd_count


def test_graph_is_reusable_across_snapshot_scopes(spark):
    graph = Graph(
        spark.range(4).selectExpr("id AS follower", "(id + 1) % 4 AS followee")
    )
    for _ in range(2):
        with temporary_snapshots():
            assert_rows(
                pagerank(graph, iterations=1), [(user, 0.25) for user in range(4)]
            )


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(yarn_session)
