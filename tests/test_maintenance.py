"""Recrawl, purge and sharding jobs: correctness, failure recovery and idempotency."""

from collections import Counter, defaultdict

import pytest

from kithgraph import cli
from kithgraph.jobs import purge, recrawl
from kithgraph.plans.skew import KeySet
from kithgraph.sources import files
from kithgraph.sources.dataset import SCHEMAS
from tests import brute_force
from tests.odd_data import LINK_FARM_USERS, HUB
from tests.support import assert_rows, rows_of, write_lines

BANNED_USERS = {*LINK_FARM_USERS, HUB, 1, 9999, 12345}


def inject_file_failure(monkeypatch, function_name: str, path_suffix: str) -> None:
    """Simulate a killed job by failing a file operation when its last path ends with ``path_suffix``."""
    original = getattr(files, function_name)

    def fail_on_suffix(spark, *paths):
        if paths[-1].endswith(path_suffix):
            raise InterruptedError
        original(spark, *paths)

    monkeypatch.setattr(files, function_name, fail_on_suffix)


def apply_recrawl(
    edges: brute_force.Edges, crawl: brute_force.Edges
) -> brute_force.Edges:
    return {
        edge for edge in edges if edge[0] not in {follower for follower, _ in crawl}
    } | crawl


def compute_edge_diff(old: brute_force.Edges, new: brute_force.Edges) -> list[tuple]:
    return [(*edge, "added" if edge in new else "removed") for edge in old ^ new]


@pytest.mark.parametrize(
    "function, ending, applied",
    [("write_small_file", "", False), ("rename", "changes", True)],
    ids=["before", "after"],
)
def test_recrawl_resumes_after_failure_before_or_after_commit(
    spark, tmp_path, monkeypatch, function, ending, applied
):
    old = {(1, 2), (1, 3), (2, 3)}
    new = {(1, 3), (1, 4), (2, 3)}
    table_path = str(tmp_path / "table")
    changes_path = tmp_path / "changes"
    recrawl.CrawledGraph(spark, table_path).load(
        spark.createDataFrame(list(old), SCHEMAS["follow_edges"])
    )
    args = [
        "recrawl",
        write_lines(tmp_path / "crawl", "1\t3", "1\t4"),
        table_path,
        str(changes_path),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_file_failure(patch, function, ending)
        cli.main(args)
    assert_rows(recrawl.CrawledGraph(spark, table_path).read(), new if applied else old)
    assert not changes_path.exists()

    assert cli.main(args) == cli.main(args) == 0
    assert (
        cli.main(
            [
                "recrawl",
                write_lines(tmp_path / "other", "1\t5"),
                table_path,
                str(changes_path),
            ]
        )
        == cli.REFUSED
    )
    assert_rows(spark.read.parquet(str(changes_path)), compute_edge_diff(old, new))
    assert_rows(recrawl.CrawledGraph(spark, table_path).read(), new)


def test_late_retry_writes_changes_without_overwriting_newer_crawl(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "table")
    recrawl.CrawledGraph(spark, table_path).load(
        spark.createDataFrame([(1, 2)], SCHEMAS["follow_edges"])
    )
    older_args, newer_args = (
        [
            "recrawl",
            write_lines(tmp_path / f"crawl-{dst}", f"1\t{dst}"),
            table_path,
            str(tmp_path / f"changes-{dst}"),
        ]
        for dst in (3, 4)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_file_failure(patch, "rename", "changes-3")
        cli.main(older_args)
    assert [cli.main(args) for args in (newer_args, older_args, older_args)] == [
        0,
        0,
        0,
    ]
    assert_rows(
        spark.read.parquet(older_args[-1]), compute_edge_diff({(1, 2)}, {(1, 3)})
    )
    assert_rows(
        spark.read.parquet(newer_args[-1]), compute_edge_diff({(1, 3)}, {(1, 4)})
    )
    assert_rows(recrawl.CrawledGraph(spark, table_path).read(), [(1, 4)])


def test_visited_users_can_lose_all_edges_within_max_loss(spark, tmp_path):
    old = {(1, 2), (1, 3), (2, 1), (2, 3), (3, 1)}
    new = {(1, 2), (1, 5), (3, 1)}
    table_path, changes_path, visited_path = (
        str(tmp_path / name) for name in ("table", "changes", "visited")
    )
    recrawl.CrawledGraph(spark, table_path).load(
        spark.createDataFrame(list(old), SCHEMAS["follow_edges"])
    )
    spark.createDataFrame([(2,), (2,), (9,), (None,)], "user_id int").write.parquet(
        visited_path
    )
    crawl_path = write_lines(tmp_path / "crawl", "1\t2", "1\t5")
    args = [
        "recrawl",
        crawl_path,
        table_path,
        changes_path,
        "--visited-path",
        visited_path,
        "--max-loss",
    ]
    assert cli.main([*args, "0.7"]) == cli.main([*args, "nan"]) == cli.REFUSED
    assert_rows(recrawl.CrawledGraph(spark, table_path).read(), old)
    assert not files.exists(spark, changes_path)

    assert cli.main([*args, "0.75"]) == 0
    assert_rows(spark.read.parquet(changes_path), compute_edge_diff(old, new))
    assert_rows(recrawl.CrawledGraph(spark, table_path).read(), new)


def test_purge_fails_if_banned_user_remains(spark, tmp_path, odd_files, monkeypatch):
    purge.store_dataset_job(spark, odd_files, str(tmp_path))
    monkeypatch.setattr(KeySet, "drop", lambda self, df, column: df)
    with pytest.raises(purge.IncompletePurgeError):
        purge.purge_accounts_job(
            spark, f"{odd_files}/account_reviews.parquet", str(tmp_path), "may"
        )


def test_add_rows_does_not_reintroduce_purged_users(
    spark, tmp_path, empty_dir, monkeypatch
):
    store_path = str(tmp_path / "store")
    input_path = str(tmp_path / "arrivals")
    dataset = purge.StoredDataset(spark, store_path)
    rows = [(5, 7), (8, 5), (5, 6), (5, 6), (None, 7), (None, 6)]
    spark.createDataFrame(rows, SCHEMAS["follow_edges"]).select(
        "followee", "follower"
    ).write.parquet(input_path)
    args = ["add-rows", "follow_edges", input_path, store_path]
    assert cli.main([*args, "monday"]) == cli.REFUSED
    dataset.load(empty_dir)
    assert cli.main([*args, "monday"]) == cli.main([*args, "monday"]) == 0
    assert_rows(dataset.table("follow_edges").read(), [(None, 1), *rows])

    dataset.purge(spark.createDataFrame([(7,), (None,)], "user_id int"), "finished 1/2")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_file_failure(patch, "write_small_file", "+follow_events")
        dataset.purge(spark.range(7, 9).toDF("user_id"), "stopped")
    assert cli.main([*args, "tuesday"]) == 0
    assert_rows(dataset.banned(), [(7,), (8,)])
    assert_rows(
        dataset.table("follow_edges").read(),
        [(None, 1), *[(5, 6), (5, 6), (None, 6)] * 2],
    )


def compute_greedy_edge_cut(
    edges: brute_force.Edges, num_shards: int, capacity: int
) -> int:
    """Count cross-shard edges after assigning each user, in id order, to the non-full shard it has most edges with."""
    neighbours = defaultdict(list)
    shard_by_user = {}
    shard_sizes = Counter()
    for src, dst in [*edges, *brute_force.reverse_edges(edges)]:
        neighbours[src].append(dst)
    for user in sorted(neighbours):
        edges_by_shard = Counter(
            shard_by_user.get(neighbour) for neighbour in neighbours[user]
        )
        available_shards = (
            shard for shard in range(num_shards) if shard_sizes[shard] < capacity
        )
        shard_by_user[user] = min(
            available_shards,
            key=lambda shard: (-edges_by_shard[shard], shard_sizes[shard]),
        )
        shard_sizes[shard_by_user[user]] += 1
    return sum(shard_by_user[src] != shard_by_user[dst] for src, dst in edges)
