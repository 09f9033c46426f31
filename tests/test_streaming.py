"""Correctness of streaming jobs under out-of-order arrival, redelivery and crashes."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from kithgraph import cli
from kithgraph.sources import tables
from kithgraph.sources.dataset import SCHEMAS, read_table
from kithgraph.sources.tables import CommitLog
from kithgraph.streaming import graph
from kithgraph.streaming.events import TrendingUsers
from kithgraph.streaming.graph import EdgeFileCounts, LiveTopFollowed
from tests.odd_data import HUB, START, write_table
from tests.support import assert_rows, write_lines

DAY, HOUR = timedelta(days=1), timedelta(hours=1)


def crash_in_next_commit(monkeypatch, run_job):
    """Run the job twice, failing its commit first after the data write and then after the commit marker write."""
    commit = CommitLog.commit

    def fail_before_marker(log, name, write, *args):
        return commit(log, name, lambda attempt: (write(attempt), 1 / 0), *args)

    def fail_after_marker(log, name, write, *args):
        return commit(log, name, write, *args) and 1 / 0

    for failing_commit in (fail_before_marker, fail_after_marker):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "commit", failing_commit)
            run_job()


def test_top_k_is_rebuilt_when_reserve_candidates_are_exhausted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph, "RESERVE_PER_PLACE", 2)
    crawl = [(follower, user) for user in (2, 3, 4) for follower in range(user)]
    job = LiveTopFollowed(
        spark,
        str(tmp_path),
        spark.createDataFrame(crawl, SCHEMAS["follow_edges"]),
        count=1,
    )
    for batch_id, (followee, expected_top_row) in enumerate(
        [(4, (3, 1, 3, 0)), (3, (2, 1, 2, 0))]
    ):
        event_rows = [
            (10 * batch_id + follower, follower, followee, "unfollow", START, START)
            for follower in range(3)
        ]
        job.apply(
            spark.createDataFrame(event_rows, SCHEMAS["follow_events"]),
            f"batch-{batch_id}",
        )
        assert_rows(job.read(), [expected_top_row])


def test_trending_recounts_only_followees_in_batch(spark, tmp_path):
    job = TrendingUsers(spark, str(tmp_path))
    for batch_id, edges in enumerate([[(1, 7), (2, 7), (1, 8)], [(2, 8)]]):
        event_rows = [
            (10 * batch_id + i, *edge, "follow", START, START)
            for i, edge in enumerate(edges)
        ]
        job.apply(
            spark.createDataFrame(event_rows, SCHEMAS["follow_events"]),
            f"batch-{batch_id}",
        )
    assert_rows(
        job.results.batch("batch-1").select("user_id", "new_followers"), [(8, 2)] * 4
    )
    assert_rows(job.read().select("user_id", "place"), [(7, 1), (8, 2)] * 4)


def test_catch_up_cli_processes_pending_events(spark, tmp_path, odd_files):
    write_table(
        tmp_path / "inbox", "follow_events", [(1, 424242, HUB, "follow", START, START)]
    )
    args = ["catch-up", "top-followed", str(tmp_path / "inbox"), str(tmp_path / "job")]
    assert cli.main(args) == cli.REFUSED
    assert cli.main([*args, "--data-dir", odd_files]) == 0
    job = LiveTopFollowed(
        spark, str(tmp_path / "job"), read_table(spark, odd_files, "follow_edges")
    )
    assert_rows(
        job.read().filter("net_change != 0").select("user_id", "place", "net_change"),
        [(HUB, 1, 1)],
    )


def test_edge_file_counts_deduplicates_and_quarantines_across_crashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 300)
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    # The malformed lines are synthetic test data.
    write_lines(inbox / "first.tsv", "1\t2", "01\t2", "2\t2", "oops", "oops", "")
    EdgeFileCounts(spark, job_dir).catch_up(str(inbox))
    assert (tmp_path / "job" / "size.txt").read_text() == "num_vertices=2\nnum_edges=2"

    write_lines(inbox / "second.tsv", "1\t2", "3\t2", "3")
    os.utime(write_lines(inbox / "written long ago.tsv", "3\t2", "2\t4"), (0, 1e9))
    crash_in_next_commit(
        monkeypatch,
        lambda: EdgeFileCounts(spark, job_dir).catch_up(str(inbox), files_per_batch=1),
    )
    job = EdgeFileCounts(spark, job_dir)
    query = job.start(str(inbox), "100 milliseconds", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    assert not query.lastProgress["stateOperators"]
    assert_rows(job.read(), [(2, 3), (4, 1)])
    assert_rows(
        job.quarantined(),
        [("first.tsv", "oops"), ("first.tsv", "oops"), ("second.tsv", "3")],
    )
    assert (tmp_path / "job" / "size.txt").read_text() == "num_vertices=4\nnum_edges=4"
