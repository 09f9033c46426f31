"""Incrementally updated tables under replayed, out-of-order and interrupted batches."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kithgraph.jobs import upkeep
from kithgraph.jobs.reports import RECOMMENDATIONS_SCHEMA
from kithgraph.queries.changes import MERGE_FOLLOW_EVENTS_SQL, UPSERT_PROFILES_SQL
from kithgraph.sources import tables
from kithgraph.sources.dataset import SCHEMAS, read_table
from tests.odd_data import START
from tests.support import assert_rows, rows_of


def test_failed_batch_is_not_committed_and_rerun_resumes(spark, tmp_path):
    days = [START + timedelta(days=day) for day in range(3)]
    event_rows = [
        (day, 1, 10 + day, "follow", timestamp, timestamp)
        for day, timestamp in enumerate(days)
    ]
    events = spark.createDataFrame(event_rows, SCHEMAS["follow_events"])
    table = upkeep.EdgeTable(spark, str(tmp_path))

    def merge_failing_on_second_day(batch, batch_name):
        return table.merge(
            batch.filter(F.assert_true(F.col("followee") != 11).isNull()), batch_name
        )

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        upkeep.apply_daily_batches(events, merge_failing_on_second_day)
    reopened = upkeep.EdgeTable(spark, str(tmp_path))
    assert_rows(reopened.read().select("followee"), [(10,)])
    assert upkeep.apply_daily_batches(events, reopened.merge) == 2
    assert upkeep.apply_daily_batches(events, reopened.merge) == 0
    assert_rows(reopened.read().select("followee"), [(10,), (11,), (12,)])


def test_recommendations_are_inserted_updated_and_deleted(spark, tmp_path):
    old_rows = [(1, 1, 4.0), (2, 1, 4.0), (3, 3, 5.0)]
    new_rows = [(1, 1, 4.0), (2, 4, 6.0), (4, 4, 6.0)]
    old_df, new_df = (
        spark.createDataFrame(rows, RECOMMENDATIONS_SCHEMA)
        for rows in (old_rows, new_rows)
    )
    table = upkeep.RecommendationTable(spark, str(tmp_path))
    table.refresh(old_df, "monday")
    expected_changes = [
        (2, 1, 4.0, 4, 6.0),
        (3, 3, 5.0, None, None),
        (4, None, None, 4, 6.0),
    ]
    for _ in range(2):
        assert_rows(table.refresh(new_df, "tuesday"), expected_changes)
        assert_rows(table.read(), new_rows)
    assert rows_of(table.refresh(new_df, "wednesday")) == []
    table.refresh(old_df, "thursday")
    assert_rows(table.read(), old_rows)


def test_incremental_activity_with_late_events_matches_single_batch(
    spark, tmp_path, odd_files
):
    events = read_table(spark, odd_files, "follow_events")
    single_batch, incremental = (
        upkeep.ActivityTable(spark, str(tmp_path / name))
        for name in ("at_once", "by_day")
    )
    single_batch.merge(events, "all")
    upkeep.apply_daily_batches(events, incremental.merge)
    assert_rows(incremental.rolling(), rows_of(single_batch.rolling()))


def make_follow_events(spark, day, *edges):
    timestamp = START + timedelta(days=day)
    event_rows = [
        (100 * day + i, *edge, "follow", timestamp, timestamp)
        for i, edge in enumerate(edges)
    ]
    return spark.createDataFrame(event_rows, SCHEMAS["follow_events"])


def test_small_batch_avoids_full_scan_and_shuffle_of_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(tables, "COMPACT_AFTER", 1)
    table = upkeep.EdgeTable(spark, str(tmp_path))
    table.load(spark.range(50_000).selectExpr("id AS follower", "id + 1 AS followee"))
    base_files = set(tmp_path.rglob("bucket=*/*.parquet"))
    for day in range(4):
        table.merge(
            make_follow_events(spark, day, (day, day + 1), (day, 0)), f"day {day}"
        )
    gains = table.follower_gains("day 3")
    assert_rows(gains, [(0, 1)])
    assert len(base_files) >= 10 and base_files == set(
        tmp_path.rglob("bucket=*/*.parquet")
    )
    assert 1 <= sum("bucket=" in path for path in gains.inputFiles()) <= 2
    edges = table.read()
    assert edges.count() == 50_004
    assert "SortMergeJoin" not in edges._jdf.queryExecution().executedPlan().toString()


def test_lookup_with_more_keys_than_buckets_scans_fraction_of_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 4 << 20)
    monkeypatch.setattr(tables, "SLOT_BYTES", 64 << 10)
    session = spark.newSession()
    table = tables.KeyedTable(
        session, str(tmp_path), "id long, noise long", ["id"], lambda df: df
    )
    table.merge(session.range(1_000_000).withColumn("noise", F.xxhash64("id")), "start")
    table.compact_if_due()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    actual = table.lookup(session.range(12))
    assert (
        sorted(row.id for row in actual.collect()) == list(range(12))
        and len(list(tmp_path.rglob("bucket=*"))) == 3
    )
    leaves = actual._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    ]
    assert (
        12
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 100_000
    )
    assert table.lookup(session.range(5_000)).count() == 5_000


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    tables.BatchTable(spark, str(tmp_path), "id long").replace(spark.range(1))
    (other_writer_version,) = tmp_path.glob("v*")
    table = tables.BatchTable(spark, str(tmp_path), "id long")
    for size in range(2, 7):
        table.replace(spark.range(size))
    assert table.read().count() == 6 and len(list(tmp_path.glob("v*"))) == 3
    assert len(table.superseded()) == 2 and other_writer_version in map(
        Path, table.superseded()
    )


def test_compaction_bounds_directory_count_of_date_partitioned_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = tables.DatePartitionedTable(
        spark, str(tmp_path), "id long, day date", "id", "day"
    )
    for batch_id in range(10):
        table.land(
            spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
                "day", F.lit(START.date())
            ),
            f"b{batch_id}",
        )
        assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3
        assert len(list(tmp_path.glob("day=*/attempt=*"))) <= 6
    assert_rows(table.read().select("id"), [(row_id,) for row_id in range(11)])
    assert_rows(table.read(batch="b9").select("id"), [(10,)])
