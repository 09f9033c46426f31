"""Tests for the file-based jobs and their CLI commands."""

import math
from pathlib import Path

import pytest

from kithgraph import cli
from kithgraph.jobs import loading, reports, verification
from kithgraph.sources import files
from tests.support import assert_rows, rows_of, write_lines, read_output_lines

# A four-user graph with its expected results after ten iterations.
GRAPH = ["0\t2", "1\t0", "1\t2", "1\t3", "2\t3"]
TOPICS = [
    "user\tgames\tmovies\tmusic",
    "0\t0.2\t5.6\t4.2",
    "1\t5.3\t3.7\t1",
    "2\t4.5\t2.4\t3.1",
    "3\t2.5\t3.5\t4",
]
EXPECTED_RANKS = [
    "0\t0.16126908461",
    "1\t0.12564836379",
    "2\t0.29835420937",
    "3\t0.41472834221",
]
EXPECTED_RECOMMENDATIONS = ["0\t0\t5.6", "1\t1\t5.3", "2\t1\t5.3", "3\t0\t4.2"]

# Synthetic test input with deliberately malformed lines.
DIRTY_GRAPH = [
    "1\t2",
    " 01 \t+2\tsurplus",
    "",
    " \t ",
    "3000000000\t-1",
    "x\t3",
    "4",
    '"5"\t6',
    "7.0\t1",
]


@pytest.fixture
def graph_file(tmp_path):
    return write_lines(tmp_path / "graph.tsv", *GRAPH)


@pytest.fixture
def topics_file(tmp_path):
    return write_lines(tmp_path / "topics.tsv", *TOPICS)


@pytest.fixture
def dirty_file(tmp_path):
    return write_lines(tmp_path / "dirty" / "a b+c.tsv", *DIRTY_GRAPH)


def assert_known_results(spark, output_dir: Path):
    expected_path = write_lines(output_dir / "known_ranks", *EXPECTED_RANKS)
    verification.verify_rank_files(
        spark, str(output_dir / "ranks"), expected_path, tolerance=1e-10
    ).raise_if_failed()
    assert sorted(read_output_lines(output_dir / "recs")) == EXPECTED_RECOMMENDATIONS


def test_rank_and_recommend_end_to_end(spark, tmp_path, graph_file, topics_file):
    args = [
        "rank",
        f"file://{graph_file}",
        topics_file,
        (tmp_path / "ranks").as_uri(),
        str(tmp_path / "recs"),
    ]
    assert cli.main(args) == 0
    assert_known_results(spark, tmp_path)
    assert cli.main(args) == cli.REFUSED


def test_writes_null_text_for_users_without_interests(spark, tmp_path, graph_file):
    topics_path = write_lines(
        tmp_path / "topics.tsv", "header", "1\t0\t0\t0", "9\t5\t5\t5"
    )
    output_dirs = (str(tmp_path / "ranks"), str(tmp_path / "recs"))
    reports.rank_and_recommend_job(
        spark, graph_file, topics_path, *output_dirs, iterations=1, null_text='""'
    )
    assert read_output_lines(tmp_path / "recs") == ['1\t""\t""']


def test_size_report_overwrites_existing_file(spark, tmp_path, graph_file, dirty_file):
    report_path = tmp_path / "size.txt"
    reports.graph_size_job(spark, graph_file, str(report_path))
    assert report_path.read_text() == "num_vertices=4\nnum_edges=5"
    assert cli.main(["size", dirty_file, str(report_path)]) == 0
    assert report_path.read_text() == "num_vertices=4\nnum_edges=2"


def test_top_followed_jobs_write_text_and_parquet(
    spark, tmp_path, graph_file, dirty_file
):
    reports.top_followed_text_job(spark, graph_file, str(tmp_path / "text"))
    assert read_output_lines(tmp_path / "text") == ["2\t2", "3\t2", "0\t1"]
    reports.top_followed_parquet_job(
        spark, dirty_file, str(tmp_path / "table"), count=4
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "table")),
        [("+2", 1), ("-1", 1), ("1", 1), ("2", 1)],
    )
    for job in (reports.top_followed_text_job, reports.top_followed_parquet_job):
        with pytest.raises(FileExistsError):
            job(spark, graph_file, str(tmp_path / "text"))


def test_edge_load_is_idempotent(spark, tmp_path, dirty_file):
    table_path = str(tmp_path / "edges")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        loading.load_edge_files(spark, dirty_file, table_path, quarantine_path)
        assert_rows(
            loading.get_edges_table(spark, table_path).read(),
            [(1, 2, 2), (3000000000, -1, 1)],
        )
        assert_rows(
            loading.get_quarantine_table(spark, quarantine_path).read(),
            [("a b+c.tsv", line) for line in DIRTY_GRAPH[5:]],
        )


def test_profile_load_merges_duplicates_and_quarantines_malformed_lines(
    spark, tmp_path
):
    topics_path = write_lines(
        tmp_path / "topics.tsv", "header", "1\t2\t5", "01\t4\t\t", "who\t1\t1\t1", ""
    )
    table_path = str(tmp_path / "profiles")
    quarantine_path = str(tmp_path / "quarantine")
    assert cli.main(["load-topics", topics_path, table_path, quarantine_path]) == 0
    assert_rows(
        loading.get_profiles_table(spark, table_path).read(), [(1, 4.0, 5.0, None, 2)]
    )
    assert_rows(
        loading.get_quarantine_table(spark, quarantine_path).read(),
        [("topics.tsv", "who\t1\t1\t1")],
    )


def test_clean_input_passes_validation(spark, tmp_path, graph_file, topics_file):
    assert (
        cli.main(["validate", graph_file, topics_file, str(tmp_path / "report")]) == 0
    )


def test_verification_fails_on_malformed_lines(spark, tmp_path):
    expected_path = write_lines(
        tmp_path / "expected_with_crc.txt", *EXPECTED_RECOMMENDATIONS
    )
    write_lines(tmp_path / "actual" / "part-0", *EXPECTED_RECOMMENDATIONS, "")
    write_lines(tmp_path / "actual" / "part-0.crc", "0\t1\t1")
    args = ["verify-recommendations", str(tmp_path / "actual"), expected_path]
    assert cli.main(args) == 0
    write_lines(tmp_path / "actual" / "part-1", "no user")
    assert cli.main(args) == cli.CHECK_FAILED
    result = verification.verify_recommendation_files(spark, *args[1:])
    assert (rows_of(result.users), rows_of(result.unreadable)) == (
        [],
        [("part-1", "no user", "actual")],
    )
    with pytest.raises(verification.VerificationError):
        result.raise_if_failed()


def test_analyse_command_writes_parquet(spark, tmp_path, odd_files):
    assert cli.main(["analyse", "graph_size", odd_files, str(tmp_path / "size")]) == 0
    assert spark.read.parquet(str(tmp_path / "size")).columns == [
        "num_vertices",
        "num_edges",
    ]


def test_verification_reads_underscore_prefixed_data_files(spark, tmp_path):
    for verify, lines in (
        (verification.verify_rank_files, EXPECTED_RANKS),
        (verification.verify_recommendation_files, EXPECTED_RECOMMENDATIONS),
    ):
        base_dir = tmp_path / verify.__name__
        expected_path = write_lines(base_dir / "_expected", *lines)
        write_lines(base_dir / "actual" / "part-0", *lines[1:])
        write_lines(base_dir / "actual" / "_first", lines[0])
        write_lines(base_dir / "actual" / "_SUCCESS", "8\t0.5")
        write_lines(base_dir / "actual" / ".hidden", "8\t0.5")
        assert verify(spark, str(base_dir / "actual"), expected_path).passed
        write_lines(base_dir / "actual" / "_extra", "9\t0.5", "no user")
        result = verify(spark, str(base_dir / "actual"), expected_path)
        assert [row[0] for row in rows_of(result.users)] == [9]
        assert rows_of(result.unreadable) == [("_extra", "no user", "actual")]


def test_resumable_run_recovers_from_failure_between_output_commits(
    spark, tmp_path, monkeypatch, graph_file
):
    topics_path = write_lines(tmp_path / "topics.tsv", "header", "0\t1\t1\t1")
    original_rename = files.rename
    job_dirs = [str(tmp_path / name) for name in ("run", "ranks", "recs")]
    args = [
        "rank-resumable",
        graph_file,
        topics_path,
        *job_dirs,
        "--iterations",
        "1",
        "--strict",
        "--null-text",
        '""',
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *paths: (original_rename(*paths), 1 / 0))
        cli.main(args)
    assert cli.main(args) == 0
    assert len(read_output_lines(tmp_path / "ranks")) == 4 and read_output_lines(
        tmp_path / "recs"
    ) == ['0\t""\t""']
