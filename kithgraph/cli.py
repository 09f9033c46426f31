"""Command-line interface with one subcommand per job. Paths may be any URI that the cluster can read."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs import (
    loading,
    purge,
    recrawl,
    reports,
    shards,
    validation,
    verification,
)
from kithgraph.jobs.resumable import ResumableRun
from kithgraph.operators.graph import Graph
from kithgraph.operators.ranking import ITERATIONS
from kithgraph.operators.sharding import SHARDS
from kithgraph.operators.structure import TOP_USERS
from kithgraph.queries.catalog import ANALYSES
from kithgraph.sources import files, text
from kithgraph.sources.dataset import read_table
from kithgraph.streaming.events import (
    EventIngestion,
    FollowBacks,
    FollowBursts,
    TopicFollows,
    TrendingUsers,
)
from kithgraph.streaming.graph import EdgeFileCounts, LiveTopFollowed
from kithgraph.streaming.interests import CurrentInterests

CHECK_FAILED, REFUSED = 1, 2

_STREAMS = {
    "edge-files": EdgeFileCounts,
    "intake": EventIngestion,
    "trending": TrendingUsers,
    "follow-backs": FollowBacks,
    "bursts": FollowBursts,
    "interests": CurrentInterests,
    "top-followed": LiveTopFollowed,
    "topic-follows": TopicFollows,
}

# Dataset table used to bootstrap each stream that requires initial state.
_INITIAL_TABLES = {"top-followed": "follow_edges", "topic-follows": "topic_profiles"}

_OPTIONS = {
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid line instead of leaving it out",
    },
    "--count": {"type": int, "default": TOP_USERS, "help": "the length of the list"},
    "--iterations": {
        "type": int,
        "default": ITERATIONS,
        "help": "how often ranks and candidates spread",
    },
    "--shards": {
        "type": int,
        "default": SHARDS,
        "help": "into how many parts the graph is split",
    },
    "--visited-path": {
        "help": "a Parquet table of the crawled user_id values, for those who now follow nobody"
    },
    "--max-loss": {
        "type": float,
        "default": 1.0,
        "help": "the share of its users' edges that a crawl may remove",
    },
    "--null-text": {
        "default": "",
        "help": "what to write where a user has no recommendation",
    },
    "--data-dir": {
        "help": "the dataset that top-followed and topic-follows start from"
    },
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": _STREAMS},
    "table": {"choices": purge.USER_COLUMNS},
}


def _run_resumable(
    spark: SparkSession,
    graph_path: str,
    topics_path: str,
    run_path: str,
    ranks_path: str,
    recommendations_path: str,
    iterations: int,
    strict: bool,
    null_text: str,
) -> None:
    """Compute ranks and recommendations, checkpointing each iteration; rerun to resume after an interruption."""
    graph = Graph(text.read_edges(spark, graph_path, strict))
    profiles = text.read_profiles(spark, topics_path, strict=strict)
    print(
        ResumableRun(
            graph,
            profiles,
            run_path,
            ranks_path,
            recommendations_path,
            iterations,
            null_text,
        ).start()
    )


def _run_analysis(
    spark: SparkSession, analysis: str, data_dir: str, output_path: str
) -> None:
    """Run a predefined analysis on a dataset directory and write the result to a new Parquet directory."""
    files.require_paths_absent(spark, output_path)
    files.write_parquet(ANALYSES[analysis](spark, data_dir), output_path)


def _run_stream(
    spark: SparkSession, stream: str, inbox: str, folder: str, data_dir: str | None
) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    if stream not in _INITIAL_TABLES:
        job = _STREAMS[stream](spark, folder)
    elif data_dir:
        job = _STREAMS[stream](
            spark, folder, read_table(spark, data_dir, _INITIAL_TABLES[stream])
        )
    else:
        raise ValueError(f"The stream {stream} needs --data-dir")
    job.catch_up(inbox)
    job.read().show(truncate=False)


_COMMANDS: dict[str, tuple[Callable, str]] = {
    "size": (reports.graph_size_job, "graph_path report_path --strict"),
    "top-text": (
        reports.top_followed_text_job,
        "graph_path output_path --count --strict",
    ),
    "top-parquet": (reports.top_followed_parquet_job, "graph_path output_path --count"),
    "rank": (
        reports.rank_and_recommend_job,
        "graph_path topics_path ranks_path recommendations_path --iterations --strict --null-text",
    ),
    "rank-resumable": (
        _run_resumable,
        "graph_path topics_path run_path ranks_path recommendations_path --iterations --strict --null-text",
    ),
    "load-edges": (
        loading.load_edge_files,
        "graph_path table_path quarantine_path --strict",
    ),
    "load-topics": (
        loading.load_topic_files,
        "topics_path table_path quarantine_path --strict",
    ),
    "recrawl": (
        recrawl.recrawl_job,
        "graph_path table_path changes_path --strict --visited-path --max-loss",
    ),
    "store-dataset": (purge.store_dataset_job, "data_dir store_path"),
    "add-rows": (purge.add_rows_job, "table rows_path store_path name"),
    "purge": (purge.purge_accounts_job, "reviews_path store_path name"),
    "shard": (shards.shard_graph_job, "graph_path output_path --shards --strict"),
    "validate": (validation.validate_files, "graph_path topics_path output_path"),
    "verify-ranks": (verification.verify_rank_files, "actual_path expected_path"),
    "verify-recommendations": (
        verification.verify_recommendation_files,
        "actual_path expected_path",
    ),
    "analyse": (_run_analysis, "analysis data_dir output_path"),
    "catch-up": (_run_stream, "stream inbox folder --data-dir"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Follower-graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("``", "'")
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def _report_outcome(result: object) -> int:
    """Print a job's result and return the corresponding exit code."""
    if isinstance(result, verification.VerificationResult):
        result.users.show(truncate=False)
        result.unreadable.show(truncate=100)
        print(result.describe())
        return 0 if result.passed else CHECK_FAILED
    if isinstance(result, validation.ValidationResult):
        result.summary.show(truncate=False)
        print("A strict run would", "pass." if result.passes_strict else "fail.")
        return 0 if result.passes_strict else CHECK_FAILED
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 if a check fails and 2 if the job rejects its arguments."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    spark = (
        SparkSession.builder.appName("kithgraph")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        return _report_outcome(job(spark, **options))
    except (FileExistsError, ValueError) as error:
        print(error, file=sys.stderr)
        return REFUSED
