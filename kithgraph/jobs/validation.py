"""Validate input files before a long run, reporting each invalid line with its location and reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithgraph.functions.numbers import sum_or_zero
from kithgraph.functions.parsing import (
    is_blank,
    is_missing,
    parse_id,
    parse_number,
    tab_fields,
)
from kithgraph.operators.interests import TOPICS
from kithgraph.plans.scratch import Snapshot, materialize, temporary_snapshots
from kithgraph.sources import files, text

REASONS = ("missing_id", "bad_id", "bad_frequency")

# Number of leading (id, frequency) fields per line, by input.
_INPUT_LAYOUTS = {"graph": (2, 0), "topics": (1, len(TOPICS))}


@dataclass(frozen=True)
class ValidationResult:
    """The quarantined lines (``faults``), the per-file ``summary``, and whether the input passes strict mode.

    Strict mode rejects missing and malformed ids. It reads a malformed frequency as null.
    """

    faults: DataFrame
    summary: DataFrame
    passes_strict: bool


def _error_reason(input_name: str) -> Column:
    id_count, frequency_count = _INPUT_LAYOUTS[input_name]
    fields = tab_fields(F.col("raw_line"), id_count + frequency_count)
    ids = fields[:id_count]
    frequencies = fields[id_count:]
    checks = [
        *((is_missing(field), "missing_id") for field in ids),
        *((parse_id(field).isNull(), "bad_id") for field in ids),
        *(
            (~is_missing(field) & parse_number(field).isNull(), "bad_frequency")
            for field in frequencies
        ),
    ]
    reason = F.when(is_blank(F.col("raw_line")), None)
    for failed, name in checks:
        reason = reason.when(failed, name)
    return reason


def _summarize_lines(
    lines: DataFrame, input_name: str, group_cols: tuple[str, ...], order_col: str
) -> DataFrame:
    """Aggregate ``lines`` in one scan: one row per invalid line, plus one per file or split for its valid lines."""
    checked = lines.withColumn("reason", _error_reason(input_name))
    error_cols = (
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
        for name in (order_col, "raw_line")
    )
    return checked.groupBy("file_name", *group_cols, "reason", *error_cols).agg(
        F.count("*").alias("lines"),
        F.min(order_col).alias("first"),
        F.lit(input_name).alias("input_name"),
    )


def _summarize_files(spark: SparkSession, path: str, input_name: str) -> DataFrame:
    """Run :func:`_summarize_lines` on text files, deriving line numbers from the line counts of earlier splits."""
    counts = materialize(
        _summarize_lines(
            text.read_split_lines(spark, path), input_name, text.LINE_SPLIT, "serial"
        )
    )
    splits = counts.groupBy(*text.LINE_SPLIT).agg(
        F.sum("lines").alias("lines"), F.min("first").alias("first")
    )
    prior_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    ) - F.col("lines")
    offsets = splits.select(
        *text.LINE_SPLIT, (prior_lines + 1 - F.col("first")).alias("shift")
    )
    return counts.join(offsets, list(text.LINE_SPLIT)).withColumn(
        "line_no", F.col("serial") + F.col("shift")
    )


def _write_validation_report(
    graph: DataFrame, topics: DataFrame, output_path: str
) -> ValidationResult:
    spark = graph.sparkSession
    topics = topics.withColumn("reason", F.when(F.col("line_no") > 1, F.col("reason")))
    lines = graph.unionByName(topics).select(
        "input_name", "file_name", "line_no", "reason", "raw_line", "lines"
    )
    report = Snapshot(
        lines, refused=F.count_if(F.col("reason").isin("missing_id", "bad_id"))
    )
    per_reason = (
        sum_or_zero(F.when(F.col("reason") == name, F.col("lines"))).alias(name)
        for name in REASONS
    )
    outputs = {
        "quarantine": report.rows.filter(F.col("reason").isNotNull()).drop("lines"),
        "summary": report.rows.groupBy("input_name", "file_name").agg(
            F.sum("lines").alias("lines_read"), *per_reason
        ),
    }

    def write(staging_path: str) -> None:
        for name, df in outputs.items():
            df.write.parquet(f"{staging_path}/{name}")

    files.publish_directory(spark, output_path, write)
    faults, summary = (
        spark.read.schema(df.schema).parquet(f"{output_path}/{name}")
        for name, df in outputs.items()
    )
    return ValidationResult(
        faults, summary, passes_strict=not report.metrics["refused"]
    )


def validate_lines(
    graph_lines: DataFrame, topic_lines: DataFrame, output_path: str
) -> ValidationResult:
    """Validate two ``(file_name, line_no, raw_line)`` DataFrames and write the report to a new directory."""
    with temporary_snapshots():
        graph = _summarize_lines(graph_lines, "graph", (), "line_no")
        topics = _summarize_lines(topic_lines, "topics", (), "line_no")
        return _write_validation_report(graph, topics, output_path)


def validate_files(
    spark: SparkSession, graph_path: str, topics_path: str, output_path: str
) -> ValidationResult:
    """Validate graph and topic files and write the report to a new directory."""
    files.require_paths_absent(spark, output_path)
    with temporary_snapshots():
        graph = _summarize_files(spark, graph_path, "graph")
        topics = _summarize_files(spark, topics_path, "topics")
        return _write_validation_report(graph, topics, output_path)
