"""Validation query for raw input lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs.validation import validate_lines
from kithgraph.plans.scratch import new_scratch_path
from kithgraph.queries.common_sql import parse_id_sql, parse_number_sql, tab_field_sql
from kithgraph.sources.dataset import read_table


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line in the graph and topic files with its location and failure reason."""
    graph_lines, topic_lines = (
        read_table(spark, data_dir, name) for name in ("follow_lines", "topic_lines")
    )
    return validate_lines(graph_lines, topic_lines, new_scratch_path(spark)).faults


_INVALID_FREQUENCY_CONDITION = " OR ".join(
    f"(trim({tab_field_sql(position)}, ' ') <> '' AND {parse_number_sql(tab_field_sql(position))} IS NULL)"
    for position in (2, 3, 4)
)

VALIDATE_INPUT_FILES_SQL = f"""
    SELECT * FROM (
        SELECT 'graph' AS input_name, file_name, line_no,
               CASE WHEN trim({tab_field_sql(1)}, ' ') = '' OR trim({tab_field_sql(2)}, ' ') = '' THEN 'missing_id'
                    WHEN {parse_id_sql(tab_field_sql(1))} IS NULL OR {parse_id_sql(tab_field_sql(2))} IS NULL THEN 'bad_id' END AS reason,
               raw_line
        FROM follow_lines
        UNION ALL
        SELECT 'topics', file_name, line_no,
               CASE WHEN trim({tab_field_sql(1)}, ' ') = '' THEN 'missing_id'
                    WHEN {parse_id_sql(tab_field_sql(1))} IS NULL THEN 'bad_id'
                    WHEN {_INVALID_FREQUENCY_CONDITION} THEN 'bad_frequency' END,
               raw_line
        FROM topic_lines WHERE line_no > 1)
    WHERE reason IS NOT NULL AND trim(raw_line, ' ' || chr(9)) <> ''"""
