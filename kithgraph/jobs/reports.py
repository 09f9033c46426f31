"""Jobs that compute results directly from raw graph and topic files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators import structure
from kithgraph.operators.graph import Graph
from kithgraph.operators.ranking import ITERATIONS
from kithgraph.operators.recommend import rank_and_recommend
from kithgraph.plans.scratch import materialize, temporary_snapshots
from kithgraph.sources import files, text

RANKS_SCHEMA = "user_id long, page_rank double"
RECOMMENDATIONS_SCHEMA = "user_id long, rec_id long, rec_freq double"
DENSE_IDS_FOLDER = "ids"
ADJACENCY_FOLDER = "adjacency"


def write_size_report(size_df: DataFrame, report_path: str) -> str:
    """Write the single ``(num_vertices, num_edges)`` row as two ``key=value`` lines and return the text."""
    report = "\n".join(
        f"{key}={value}" for key, value in size_df.first().asDict().items()
    )
    files.write_small_file(size_df.sparkSession, report_path, report)
    return report


def graph_size_job(
    spark: SparkSession, graph_path: str, report_path: str, strict: bool = False
) -> str:
    """Count the distinct vertices and edges in graph files, overwriting any existing report."""
    return write_size_report(
        structure.graph_size(text.read_edges(spark, graph_path, strict)), report_path
    )


def top_followed_text_job(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    count: int = structure.TOP_USERS,
    strict: bool = False,
) -> None:
    """Write ``user TAB followers`` for the top users to a new directory, by descending follower count."""
    files.require_paths_absent(spark, output_path)
    top_users = structure.top_followed(
        text.read_edges(spark, graph_path, strict), count
    )
    text.write_tsv(
        top_users.sortWithinPartitions("place").select("user_id", "followers"),
        output_path,
    )


def top_followed_parquet_job(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    count: int = structure.TOP_USERS,
) -> None:
    """Write ``(followee, count)`` for the most-followed users to a new Parquet directory.

    Ids are kept and compared as raw strings, so this also supports graphs keyed by username.
    """
    follower_counts = (
        text.read_text_edges(spark, graph_path).distinct().groupBy("followee").count()
    )
    files.write_parquet(
        follower_counts.orderBy(F.desc("count"), "followee").limit(count), output_path
    )


def rank_and_recommend_job(
    spark: SparkSession,
    graph_path: str,
    topics_path: str,
    ranks_path: str,
    recommendations_path: str,
    iterations: int = ITERATIONS,
    strict: bool = False,
    null_text: str = "",
) -> None:
    """Write PageRank for all vertices and recommendations for those with a profile to two new directories.

    The line formats are ``user TAB rank`` and ``user TAB rec_id TAB rec_freq``. Users with no interests
    get ``null_text`` in both recommendation fields. Neither directory is published until both are written.
    """
    files.require_paths_absent(spark, ranks_path, recommendations_path)
    with temporary_snapshots():
        graph = Graph(text.read_edges(spark, graph_path, strict))
        profiles = materialize(text.read_profiles(spark, topics_path, strict=strict))
        ranks, recommendations = rank_and_recommend(graph, profiles, iterations)
        writers = {
            ranks_path: text.tsv_writer(ranks),
            recommendations_path: text.tsv_writer(recommendations, null_text),
        }
        files.publish_directories(spark, writers)


def export_dense_graph(graph: Graph, output_path: str) -> None:
    """Write a graph with ids from 0 to n - 1 to a new directory, for tools that index arrays by id.

    ``ids`` is a Parquet table of ``(user_id, dense_id)``; ``adjacency`` contains
    ``dense_id TAB followee_list`` lines.
    """
    files.require_paths_absent(graph.spark, output_path)
    id_mapping = structure.assign_dense_ids(graph)
    files.write_parquet(id_mapping, f"{output_path}/{DENSE_IDS_FOLDER}")
    text.write_tsv(
        structure.adjacency_lists(graph, id_mapping).drop("user_id"),
        f"{output_path}/{ADJACENCY_FOLDER}",
    )


def read_dense_graph(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, dense_id, followee_list)`` from a directory written by :func:`export_dense_graph`."""
    id_mapping = spark.read.schema("user_id long, dense_id long").parquet(
        f"{path}/{DENSE_IDS_FOLDER}"
    )
    adjacency = text.read_tsv(
        spark, f"{path}/{ADJACENCY_FOLDER}", "dense_id long, followee_list string"
    ).fillna("")
    return id_mapping.join(adjacency, "dense_id").select(
        "user_id", "dense_id", "followee_list"
    )
