"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so a path may be any URI that the cluster can read.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or a glob."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of files that match a glob, including hidden files."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isFile()
    ]


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the size of a directory in bytes, including subdirectories."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def copy_file(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a file within or across file systems."""
    source_fs, source_path = resolve_hadoop_path(spark, source)
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        source_fs,
        source_path,
        *resolve_hadoop_path(spark, destination),
        False,
        source_fs.getConf(),
    )


def write_small_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, such as a report or a marker, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path exists, so long-running jobs fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"The output already exists: {path}")


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not rename {source} to {destination}")


def get_staging_path(path: str, attempt_id: str) -> str:
    """Return a hidden sibling path for staging an output directory before it is renamed into place."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{name}-{attempt_id}")


def publish_directories(
    spark: SparkSession, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Write each output to a staging directory, then rename them into place once all writes succeed.

    A run that is interrupted while writing leaves nothing at the final output paths.
    """
    require_paths_absent(spark, *writers)
    attempt_id = uuid.uuid4().hex
    for path, write in writers.items():
        write(get_staging_path(path, attempt_id))
    require_paths_absent(spark, *writers)
    for path in writers:
        rename(spark, get_staging_path(path, attempt_id), path)


def publish_directory(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Publish a single output with :func:`publish_directories`."""
    publish_directories(spark, {path: write})


def write_parquet(df: DataFrame, path: str) -> None:
    """Atomically write a Parquet table to a new directory."""
    publish_directory(df.sparkSession, path, df.write.parquet)
