"""Path and Parquet I/O utilities for Hadoop-compatible file systems."""

import re
import secrets
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class IncompleteTableError(RuntimeError):
    """Raised when a table has no completed write."""


class FileEntry(NamedTuple):
    """Metadata for a file or directory in a listing."""

    path: str
    name: str
    size: int
    modified: int


def join(directory: str, *names: str) -> str:
    return "/".join([directory.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against a different base."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, directory: str, pattern: str) -> list[FileEntry]:
    """List the entries under a directory that match a glob pattern, sorted by path."""
    fs, hadoop_path = _get_fs_and_path(spark, join(glob_escaped(directory), pattern))
    return sorted(
        _status_to_entry(status) for status in fs.globStatus(hadoop_path) or ()
    )


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_data_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's entries, or a single file, excluding the hidden names that Spark ignores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = (_status_to_entry(status) for status in fs.listStatus(hadoop_path))
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for a uniquely named one that the caller has just written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_parquet(
    rows: DataFrame, directory: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a new directory, failing if it already exists. To replace a table, see ``versions``."""
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(directory)


def append_parquet(
    rows: DataFrame, directory: str, partition_by: Sequence[str] = ()
) -> None:
    """Append Parquet files to a directory.

    Hadoop's output committer commits every completed task under its application attempt ID, including tasks
    left by an interrupted job. A random attempt ID keeps this write from committing those as duplicate rows.
    """
    (
        rows.write.mode("append")
        .option("mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30))
        .partitionBy(*partition_by)
        .parquet(directory)
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no public wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _status_to_entry(status) -> FileEntry:
    hadoop_path = status.getPath()
    return FileEntry(
        hadoop_path.toString(),
        hadoop_path.getName(),
        status.getLen(),
        status.getModificationTime(),
    )
