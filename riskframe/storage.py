"""Utilities for paths and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, without percent-encoding."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def strip_scheme(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system or bucket."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a folder exists at ``path``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a small folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and is not a folder containing only Spark output files.

    This guards against Spark's overwrite mode deleting the contents of an unrelated folder.
    """
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    spark_output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{part-*,_SUCCESS,_temporary,.*.crc}"
    )
    n_unexpected = len(file_system.listStatus(hadoop_path)) - len(
        file_system.listStatus(hadoop_path, spark_output_filter)
    )
    if n_unexpected or not is_folder(spark, path):
        raise FileExistsError(
            f"{path} holds something other than an earlier output, so it is not replaced"
        )


def fingerprint(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the path, file count, size and modification time of a file or folder, for change detection."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return {
        "path": file_system.makeQualified(hadoop_path).toString(),
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
        "modified": file_system.getFileStatus(hadoop_path).getModificationTime(),
    }


def get_max_read_parallelism(spark: SparkSession, path: str) -> int | None:
    """Return how many tasks can read a single file: the row group count for Parquet, 1 for gzip, otherwise None."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.getFileStatus(hadoop_path).isFile():
        return None
    if path.endswith(".parquet"):
        reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            file_system.getConf(), hadoop_path
        )
        with closing(reader):
            return reader.getRowGroups().size()
    return 1 if path.endswith(".gz") else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document. Return None if it is missing or malformed, e.g. after an interrupted write."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
