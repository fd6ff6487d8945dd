"""Helpers for marker files and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory.

    Check this before accessing child paths: some file systems raise an error if the parent is a file.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_file_or_nonempty_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically create a single-line JSON file by writing a temporary file and renaming it."""
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(f"{json.dumps(document, default=str)}\n".encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def read_json_file(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
