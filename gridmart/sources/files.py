"""File system helpers that work on any storage Spark is configured for."""

from __future__ import annotations

import re
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Glob pattern for directories named by grid id.
INTEGER_GLOB = "{-,[0-9]}*"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def arrow_uri(spark: SparkSession, path: str) -> str | None:
    """Return the PyArrow URI for a Spark path, or None if PyArrow cannot open its file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    qualified = fs.makeQualified(hadoop_path).toUri()
    uri = f"{qualified.getScheme()}://{qualified.getRawAuthority() or ''}{quote(qualified.getPath())}"
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return None
    return uri


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(
    spark: SparkSession, directory: str, pattern: str, last: int | None = None
) -> list[str]:
    """Return the sorted paths under a directory that match a glob, optionally only the final ``last`` matches."""
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    statuses = fs.globStatus(glob_path) or ()
    return [
        statuses[index].getPath().toString()
        for index in range(len(statuses))[-(last or 0) :]
    ]


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, glob_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(glob_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within a file system. The destination must not exist."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    if (
        fs.exists(target)
        or not fs.mkdirs(target.getParent())
        or not fs.rename(source, target)
    ):
        raise OSError(f"Could not move {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")
