"""Directory listings, renames and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def parent(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if `target` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if `path` already exists."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if `path` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by `write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def make_unique_path(folder: str, prefix: str) -> str:
    """Return a path under `folder` with a UUID suffix, so that runs do not collide."""
    return f"{folder.rstrip('/')}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, inside: str, prefix: str) -> Iterator[str]:
    """Create a temporary directory and delete it on exit, unless it has been renamed.

    This is the only place where the library deletes files.
    """
    temp_dir = make_unique_path(inside, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
