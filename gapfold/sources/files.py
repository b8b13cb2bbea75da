"""Helpers for small metadata files on any Hadoop-compatible file system. This module never deletes files."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from gapfold.errors import StorageError


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob ``pattern`` matches any path."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise StorageError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError as error:
        raise StorageError(f"{path} is not valid JSON") from error
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a file atomically and return its URI. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise StorageError(f"{path} already exists")
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise StorageError(f"could not create {path}")
    return get_qualified_uri(spark, path)


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    create_file(spark, path, json.dumps(content, indent=2).encode())
