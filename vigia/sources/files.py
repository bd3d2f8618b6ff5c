"""Directory listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file or a directory with a `_SUCCESS` marker."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/{SUCCESS_MARKER}")


def literal(path: str) -> str:
    """Escape the glob characters in `path`, so that Spark reads exactly that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    return sorted(_list_statuses(spark, folder))


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file listed by `list_names`."""
    return {
        name: status.getLen() for name, status in _list_statuses(spark, folder).items()
    }


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically write `record` to a new single-line JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record).encode() + b"\n")
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON record written by `write_record`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _list_statuses(spark: SparkSession, folder: str) -> dict[str, Any]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    entries = ((status.getPath().getName(), status) for status in statuses)
    return {name: status for name, status in entries if not name.startswith((".", "_"))}
