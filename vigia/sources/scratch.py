"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigia.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vigia-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the scratch directory."""
    path = f"{get_scratch_root(spark)}/vigia/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_scratch_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that were created inside the block.

    DataFrames are lazy and may read from those directories, so write results out before exiting.
    """
    tracked_paths: list[str] = []
    token = _scoped_scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table that survives executor loss, and read it back.

    This truncates the lineage and lets Spark plan later joins using the table's actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class RowCounter:
    """Counts rows during a file write using an `Observation`, which avoids a second scan."""

    def __init__(self, rows: DataFrame) -> None:
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        """The number of rows written. Only access this after `rows` has been written."""
        return self._observation.get["rows"]


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return it with table-level `aggregates` observed during the write."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        materialize(rows.observe(observation, *metric_columns), prefix),
        observation.get,
    )


def materialize_with_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and return it with its row count."""
    counter = RowCounter(rows)
    return materialize(counter.rows, prefix), counter.count
