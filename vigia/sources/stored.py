"""Incrementally updated Parquet tables that never expose an interrupted job's partial writes.

Each write goes to its own directory and becomes visible only once Spark has committed it.
A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.types import StructType

from vigia.operators.joins import lookup_join
from vigia.schemas import BIGINT, BOOLEAN, INT, columns, concat_schemas
from vigia.sources import files

_FULL, _CHANGES = "full", "changes"
_CHANGE_COLUMNS = columns(_version=INT, _removed=BOOLEAN)
_LOG_PARTITION_COLUMNS = columns(day=INT, batch=BIGINT)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    It is stored as a full snapshot followed by change sets, so an upsert writes only what changed.
    After `compact_after` change sets, they are compacted into a new snapshot to keep reads cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 32

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_versions())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with a new snapshot of `df`."""
        df.select(*self.schema.names).write.parquet(
            self._folder(self._next_version(), _FULL)
        )

    def upsert(self, df: DataFrame, removing: DataFrame | None = None) -> None:
        """Delete the existing rows for every key in `df` or `removing`, then insert `df`.

        Key matching is null-safe, and the operation is idempotent.
        """
        version = self._next_version()
        changes_df = df.select(*self.schema.names, lit(False).alias("_removed"))
        if removing is not None:
            tombstones_df = removing.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(version))
        changes_df.write.parquet(self._folder(version, _CHANGES))
        if len(self._live_versions()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the change sets into a new snapshot."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        live_paths = [f"{self.path}/{name}" for name in self._live_versions()]
        change_paths = [path for path in live_paths if path.endswith(_CHANGES)]
        if not change_paths:
            return _read_folders(self.spark, live_paths, self.schema)
        versioned_schema = concat_schemas(self.schema, _CHANGE_COLUMNS)
        latest_versions_df = (
            _read_folders(self.spark, change_paths, versioned_schema)
            .groupBy(*self.keys)
            .agg(F.max("_version").alias("_last_change"))
        )
        is_latest_upsert = (col("_version") == col("_last_change")) & ~col("_removed")
        all_versions_df = _read_folders(self.spark, live_paths, versioned_schema)
        return (
            lookup_join(
                all_versions_df, latest_versions_df, self.keys, match_nulls=True
            )
            .filter(col("_last_change").isNull() | is_latest_upsert)
            .select(*self.schema.names)
        )

    def superseded_folders(self) -> list[str]:
        """List directories older than the current snapshot, which a retention policy may expire."""
        oldest_live_version = min(self._live_versions(), default="")
        names = files.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name < oldest_live_version]

    def _live_versions(self) -> list[str]:
        versions = []
        for name in reversed(files.list_names(self.spark, self.path)):
            if files.is_complete(self.spark, f"{self.path}/{name}"):
                versions.append(name)
                if name.endswith(_FULL):
                    break
        return versions

    def _next_version(self) -> int:
        existing_versions = (
            int(name.partition("-")[0])
            for name in files.list_names(self.spark, self.path)
        )
        return max(existing_versions, default=0) + 1

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:09d}-{kind}"


@dataclass(frozen=True)
class BatchTable:
    """An append-only streaming sink that stores each micro-batch exactly once."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back. A replayed batch overwrites its previous output."""
        batch_path = self._folder(batch_id)
        df.select(*self.schema.names).write.mode("overwrite").parquet(batch_path)
        return _read_folders(self.spark, [batch_path], self.schema)

    def append_once(
        self, build_df: Callable[[], DataFrame], batch_id: int
    ) -> DataFrame:
        """Like `append`, but return the stored output if the batch is already committed."""
        if files.is_complete(self.spark, self._folder(batch_id)):
            return _read_folders(self.spark, [self._folder(batch_id)], self.schema)
        return self.append(build_df(), batch_id)

    def read(self, max_batch_id: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only up to and including `max_batch_id`."""
        batch_paths = [
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        ]
        if max_batch_id is not None:
            batch_paths = [
                path for path in batch_paths if path < self._folder(max_batch_id + 1)
            ]
        # Batches are written sequentially, so only the last one can be incomplete.
        if batch_paths and not files.is_complete(self.spark, batch_paths[-1]):
            batch_paths.pop()
        return _read_folders(self.spark, batch_paths, self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:09d}"


@dataclass(frozen=True)
class DailyEventLog:
    """A stream's internal event history, partitioned by the day of `fecha` and then by batch.

    Reads list and scan only the requested day partitions, however long the stream has run. A
    replayed batch overwrites its own partitions before the stream reads from the log.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch as one file per day, splitting days that are too large for one file."""
        (
            df.select(*self.schema.names)
            .withColumns({"day": epoch_day(col("fecha")), "batch": lit(batch_id)})
            .hint("rebalance", "day")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.path, mode="overwrite", partitionBy=_LOG_PARTITION_COLUMNS.names
            )
        )

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the given epoch days, including the `day` and `batch` partition columns."""
        partition_paths = (f"{self.path}/day={day}" for day in days)
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        schema = concat_schemas(self.schema, _LOG_PARTITION_COLUMNS)
        return _read_folders(self.spark, existing_paths, schema, basePath=self.path)


def epoch_day(timestamp: Column) -> Column:
    """Convert a timestamp to days since 1970-01-01, the `day` partition key of `DailyEventLog`."""
    return unix_date(timestamp.cast("date"))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table that is rebuilt on every run, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return _read_folders(df.sparkSession, [path], df.schema)


def _read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )
