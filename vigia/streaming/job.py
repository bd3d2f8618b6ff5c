"""Shared output path, checkpoint and trigger handling for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from vigia.sources.scratch import scratch_scope
from vigia.sources.stored import BatchTable, KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """Base class for resumable streaming jobs that store tables and checkpoints under `path`.

    If `every` is set to a trigger interval such as `"1 minute"`, the job runs until stopped.
    Otherwise it processes the available data and terminates. Micro-batch writes are idempotent,
    which preserves exactly-once semantics across a restart at any point.
    """

    spark: SparkSession
    path: str
    every: str | None = None

    def _appended(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/{name}", schema)

    def _keyed(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, keys)

    def _progress(self, name: str) -> str:
        return f"{self.path}/progress/{name}"

    def _run(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self._progress(name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
