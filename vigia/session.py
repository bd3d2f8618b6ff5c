"""SparkSession creation, recommended settings and concurrent job execution."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings are optional: the jobs also run in a session without them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Only affects staged columns that include a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Call-site capture costs several JVM calls for every column expression that is built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The iterative jobs compile more distinct plans than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A single application does not need artifact isolation, which slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Duplicate detection and account upserts keep more state than fits on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; `settings` override the recommended settings."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("vigia").config(map=merged_settings).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as `10MB` in bytes; -1 (disabled) stays negative."""
    raw_value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int,
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle.

    Jobs are submitted and results are returned in the order of `items`. Each job inherits the
    caller's job group and scratch scope. An error cancels the jobs that have not started.
    """
    if workers == 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
