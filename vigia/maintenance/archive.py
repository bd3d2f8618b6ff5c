"""An incremental transaction archive; each run appends the newly posted rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from vigia.functions.dates import timestamp_literal, year_month
from vigia.functions.fraud import flagged
from vigia.functions.money import sum_money
from vigia.operators.joins import lookup_join
from vigia.schemas import INT, STRING, TRANSACTIONS, columns, concat_schemas
from vigia.sources import files
from vigia.sources.scratch import materialize

_POSTED_AT_COLUMN = "fecha_registro"
_ARCHIVE_SCHEMA = concat_schemas(TRANSACTIONS, columns(anio_mes=STRING, run=INT))


@dataclass(frozen=True)
class TransactionArchive:
    """Transactions partitioned by transaction month and run, as `anio_mes=<month>/run=<n>`.

    A run records its range of `fecha_registro` before writing and is marked finished afterwards.
    An interrupted run is retried over the same range and overwrites the same partitions, so
    retries are idempotent.
    """

    spark: SparkSession
    path: str

    def extend(
        self,
        transactions: DataFrame,
        cutoff: datetime | None = None,
        now: datetime | None = None,
    ) -> int:
        """Append the rows posted before `cutoff` that are not archived yet; return the run number.

        Without a cutoff, append all remaining rows, including those whose posting time is null or
        after `now`, the bank's current time. The watermark never advances past `now`, so a bad
        future timestamp cannot make the next run skip the postings in between.
        """
        last_run = self._last_run("started")
        now = now or datetime.now()
        if last_run > self._last_run("finished"):
            self._copy(transactions, last_run)
        watermark = self._range(last_run)["until"] if last_run else None
        next_watermark = (
            min(cutoff, now) if cutoff else _get_next_watermark(transactions, now)
        )
        bounds = [
            bound
            for bound in (watermark, next_watermark and next_watermark.isoformat())
            if bound
        ]
        posting_range = {
            "from": watermark,
            "until": max(bounds, default=None),
            "undated": not cutoff,
        }
        files.write_record(
            self.spark, self._marker("started", last_run + 1), posting_range
        )
        self._copy(transactions, last_run + 1)
        return last_run + 1

    def read(self) -> DataFrame:
        """Read the rows of all finished runs."""
        archived = self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(self.path)
        return archived.filter(col("run") <= self._last_run("finished"))

    def control_totals(self) -> DataFrame:
        """Return the row count, flagged row count and total amount per run and month."""
        return (
            self.read()
            .groupBy("run", "anio_mes")
            .agg(
                count("*").alias("filas"),
                count_if(flagged()).alias("total_fraudes"),
                sum_money("monto").alias("monto_control"),
            )
        )

    def _copy(self, transactions: DataFrame, run: int) -> None:
        posting_range = self._range(run)
        df = transactions.filter(_in_posting_range(posting_range)).select(
            *TRANSACTIONS.names
        )
        if any(
            self._range(previous_run)["undated"]
            for previous_run in range(run - 1, 0, -1)
        ):
            df = _exclude_archived(
                df, self.read().filter(_in_posting_range(posting_range))
            )
        (
            df.withColumns({"anio_mes": year_month("fecha"), "run": lit(run)})
            .hint("rebalance", "anio_mes")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=["anio_mes", "run"])
        )
        files.write_record(self.spark, self._marker("finished", run), posting_range)

    def _range(self, run: int) -> dict[str, Any]:
        return files.read_record(self.spark, self._marker("started", run))

    def _last_run(self, state: str) -> int:
        return len(files.list_names(self.spark, f"{self.path}/_{state}"))

    def _marker(self, state: str, run: int) -> str:
        return f"{self.path}/_{state}/{run:09d}.json"


def _get_next_watermark(transactions: DataFrame, now: datetime) -> datetime | None:
    past_postings = transactions.filter(col(_POSTED_AT_COLUMN) < timestamp_literal(now))
    (max_posted_at,) = past_postings.agg(F.max(_POSTED_AT_COLUMN)).first()
    return max_posted_at and max_posted_at + timedelta(microseconds=1)


def _in_posting_range(posting_range: dict[str, Any]) -> Column:
    def parse_bound(key: str) -> Column:
        return timestamp_literal(datetime.fromisoformat(posting_range[key]))

    posted_at = col(_POSTED_AT_COLUMN)
    meets_lower_bound = (
        posted_at >= parse_bound("from") if posting_range["from"] else lit(True)
    )
    if posting_range["undated"]:
        return meets_lower_bound | posted_at.isNull()
    return meets_lower_bound & (posted_at < parse_bound("until"))


def _exclude_archived(df: DataFrame, archived: DataFrame) -> DataFrame:
    """Remove rows that an earlier run archived ahead of the watermark.

    Only rows whose posting timestamp appears in `archived` are compared in full.
    """
    archived = materialize(archived.select(*df.columns), "archived-early")
    timestamps = archived.select(_POSTED_AT_COLUMN).distinct()
    possible_duplicates, new_rows = (
        lookup_join(df, timestamps, _POSTED_AT_COLUMN, how, match_nulls=True)
        for how in ("left_semi", "left_anti")
    )
    return new_rows.unionByName(possible_duplicates.exceptAll(archived))
