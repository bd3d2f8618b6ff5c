"""Streaming ingestion jobs: fraud alerts, deduplication, staged file loads and account CDC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from vigia.functions.fraud import FRAUD_FLAG_COLUMN, flagged, if_flagged
from vigia.functions.money import sum_money
from vigia.operators.latest import max_row_per_key
from vigia.plans.enrichment import Dimensions, alerts
from vigia.schemas import (
    ACCOUNT_STATE,
    ALERTS,
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    TRANSACTION_RECORD,
    TRANSACTIONS,
    columns,
    concat_schemas,
    select_fields,
)
from vigia.sources import csv_records
from vigia.sources.scratch import materialize
from vigia.sources.stored import BatchTable, KeyedTable
from vigia.streaming.job import StreamJob

_CDC_SEQUENCE_COLUMNS = columns(vigente_desde=TIMESTAMP, id_cambio=BIGINT)


class AlertFeed(StreamJob):
    """Enriches flagged transactions as they arrive and appends them to the alert table."""

    @property
    def alerts(self) -> BatchTable:
        """The alert table, which matches the batch job's output for the same transactions."""
        return self._appended("alerts", ALERTS)

    def start(
        self, transactions: DataFrame, dimensions: Dimensions, as_of: date
    ) -> list[StreamingQuery]:
        """Start the query, enriching per micro-batch since stream-static joins cannot be salted."""

        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            self.alerts.append(alerts(batch_df, dimensions, as_of), batch_id)

        return [self._run("alerts", transactions.filter(flagged()), write_alerts)]


class TransactionDeduplicator(StreamJob):
    """Deduplicates a transaction stream with at-least-once delivery.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state keeps one
    entry per transaction. Run this job with the RocksDB state store.
    """

    IDENTITY = ("id_transaccion", "fecha", "num_cuenta", "monto", FRAUD_FLAG_COLUMN)

    @property
    def delivered(self) -> BatchTable:
        """Deduplicated transactions, with one row per distinct `IDENTITY` key."""
        return self._appended("delivered", select_fields(TRANSACTIONS, *self.IDENTITY))

    @property
    def set_aside(self) -> BatchTable:
        """Rows quarantined because their transaction ID or timestamp is null."""
        return self._appended("set_aside", TRANSACTIONS)

    def start(self, transactions: DataFrame) -> list[StreamingQuery]:
        """Start the deduplication and quarantine queries."""
        has_required_keys = col("id_transaccion").isNotNull() & col("fecha").isNotNull()
        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a hot
        # key cannot overload one task. A row is new if it was first seen in its latest batch.
        deduplicated_df = (
            transactions.filter(has_required_keys)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*self.IDENTITY)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )
        return [
            self._run("delivered", deduplicated_df, self.delivered.append, "update"),
            self._run(
                "set_aside",
                transactions.filter(~has_required_keys),
                self.set_aside.append,
            ),
        ]


class StagedFileLoader(StreamJob):
    """Loads each staged transaction file exactly once as it arrives."""

    @property
    def accepted(self) -> BatchTable:
        """Well-formed records, parsed into typed rows."""
        schema = concat_schemas(
            columns(archivo=STRING), TRANSACTION_RECORD, columns(bad_fields=INT)
        )
        return self._appended("accepted", schema)

    @property
    def quarantine(self) -> BatchTable:
        """Malformed records, with their source file name."""
        return self._appended("quarantine", columns(archivo=STRING, linea=STRING))

    @property
    def manifest(self) -> BatchTable:
        """Per-file counts of accepted, quarantined and flagged records, and the flagged amount."""
        schema = columns(
            archivo=STRING,
            accepted=BIGINT,
            quarantined=BIGINT,
            total_fraudes=BIGINT,
            monto_total=DOUBLE,
        )
        return self._appended("manifest", schema)

    def start(self, landing_dir: str) -> list[StreamingQuery]:
        """Watch `landing_dir`. Files must be placed there atomically, for example by a move."""
        return [
            self._run(
                "files",
                csv_records.stream_file_paths(self.spark, landing_dir),
                self._store,
            )
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: if a file name contains a glob wildcard, Spark lists the batch's
        # other files twice.
        paths = sorted({row.path for row in batch_df.collect()})
        if not paths:
            return
        records_df = materialize(
            csv_records.read_csv_records(self.spark, paths), "landed-records"
        )
        accepted_df = self.accepted.append(csv_records.accepted(records_df), batch_id)
        quarantined_df = self.quarantine.append(
            csv_records.quarantined(records_df), batch_id
        )
        manifest_df = (
            accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("archivo")
            .agg(
                count("bad_fields").alias("accepted"),
                count("linea").alias("quarantined"),
                count_if(flagged()).alias("total_fraudes"),
                sum_money(if_flagged("monto")).alias("monto_total"),
            )
        )
        self.manifest.append(manifest_df, batch_id)


class AccountUpdater(StreamJob):
    """Upserts CDC events into the account table, handling duplicate and out-of-order events."""

    @property
    def accounts(self) -> KeyedTable:
        """The latest state of each account. Unchanged accounts keep their initial snapshot row."""
        schema = concat_schemas(
            columns(num_cuenta=STRING), ACCOUNT_STATE, _CDC_SEQUENCE_COLUMNS
        )
        return self._keyed("accounts", schema, "num_cuenta")

    def start(self, changes: DataFrame, snapshot: DataFrame) -> list[StreamingQuery]:
        """Apply `changes`, first initializing the table from `snapshot` if it does not exist."""
        if not self.accounts.exists():
            null_cdc_cols = {
                field.name: lit(None).cast(field.dataType)
                for field in _CDC_SEQUENCE_COLUMNS
            }
            self.accounts.replace(snapshot.withColumns(null_cdc_cols))
        order_cols = [*_CDC_SEQUENCE_COLUMNS.names, *ACCOUNT_STATE.names]
        latest_df = max_row_per_key(
            changes.dropna(subset="num_cuenta"), ["num_cuenta"], order_cols
        )
        return [
            self._run(
                "accounts", latest_df, lambda df, _: self.accounts.upsert(df), "update"
            )
        ]
