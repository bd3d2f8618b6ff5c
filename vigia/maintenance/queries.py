"""Entry points for the maintenance jobs, which run on a directory of Parquet tables.

`store` is the path where a job persists its table between runs. If it does not exist yet, it is
initialized from the source tables. If omitted, the job uses a new path in the shared scratch
directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from vigia.functions.fraud import flagged
from vigia.maintenance import (
    account_states,
    change_capture,
    corrections,
    rate_history,
    sharing,
)
from vigia.maintenance.archive import TransactionArchive
from vigia.plans.enrichment import REPORTING_DATE, alerts, read_dimensions
from vigia.sources.rate_feed import extract_archived_lines
from vigia.sources.scratch import new_scratch_path
from vigia.sources.stored import overwrite_table
from vigia.sources.tables import read_table, read_tables, read_transactions

# A two-step backfill, a rerun of the second step, and a final run that loads all remaining rows.
BACKFILL_CUTOFFS = (
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1),
    None,
)


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoffs: Sequence[datetime | None] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Archive newly posted transactions in one run per cutoff; return each run's control totals."""
    archive = TransactionArchive(spark, store or new_scratch_path(spark, "archive"))
    transactions = read_transactions(spark, data_dir)
    for cutoff in cutoffs:
        archive.extend(transactions, cutoff)
    return archive.control_totals()


def transactions_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest posting of each transaction, so duplicates do not inflate reports."""
    return corrections.get_latest_postings(read_transactions(spark, data_dir))


def transactions_merge_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge logged inserts, updates and deletes into the transaction table and return it."""
    table = corrections.transaction_table(
        spark, store or new_scratch_path(spark, "transactions")
    )
    if not table.exists():
        table.replace(read_transactions(spark, data_dir))
    corrections.merge_changes(
        table, read_table(spark, data_dir, "transacciones_cambios")
    )
    return table.read()


def extract_change_capture(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Capture inserts, updates and deletes by diffing snapshots before and after the change log."""
    store = store or new_scratch_path(spark, "extracts")
    table = corrections.transaction_table(spark, f"{store}/extracts")
    table.replace(read_transactions(spark, data_dir))
    old_snapshot = table.read()
    corrections.merge_changes(
        table, read_table(spark, data_dir, "transacciones_cambios")
    )
    return overwrite_table(
        change_capture.diff_snapshots(old_snapshot, table.read()), f"{store}/changes"
    )


def pseudonymized_alerts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: date = REPORTING_DATE,
    secret: str = "example-secret",
) -> DataFrame:
    """Write the alerts without names, raw keys or exact locations, for use outside the fraud team.

    The default secret is for demos only; the CLI requires a real one.
    """
    alerts_df = alerts(
        read_transactions(spark, data_dir), read_dimensions(spark, data_dir), as_of
    )
    pseudonymized = sharing.pseudonymize(alerts_df, secret)
    return overwrite_table(
        pseudonymized, store or new_scratch_path(spark, "shared-alerts")
    )


def alerts_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Incrementally refresh the alert table from the change log and return it."""
    dimensions = read_dimensions(spark, data_dir)
    table = corrections.alert_table(spark, store or new_scratch_path(spark, "alerts"))
    if not table.exists():
        table.replace(alerts(read_transactions(spark, data_dir), dimensions, as_of))
    change_log = read_table(spark, data_dir, "transacciones_cambios")
    corrections.refresh_alerts(table, change_log, dimensions, as_of)
    return table.read()


def pending_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the alerts that the change log would raise, withdraw or amend, before a refresh."""
    tables = read_tables(spark, data_dir, "transacciones", "transacciones_cambios")
    return corrections.preview_alert_changes(*tables)


def monthly_fraud_restatement(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Restate the stored monthly totals after corrections; return the old and new totals."""
    transactions, change_log = read_tables(
        spark, data_dir, "transacciones", "transacciones_cambios"
    )
    table = corrections.monthly_table(
        spark, store or new_scratch_path(spark, "monthly-totals")
    )
    if not table.exists():
        table.replace(corrections.monthly_totals(transactions))
    return corrections.restate_months(table, transactions, change_log)


def account_status_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's type and status."""
    history = account_states.build_status_history(
        read_table(spark, data_dir, "cuentas_cambios")
    )
    return overwrite_table(history, store or new_scratch_path(spark, "account-history"))


def alerts_account_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its account's type, balance and status as of the transaction time."""
    transactions, change_log = read_tables(
        spark, data_dir, "transacciones", "cuentas_cambios"
    )
    return account_states.with_account_state_as_of(
        transactions.filter(flagged()), change_log
    )


def rate_history_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert a new download into the stored rate history and return the outcome for each day."""
    rates, download = read_tables(spark, data_dir, "tipo_cambio", "tipo_cambio_archivo")
    table = rate_history.rate_table(spark, store or new_scratch_path(spark, "rates"))
    if not table.exists():
        table.replace(rate_history.get_valid_rates(rates))
    return rate_history.upsert_download(table, extract_archived_lines(download))


def usd_at_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every transaction to USD at the last known rate, including weekends and holidays."""
    tables = read_tables(spark, data_dir, "transacciones", "tipo_cambio")
    return rate_history.convert_at_last_known_rate(*tables)
