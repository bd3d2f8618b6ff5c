"""Entry points for data quality jobs that run on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.functions.fraud import FRAUD_FLAG_COLUMN
from vigia.plans.enrichment import read_dimensions
from vigia.quality import duplicates, profiling, staged, validation
from vigia.sources.scratch import new_scratch_path
from vigia.sources.tables import read_table, read_tables, read_transactions


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys that leave transactions unmatched or duplicate them in the reports."""
    transactions = read_transactions(spark, data_dir)
    return profiling.audit_join_keys(transactions, read_dimensions(spark, data_dir))


def report_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much re-sent transactions and duplicate keys inflate monthly published alerts."""
    return profiling.compute_alert_inflation(
        read_transactions(spark, data_dir), read_dimensions(spark, data_dir)
    )


def missing_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flagged amounts excluded from the USD total by a missing exchange rate."""
    tables = read_tables(spark, data_dir, "transacciones", "tipo_cambio")
    return profiling.summarize_unconverted_amounts(*tables)


def late_posting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting delays and the fraud that a month-end report would miss."""
    return profiling.summarize_posting_delays(read_transactions(spark, data_dir))


def transaction_validation(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write valid and invalid transactions separately and return the invalid ones with reasons."""
    tables = read_tables(spark, data_dir, "transacciones", "clientes", "cuentas")
    result = validation.validate(
        *tables, output_path or new_scratch_path(spark, "validated")
    )
    return result.quarantine.select(
        "id_transaccion",
        "fecha",
        "id_cliente",
        "num_cuenta",
        "monto",
        FRAUD_FLAG_COLUMN,
        "reasons",
    )


def staged_csv_ingest(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load raw staged records into a typed table, quarantining the malformed ones."""
    lines = read_table(spark, data_dir, "transacciones_csv")
    return staged.ingest(
        lines, output_path or new_scratch_path(spark, "ingested")
    ).accepted


def staged_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each staged field and count the values that match each candidate type."""
    return staged.infer_field_types(read_table(spark, data_dir, "transacciones_csv"))


def staged_csv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged file against the source table, counting records by outcome."""
    return staged.reconcile(
        *read_tables(spark, data_dir, "transacciones_csv", "transacciones")
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer ids that probably refer to the same person."""
    return duplicates.find_probable_duplicates(read_table(spark, data_dir, "clientes"))
