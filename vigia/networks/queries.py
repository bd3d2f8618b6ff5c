"""Entry points that run the link analyses on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.networks import affinity, payments, trails
from vigia.sources.tables import read_table, read_tables, read_transactions


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible mule accounts that receive a large sum and forward nearly all of it that day."""
    return payments.find_pass_through_days(read_table(spark, data_dir, "pagos"))


def payment_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by its exposure to funds from alerted accounts."""
    return payments.propagate_risk(
        *read_tables(spark, data_dir, "pagos", "transacciones")
    )


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other, with their alert counts."""
    return payments.detect_account_communities(
        *read_tables(spark, data_dir, "pagos", "transacciones")
    )


def blocked_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that funds from blocked accounts could have reached within five hops."""
    return trails.trace_blocked_funds(*read_tables(spark, data_dir, "pagos", "cuentas"))


def payment_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that return to the source account through two others within three days."""
    return trails.find_round_trips(read_table(spark, data_dir, "pagos"))


def shared_contact_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers linked by shared phone numbers or email addresses."""
    tables = read_tables(spark, data_dir, "datos_personales", "transacciones")
    return affinity.find_contact_rings(*tables)


def merchant_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs with high customer overlap, which suggests rebranding or collusion."""
    return affinity.find_similar_merchants(read_transactions(spark, data_dir))
