"""Entry points that run the monitoring rules on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.monitoring import bursts, cases, departures
from vigia.sources.tables import read_tables, read_transactions


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour account activity for each transaction."""
    return bursts.velocity(read_transactions(spark, data_dir))


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large charges that follow a series of small charges on the same account."""
    return bursts.probed_charges(read_transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated under a new transaction ID within two minutes."""
    return bursts.find_duplicate_charges(read_transactions(spark, data_dir))


def split_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: several same-day amounts at or just below the high-risk threshold."""
    return bursts.detect_structuring(read_transactions(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a customer's consecutive transactions that are too far apart for the elapsed time."""
    return departures.detect_impossible_travel(read_transactions(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts with a high z-score relative to the customer's history."""
    return departures.unusual_amounts(read_transactions(spark, data_dir))


def dormant_account_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated with a high-risk amount after at least 180 days of inactivity."""
    return departures.find_dormant_reactivations(read_transactions(spark, data_dir))


def closed_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions processed while their account was blocked or cancelled."""
    tables = read_tables(spark, data_dir, "transacciones", "cuentas_cambios")
    return departures.find_closed_account_transactions(*tables)


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's alerts into cases, splitting on gaps longer than one day."""
    return cases.sessionize_alerts(read_transactions(spark, data_dir))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that used each merchant shortly before their first alert."""
    return cases.find_points_of_compromise(read_transactions(spark, data_dir))
