"""Entry points for reports that run on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vigia.plans.enrichment import REPORTING_DATE
from vigia.reports import breakdowns, customers, hotspots, rankings, trends
from vigia.sources.tables import read_tables, read_transactions


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud metrics by month, category, channel and risk level, with all subtotals."""
    return breakdowns.build_fraud_rate_cube(read_transactions(spark, data_dir))


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and lift for each hour of the week."""
    return breakdowns.aggregate_by_weekday_hour(read_transactions(spark, data_dir))


def fraud_by_age_gender(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return fraud metrics by age segment and gender."""
    transactions, customers_df = read_tables(
        spark, data_dir, "transacciones", "clientes"
    )
    return breakdowns.aggregate_by_age_gender(transactions, customers_df, as_of)


def fraud_by_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rates and balance at risk by account type and status."""
    return breakdowns.aggregate_by_account_profile(
        *read_tables(spark, data_dir, "transacciones", "cuentas")
    )


def fraud_by_account_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to first alert for each quarterly cohort of opened accounts."""
    return breakdowns.aggregate_by_account_vintage(
        *read_tables(spark, data_dir, "transacciones", "cuentas")
    )


def fraud_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount percentiles for flagged and unflagged transactions in each channel."""
    return breakdowns.compute_amount_percentiles(read_transactions(spark, data_dir))


def fraud_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly alerts per channel with month-over-month and year-over-year changes."""
    return trends.compute_monthly_trend(read_transactions(spark, data_dir))


def fraud_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a channel's alert count spiked above its trailing baseline."""
    return trends.detect_daily_spikes(read_transactions(spark, data_dir))


def alert_notification_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer notification counts and delays for alerts."""
    tables = read_tables(spark, data_dir, "transacciones", "notificaciones")
    return trends.summarize_notification_delays(*tables)


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten merchants with the most alerts in each category."""
    return rankings.rank_top_merchants(read_transactions(spark, data_dir))


def fraud_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by flagged amount, with their cumulative share of the total."""
    return rankings.compute_loss_concentration(read_transactions(spark, data_dir))


def risk_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and false positive rate for each candidate amount threshold."""
    return rankings.backtest_thresholds(read_transactions(spark, data_dir))


def customer_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity, fraud history and most used channel."""
    return customers.build_fraud_profiles(
        *read_tables(spark, data_dir, "transacciones", "clientes")
    )


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid cells with a high alert density, clustered into contiguous hotspots."""
    return hotspots.find_hotspots(read_transactions(spark, data_dir))
