"""The published fraud datasets, computed directly from a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vigia.functions.fraud import flagged
from vigia.plans.enrichment import REPORTING_DATE, alerts, enrich, read_dimensions
from vigia.sources.tables import read_transactions


def enriched_transactions(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return all transactions with calendar, risk level, customer, account and USD columns."""
    return enrich(
        read_transactions(spark, data_dir), read_dimensions(spark, data_dir), as_of
    )


def fraud_alerts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the alert table: flagged transactions enriched for investigation."""
    return alerts(
        read_transactions(spark, data_dir), read_dimensions(spark, data_dir), as_of
    )
