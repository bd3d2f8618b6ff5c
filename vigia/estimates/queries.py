"""Entry points that run the approximate queries on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.estimates import sampling, sketches
from vigia.sources.scratch import new_scratch_path
from vigia.sources.stored import overwrite_table
from vigia.sources.tables import read_transactions


def approx_customers_affected(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate active and alerted customers per month, year and overall from stored sketches."""
    monthly_sketches = sketches.build_monthly_customer_sketches(
        read_transactions(spark, data_dir)
    )
    stored_sketches = overwrite_table(
        monthly_sketches, store or new_scratch_path(spark, "customer-sketches")
    )
    return sketches.estimate_distinct_customers(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category and year, for recalibrating the risk levels."""
    return sketches.estimate_amount_quantiles(read_transactions(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent merchants, customers and accounts in all rows and in flagged rows."""
    return sketches.find_heavy_hitters(read_transactions(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of transactions for manual audit."""
    return sampling.stratified_sample(read_transactions(spark, data_dir))
