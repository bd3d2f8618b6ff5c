"""Cleaned exchange rate history, and conversions that forward-fill weekends and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    to_date,
    when,
)

from vigia.functions.fraud import FRAUD_FLAG_COLUMN
from vigia.functions.money import to_usd
from vigia.operators.joins import lookup_join
from vigia.schemas import DAILY_RATE
from vigia.sources.rate_feed import RATE_COLUMN, parse_rates
from vigia.sources.scratch import materialize, materialize_with_metrics
from vigia.sources.stored import KeyedTable


def rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the rate history table at `path`, with one valid rate per day."""
    return KeyedTable(spark, path, DAILY_RATE, ["fecha"])


def get_valid_rates(rates: DataFrame) -> DataFrame:
    """Return one positive rate per day, keeping the highest when a day has duplicates."""
    valid_rates = rates.filter(col("fecha").isNotNull() & (col(RATE_COLUMN) > 0))
    return valid_rates.groupBy("fecha").agg(F.max(RATE_COLUMN).alias(RATE_COLUMN))


def upsert_download(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert a download into the history; return each day as `inserted`, `updated` or `kept`.

    Within the download, a later line overrides an earlier one for the same day.
    """
    downloaded = (
        parse_rates(lines)
        .filter(col(RATE_COLUMN) > 0)
        .groupBy("fecha")
        .agg(max_by(RATE_COLUMN, "position").alias("downloaded"))
    )
    previous_rate = col("previous_rate")
    outcome = (
        when(previous_rate.isNull(), "inserted")
        .when(previous_rate != col("downloaded"), "updated")
        .otherwise("kept")
    )
    merged = materialize(
        table.read()
        .withColumnRenamed(RATE_COLUMN, "previous_rate")
        .join(downloaded, "fecha", "full")
        .select(
            "fecha",
            coalesce("downloaded", previous_rate).alias(RATE_COLUMN),
            previous_rate,
            outcome.alias("outcome"),
        ),
        "merged-rates",
    )
    table.replace(merged)
    return merged


def convert_at_last_known_rate(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each transaction to USD at the latest valid rate on or before its date.

    Rates are forward-filled into a daily calendar, which turns the as-of join into an equi-join on
    the day. Days after the end of the calendar use the last rate.
    """
    # With one row per day, this unpartitioned window is bounded by the calendar, not data volume.
    next_rate_date = lead("rate_date").over(Window.orderBy("rate_date"))
    calendar, metrics = materialize_with_metrics(
        get_valid_rates(rates)
        .withColumnRenamed("fecha", "rate_date")
        .withColumn("until", coalesce(date_sub(next_rate_date, 1), "rate_date"))
        .select(
            explode(sequence("rate_date", "until")).alias("day"),
            "rate_date",
            RATE_COLUMN,
        ),
        "rate-calendar",
        last_day=F.max("day"),
    )
    day = to_date("fecha")
    last_day = lit(metrics["last_day"]).cast("date")
    passthrough_columns = ["id_transaccion", "fecha", "monto", FRAUD_FLAG_COLUMN]
    join_key = when(day > last_day, last_day).otherwise(day)
    keyed_transactions = transactions.select(
        *passthrough_columns, join_key.alias("day")
    )
    return lookup_join(keyed_transactions, calendar, "day").select(
        *passthrough_columns,
        "rate_date",
        RATE_COLUMN,
        datediff(day, "rate_date").alias("rate_age_days"),
        to_usd(col("monto"), col(RATE_COLUMN)).alias("monto_usd"),
    )
