"""Group fraud alerts into cases and identify likely points of card compromise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from vigia.functions.bands import risk_level
from vigia.functions.dates import DAY, HOUR, micros, period_index
from vigia.functions.fraud import flagged
from vigia.functions.money import sum_money, percent
from vigia.operators.joins import lookup_join, with_size_statistics


def sessionize_alerts(transactions: DataFrame, max_gap: int = DAY) -> DataFrame:
    """Group each account's alerts into sessions, splitting on gaps over `max_gap` microseconds.

    Alerts are bucketed into periods of length `max_gap`, so a session boundary cannot fall within
    a period. Boundaries are computed on one row per period, so the date range bounds the size of
    each account's window partition.
    """
    alerts = with_size_statistics(
        transactions.filter(flagged())
        .dropna(subset=["num_cuenta", "fecha"])
        .select("num_cuenta", "fecha", "monto", "comercio")
        .withColumn("period", period_index(micros("fecha"), max_gap)),
        "alerts",
    )
    account_window = Window.partitionBy("num_cuenta").orderBy("period")
    is_same_session = (
        micros("first") - micros(lag("last").over(account_window)) <= max_gap
    )
    session_starts = (
        alerts.groupBy("num_cuenta", "period")
        .agg(F.min("fecha").alias("first"), F.max("fecha").alias("last"))
        .withColumn("opens", when(is_same_session, None).otherwise(col("first")))
        .select(
            "num_cuenta", "period", F.max("opens").over(account_window).alias("started")
        )
    )
    return (
        lookup_join(alerts, session_starts, ["num_cuenta", "period"], "inner")
        .groupBy("num_cuenta", "started")
        .agg(
            F.max("fecha").alias("ended"),
            count("*").alias("total_fraudes"),
            sum_money("monto").alias("monto_total"),
            count_distinct("comercio").alias("merchants"),
            risk_level(F.max("monto")).alias("nivel_riesgo"),
        )
    )


def find_points_of_compromise(
    transactions: DataFrame, lookback: int = 720 * HOUR
) -> DataFrame:
    """Count the accounts that used each merchant within `lookback` before their first alert.

    A merchant with an unusually high share of exposed accounts is a likely point of compromise.
    """
    valid_df = transactions.dropna(subset=["num_cuenta", "fecha"])
    first_alerts = (
        valid_df.filter(flagged())
        .groupBy("num_cuenta")
        .agg(F.min("fecha").alias("alerted"))
    )
    visits = valid_df.dropna(subset="comercio").select(
        "comercio", "num_cuenta", "fecha"
    )
    exposure_time = when(
        (micros("alerted") - micros("fecha")).between(1, lookback), col("fecha")
    )
    return (
        lookup_join(
            visits, with_size_statistics(first_alerts, "first-alerts"), "num_cuenta"
        )
        .groupBy("comercio", "num_cuenta")
        .agg(F.min(exposure_time).alias("first"), F.max(exposure_time).alias("last"))
        .groupBy("comercio")
        .agg(
            count("first").alias("exposed_accounts"),
            count("*").alias("all_accounts"),
            percent(count("first"), count("*")).alias("exposed_pct"),
            F.min("first").alias("first_exposure"),
            F.max("last").alias("last_exposure"),
        )
        .filter(col("exposed_accounts") > 0)
    )
