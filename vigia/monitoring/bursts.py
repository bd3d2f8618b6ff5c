"""Monitoring rules that detect bursts of transactions in a short time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, to_date, when

from vigia.functions.bands import HIGH_RISK_THRESHOLD
from vigia.functions.dates import DAY, HOUR, from_micros, micros, seconds_between
from vigia.functions.fraud import flagged
from vigia.functions.money import split_cents_and_remainder, sum_money
from vigia.operators.folds import (
    earlier_instants,
    window_max,
    window_min,
    through_instant,
)
from vigia.operators.joins import with_size_statistics
from vigia.operators.ordered import OrderedGroups, RollingSum

_TRANSACTION_COLUMNS = ["id_transaccion", "fecha", "num_cuenta", "monto"]


def velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling 1-hour and 24-hour account activity for each timestamped transaction.

    Each window includes the current row and all rows with the same timestamp, but excludes rows
    exactly one window length earlier.
    """
    base_columns = ["id_transaccion", "num_cuenta", "fecha", "monto"]
    valid_df = transactions.dropna(subset=["num_cuenta", "fecha"]).select(*base_columns)
    cents, remainder = split_cents_and_remainder(col("monto"))
    # Unlike whole cents, a remainder can leave a rounding error in the rolling sum after it expires.
    window_remainder = when(col("rests_24h") > 0, col("rest_24h")).otherwise(0.0)
    return (
        OrderedGroups.of(valid_df, "num_cuenta")
        .with_trailing(
            micros("fecha"),
            count_1h=RollingSum(lit(1), oldest=HOUR - 1),
            count_24h=RollingSum(lit(1), oldest=DAY - 1),
            cents_24h=RollingSum(cents, oldest=DAY - 1),
            rest_24h=RollingSum(remainder, oldest=DAY - 1),
            rests_24h=RollingSum((remainder != 0).cast("int"), oldest=DAY - 1),
            previous_fecha=window_max(col("fecha"), earlier_instants),
        )
        .rows()
        .select(
            *base_columns,
            "count_1h",
            "count_24h",
            (col("cents_24h") / 100 + window_remainder).alias("amount_24h"),
            seconds_between("previous_fecha", "fecha").alias("seconds_since_previous"),
        )
    )


def probed_charges(
    transactions: DataFrame, largest_probe: float = 50, fewest_probes: int = 3
) -> DataFrame:
    """Find high-risk charges with at least `fewest_probes` small charges in the preceding hour.

    This detects card testing, where a stolen card is validated with small charges (probes) before
    a large one. Duplicate rows count once, and probes with the charge's timestamp are excluded.
    """
    is_probe = (col("monto") > 0) & (col("monto") <= largest_probe)
    is_high_risk = col("monto") > HIGH_RISK_THRESHOLD
    event_time = micros("fecha")
    candidates = (
        transactions.select(*_TRANSACTION_COLUMNS)
        .dropna()
        .filter(is_probe | is_high_risk)
    )
    # Sort by descending time with each charge placed at the start of its lookback window, so the
    # running minimum is the first probe in that window.
    reverse_order = -when(is_probe, event_time).otherwise(event_time - HOUR)
    return (
        OrderedGroups.of(
            with_size_statistics(candidates, "probes-and-charges"), "num_cuenta"
        )
        .distinct()
        .with_trailing(
            event_time, probes=RollingSum(is_probe.cast("int"), oldest=HOUR, newest=1)
        )
        .transform(lambda df: df.filter(is_probe | (col("probes") >= fewest_probes)))
        .with_running(
            reverse_order,
            first_probe=window_min(when(is_probe, event_time), through_instant),
        )
        .rows()
        .filter(is_high_risk)
        .select(
            *_TRANSACTION_COLUMNS,
            "probes",
            from_micros(col("first_probe")).alias("first_probe"),
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: float = 120
) -> DataFrame:
    """Find charges repeated under a new ID with the same account, merchant and amount."""
    charge_keys = ["num_cuenta", "comercio", "monto"]
    base_columns = ["id_transaccion", "fecha", *charge_keys]
    charges = transactions.select(*base_columns).dropna().filter(col("monto") > 0)
    return (
        OrderedGroups.of(charges, *charge_keys)
        .distinct()
        .with_previous(["fecha", "id_transaccion"])
        .rows()
        .select(
            *base_columns,
            col("previous.id_transaccion").alias("previous_id"),
            seconds_between("previous.fecha", "fecha").alias("seconds"),
        )
        .filter(col("previous_id") != col("id_transaccion"))
        .filter(col("seconds") <= within_seconds)
    )


def detect_structuring(
    transactions: DataFrame, amount_threshold: float = 4000, min_transactions: int = 3
) -> DataFrame:
    """Find account-days with several amounts at or just below the high-risk threshold."""
    is_near_threshold = (col("monto") > amount_threshold) & (
        col("monto") <= HIGH_RISK_THRESHOLD
    )
    return (
        transactions.filter(is_near_threshold)
        .dropna(subset=_TRANSACTION_COLUMNS)
        .groupBy(*_TRANSACTION_COLUMNS)
        .agg(bool_or(flagged()).alias("flagged"))
        .groupBy("num_cuenta", to_date("fecha").alias("fecha_dia"))
        .agg(
            count("*").alias("pieces"),
            sum_money("monto").alias("total_amount"),
            F.min("fecha").alias("first_at"),
            F.max("fecha").alias("last_at"),
            count_if("flagged").alias("flagged_pieces"),
        )
        .filter(col("pieces") >= min_transactions)
    )
