"""Monitoring rules that detect anomalies relative to a customer's or account's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    lag,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
)

from vigia.functions.bands import HIGH_RISK_THRESHOLD
from vigia.functions.dates import micros, seconds_between
from vigia.functions.fraud import FRAUD_FLAG_COLUMN, fraud_count_aggs
from vigia.functions.geo import haversine_km, has_valid_coordinates
from vigia.functions.money import sum_money
from vigia.maintenance.account_states import with_account_state_as_of
from vigia.operators.folds import earlier_instants, total
from vigia.operators.joins import lookup_join, with_size_statistics
from vigia.operators.ordered import OrderedGroups

CLOSED_STATUSES = ("Bloqueada", "Cancelada")


def detect_impossible_travel(
    transactions: DataFrame, max_speed_kmh: float = 900, min_distance_km: float = 100
) -> DataFrame:
    """Find a customer's consecutive transactions that imply travel faster than `max_speed_kmh`."""
    geolocated_df = (
        transactions.filter(has_valid_coordinates())
        .select("id_cliente", "id_transaccion", "fecha", "latitud", "longitud")
        .dropna()
    )
    distance_km = haversine_km(
        (col("previous.latitud"), col("previous.longitud")),
        (col("latitud"), col("longitud")),
    )
    reachable_km = col("seconds") * max_speed_kmh / 3600
    return (
        OrderedGroups.of(geolocated_df, "id_cliente")
        .distinct()
        .with_previous(["fecha", "id_transaccion", "latitud", "longitud"])
        .rows()
        .select(
            "id_cliente",
            "id_transaccion",
            "fecha",
            col("previous.id_transaccion").alias("previous_id"),
            col("previous.fecha").alias("previous_fecha"),
            distance_km.alias("km"),
            seconds_between("previous.fecha", "fecha").alias("seconds"),
        )
        .filter(col("km") > greatest(lit(min_distance_km), reachable_km))
    )


def unusual_amounts(
    transactions: DataFrame,
    z_above: float = 3,
    fewest_history_rows: int = 10,
    least_stddev: float = 0.01,
) -> DataFrame:
    """Find amounts with a z-score over `z_above` against the customer's strictly earlier amounts."""
    base_columns = ["id_transaccion", "id_cliente", "fecha", "monto", FRAUD_FLAG_COLUMN]
    charges = transactions.dropna(subset=["id_cliente", "fecha"]).filter(
        col("monto") > 0
    )
    # Shift amounts by the customer's first amount before summing. Raw sums of squares would lose
    # the small variance of large, nearly equal amounts to floating-point cancellation.
    first_amount = col("opening.monto")
    offset = col("monto") - first_amount
    n = col("history_rows")
    offset_sum = col("offsets")
    sum_sq = col("squares")
    variance = greatest(
        try_divide(sum_sq - offset_sum * offset_sum / n, n - 1), lit(0.0)
    )
    deviation = col("monto") - col("history_mean")
    return (
        OrderedGroups.of(charges.select(*base_columns), "id_cliente")
        .with_overall("opening", F.min(struct("fecha", "monto")))
        .with_running(
            micros("fecha"),
            history_rows=total(lit(1), earlier_instants),
            offsets=total(offset, earlier_instants),
            squares=total(offset * offset, earlier_instants),
        )
        .rows()
        .filter(n >= fewest_history_rows)
        .select(
            *base_columns,
            n,
            (first_amount + offset_sum / n).alias("history_mean"),
            sqrt(variance).alias("history_stddev"),
        )
        .withColumn("z_score", try_divide(deviation, "history_stddev"))
        .filter((col("history_stddev") >= least_stddev) & (col("z_score") > z_above))
    )


def find_dormant_reactivations(
    transactions: DataFrame, min_idle_days: int = 180
) -> DataFrame:
    """Find account-days with a high-risk amount after at least `min_idle_days` of inactivity."""
    # The window runs over one row per active day, so the date range bounds each partition's size.
    account_window = Window.partitionBy("num_cuenta").orderBy("fecha_dia")
    return (
        transactions.dropna(subset=["num_cuenta", "fecha"])
        .groupBy("num_cuenta", to_date("fecha").alias("fecha_dia"))
        .agg(
            *fraud_count_aggs(),
            sum_money("monto").alias("total_amount"),
            F.max("monto").alias("largest"),
        )
        .withColumn("previous_day", lag("fecha_dia").over(account_window))
        .withColumn("idle_days", datediff("fecha_dia", "previous_day"))
        .filter(
            (col("idle_days") >= min_idle_days) & (col("largest") > HIGH_RISK_THRESHOLD)
        )
        .select(
            "num_cuenta",
            "fecha_dia",
            "previous_day",
            "idle_days",
            "total_transacciones",
            "total_amount",
            "total_fraudes",
        )
    )


def find_closed_account_transactions(
    transactions: DataFrame, account_log: DataFrame
) -> DataFrame:
    """Find transactions whose account was blocked or cancelled as of the transaction time."""
    is_closed = col("estatus").isin(*CLOSED_STATUSES)
    ever_closed = account_log.filter(is_closed).select("num_cuenta").distinct()
    candidates = lookup_join(
        transactions,
        with_size_statistics(ever_closed, "ever-closed"),
        "num_cuenta",
        "left_semi",
    )
    return (
        with_account_state_as_of(candidates, account_log)
        .filter(is_closed)
        .drop("tipo_cuenta", "saldo")
    )
