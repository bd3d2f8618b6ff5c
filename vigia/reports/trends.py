"""Time series reports on fraud alerts and customer notifications.

Rows are pre-aggregated by channel and day or month, so the date range bounds every window's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lit,
    sequence,
    to_date,
    unix_date,
    year,
)

from vigia.functions.dates import month_start, seconds_between, year_month
from vigia.functions.fraud import flagged
from vigia.functions.money import sum_money, percent
from vigia.operators.joins import lookup_join, with_size_statistics
from vigia.operators.percentiles import exact_percentiles
from vigia.sources.scratch import materialize


def compute_monthly_trend(transactions: DataFrame) -> DataFrame:
    """Return monthly alerts per channel with month-over-month and year-over-year changes.

    Months without alerts are zero-filled. Changes are null when the earlier month is out of range
    or had no alerts. The moving average covers the current month and the previous two.
    """
    monthly_alerts = materialize(
        _aggregate_alerts_by_channel(transactions, month_start("fecha").alias("month")),
        "monthly-alerts",
    )
    months = monthly_alerts.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    )
    date_spine = (
        monthly_alerts.select("canal")
        .distinct()
        .withColumn("months", months.scalar())
        .select("canal", explode("months").alias("month"))
    )
    channel_window = Window.partitionBy("canal").orderBy("month")
    ytd_window = Window.partitionBy("canal", year("month")).orderBy("month")

    def pct_change(lag_months: int) -> Column:
        previous_count = lag("total_fraudes", lag_months).over(channel_window)
        return percent(col("total_fraudes") - previous_count, previous_count)

    return (
        date_spine.join(monthly_alerts, ["canal", "month"], "left")
        .fillna(0, ["total_fraudes", "monto_total"])
        .select(
            "canal",
            year_month("month").alias("anio_mes"),
            "total_fraudes",
            "monto_total",
            pct_change(1).alias("month_change_pct"),
            pct_change(12).alias("year_change_pct"),
            avg("total_fraudes")
            .over(channel_window.rowsBetween(-2, 0))
            .alias("moving_mean"),
            F.sum("monto_total").over(ytd_window).alias("amount_year_to_date"),
        )
    )


def detect_daily_spikes(
    transactions: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_alerts: int = 3,
) -> DataFrame:
    """Return days on which a channel's alert count exceeds `factor` times its trailing average.

    The average covers the previous `baseline_days`, and a spike needs at least `min_alerts` alerts.
    The table's first `baseline_days` are skipped because their baseline is incomplete.
    """
    day = col("fecha_dia")
    baseline_window = (
        Window.partitionBy("canal")
        .orderBy(unix_date(day))
        .rangeBetween(-baseline_days, -1)
    )
    first_day = transactions.agg(to_date(F.min("fecha"))).scalar()
    return (
        _aggregate_alerts_by_channel(transactions, to_date("fecha").alias("fecha_dia"))
        .withColumn(
            "recent", coalesce(F.sum("total_fraudes").over(baseline_window), lit(0))
        )
        .filter(col("total_fraudes") >= min_alerts)
        .filter(col("total_fraudes") * baseline_days > col("recent") * factor)
        .filter(datediff(day, first_day) >= baseline_days)
        .select(
            "canal",
            day,
            "total_fraudes",
            (col("recent") / baseline_days).alias("baseline"),
            "monto_total",
        )
    )


def summarize_notification_delays(
    transactions: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return monthly counts of notified and read alerts, with notification delay statistics.

    An alert is a flagged transaction id at its earliest timestamp. Notifications sent before the
    alert or with a null timestamp are ignored.
    """
    alerts = with_size_statistics(
        transactions.filter(flagged())
        .dropna(subset=["id_transaccion", "fecha"])
        .groupBy("id_transaccion")
        .agg(F.min("fecha").alias("fecha")),
        "alerts",
    )
    transaction_notifications = notifications.dropna(
        subset=["id_transaccion", "fecha_envio"]
    )
    alert_notifications = (
        lookup_join(transaction_notifications, alerts, "id_transaccion", "inner")
        .filter(col("fecha_envio") >= col("fecha"))
        .groupBy("id_transaccion")
        .agg(
            F.min("fecha_envio").alias("first_message"),
            bool_or("leida").alias("was_read"),
        )
    )
    delays = materialize(
        alerts.join(alert_notifications, "id_transaccion", "left").select(
            year_month("fecha").alias("anio_mes"),
            seconds_between("fecha", "first_message").alias("seconds"),
            "was_read",
        ),
        "notification-delays",
    )
    monthly_counts = delays.groupBy("anio_mes").agg(
        count("*").alias("alerts"),
        count("seconds").alias("notified"),
        count_if(col("seconds") <= 3600).alias("within_hour"),
        count_if("was_read").alias("read_alerts"),
    )
    delay_percentiles = exact_percentiles(
        delays, ["anio_mes"], "seconds", {"median_seconds": 0.5, "max_seconds": 1.0}
    )
    return monthly_counts.join(delay_percentiles.drop("filas"), "anio_mes", "left")


def _aggregate_alerts_by_channel(transactions: DataFrame, period: Column) -> DataFrame:
    return (
        transactions.filter(flagged())
        .dropna(subset=["fecha", "canal"])
        .groupBy("canal", period)
        .agg(count("*").alias("total_fraudes"), sum_money("monto").alias("monto_total"))
    )
