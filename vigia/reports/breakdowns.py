"""Fraud rates broken down by transaction, customer and account attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    format_string,
    grouping_id,
    hour,
    quarter,
    to_date,
    try_divide,
    weekday,
    when,
    year,
)

from vigia.functions.bands import age_segment, risk_level
from vigia.functions.dates import (
    WEEKDAYS,
    age_years,
    month_start,
    weekday_label,
    year_month,
)
from vigia.functions.fraud import (
    fraud_metric_rollup_aggs,
    flagged,
    fraud_metric_aggs,
    is_flagged,
    fraud_metrics_with_rate,
)
from vigia.functions.money import sum_money, percent
from vigia.operators.joins import lookup_join, with_size_statistics
from vigia.operators.latest import max_row_per_key
from vigia.operators.percentiles import exact_percentiles

HOURS_PER_DAY = 24
PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "max_amount": 1.0,
}


def build_fraud_rate_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of fraud metrics over month, category, channel and risk level.

    `rolled_up` is the grouping id, which distinguishes subtotals from real nulls: bits 8, 4, 2 and
    1 mark the rolled-up dimensions, in that order. Rows are pre-aggregated to the finest grain
    before the cube, so the 16x expansion applies to very little data.
    """
    dimensions = ["anio_mes", "categoria", "canal", "nivel_riesgo"]
    pre_aggregated = (
        transactions.withColumn("nivel_riesgo", risk_level(col("monto")))
        .groupBy(month_start("fecha").alias("month"), *dimensions[1:])
        .agg(*fraud_metric_aggs())
        .withColumn("anio_mes", year_month("month"))
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *fraud_metric_rollup_aggs())
        .select("rolled_up", *dimensions, *fraud_metrics_with_rate())
    )


def aggregate_by_weekday_hour(transactions: DataFrame) -> DataFrame:
    """Return fraud metrics for all 168 hours of the week.

    `lift` is the hour's fraud rate divided by the rate across all rows with a timestamp.
    """
    hour_of_week = (weekday("fecha") * HOURS_PER_DAY + hour("fecha")).alias("slot")
    hourly_metrics = (
        transactions.filter(col("fecha").isNotNull())
        .groupBy(hour_of_week)
        .agg(*fraud_metric_aggs())
    )
    all_hours = transactions.sparkSession.range(
        len(WEEKDAYS) * HOURS_PER_DAY, numPartitions=1
    )
    # An unpartitioned window is safe here because it only covers the 168 aggregated rows.
    global_window = Window.partitionBy()
    total_frauds, total_rows = (
        F.sum(name).over(global_window)
        for name in ("total_fraudes", "total_transacciones")
    )
    return (
        hourly_metrics.unionByName(all_hours.toDF("slot"), allowMissingColumns=True)
        .groupBy("slot")
        .agg(*fraud_metric_rollup_aggs())
        .select(
            weekday_label(floor(col("slot") / HOURS_PER_DAY).cast("int")).alias(
                "dia_semana"
            ),
            (col("slot") % HOURS_PER_DAY).cast("int").alias("hora"),
            *fraud_metrics_with_rate(),
        )
        .withColumn(
            "lift", try_divide("tasa_fraude_pct", percent(total_frauds, total_rows))
        )
    )


def aggregate_by_age_gender(
    transactions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return fraud metrics and customer counts by age segment and gender.

    Customers are deduplicated by keeping the latest birth date. Transactions with an unknown
    customer are grouped under a null segment and gender.
    """
    unique_customers = max_row_per_key(
        customers, ["id_cliente"], ["fecha_nacimiento", "genero"]
    )
    segment = age_segment(age_years("fecha_nacimiento", as_of)).alias("segmento_edad")
    affected_customer_id = when(col("total_fraudes") > 0, col("id_cliente"))
    return (
        transactions.groupBy("id_cliente")
        .agg(*fraud_metric_aggs())
        .join(unique_customers, "id_cliente", "left")
        .groupBy(segment, "genero")
        .agg(
            *fraud_metric_rollup_aggs(),
            count("id_cliente").alias("customers"),
            count(affected_customer_id).alias("customers_affected"),
        )
        .select(
            "segmento_edad",
            "genero",
            *fraud_metrics_with_rate(),
            "customers",
            "customers_affected",
        )
    )


def aggregate_by_account_profile(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return fraud metrics and balance at risk by account type and status.

    Balance at risk sums the positive balances of accounts with alerts. Accounts are deduplicated
    by keeping the highest balance. Transactions with an unknown account are excluded.
    """
    valid_accounts = accounts.filter(col("num_cuenta").isNotNull())
    account_metrics = transactions.groupBy("num_cuenta").agg(*fraud_metric_aggs())
    has_fraud = col("total_fraudes") > 0
    balance = col("saldo")
    return (
        max_row_per_key(
            valid_accounts, ["num_cuenta"], ["saldo", "tipo_cuenta", "estatus"]
        )
        .join(account_metrics, "num_cuenta", "left")
        .groupBy("tipo_cuenta", "estatus")
        .agg(
            count("*").alias("accounts"),
            *fraud_metric_rollup_aggs(),
            count_if(has_fraud).alias("accounts_affected"),
            sum_money(when(has_fraud & (balance > 0), balance)).alias(
                "balance_at_risk"
            ),
        )
        .select(
            "tipo_cuenta",
            "estatus",
            "accounts",
            *fraud_metrics_with_rate(),
            "accounts_affected",
            "balance_at_risk",
        )
    )


def aggregate_by_account_vintage(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count accounts by opening-quarter cohort and number of quarters until their first alert.

    Alerts dated before an account was opened are ignored.
    """
    opening_dates = (
        accounts.dropna(subset=["num_cuenta", "fecha_apertura"])
        .groupBy("num_cuenta")
        .agg(F.min("fecha_apertura").alias("opened"))
    )
    alerts = transactions.filter(flagged()).select(
        "num_cuenta", to_date("fecha").alias("day")
    )
    cohort = format_string("%04d-Q%d", year("opened"), quarter("opened")).alias(
        "cohort"
    )
    quarters_open = (_quarter_index("first_alert") - _quarter_index("opened")).alias(
        "quarters_open"
    )
    first_alerts = (
        lookup_join(
            with_size_statistics(alerts.distinct(), "alert-days"),
            opening_dates,
            "num_cuenta",
            "inner",
        )
        .filter(col("day") >= col("opened"))
        .groupBy("num_cuenta", "opened")
        .agg(F.min("day").alias("first_alert"))
        .groupBy(cohort, quarters_open)
        .agg(count("*").alias("first_alerts"))
    )
    cohort_sizes = opening_dates.groupBy(cohort).agg(
        count("*").alias("cohort_accounts")
    )
    running_total = F.sum("first_alerts").over(
        Window.partitionBy("cohort").orderBy("quarters_open")
    )
    return first_alerts.join(cohort_sizes, "cohort").select(
        "cohort",
        "quarters_open",
        "cohort_accounts",
        "first_alerts",
        percent(running_total, "cohort_accounts").alias("cumulative_pct"),
    )


def compute_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact amount percentiles for flagged and unflagged transactions in each channel."""
    amounts = transactions.select("canal", is_flagged().alias("flagged"), "monto")
    return exact_percentiles(amounts, ["canal", "flagged"], "monto", PERCENTILES)


def _quarter_index(date_column: str) -> Column:
    return year(date_column) * 4 + quarter(date_column)
