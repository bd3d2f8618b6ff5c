"""Expressions for the upstream fraud flag and the metrics shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from vigia.functions.money import sum_money, percent

FRAUD_FLAG_COLUMN = "es_fraude_potencial"


def flagged() -> Column:
    """Return the raw fraud flag column, left unwrapped to allow predicate pushdown."""
    return col(FRAUD_FLAG_COLUMN)


def is_flagged() -> Column:
    """Return the fraud flag as a non-nullable boolean, treating null as false."""
    return flagged().eqNullSafe(True)


def if_flagged(column: str) -> Column:
    """Return the column's value for flagged rows and null otherwise."""
    return when(flagged(), col(column))


def fraud_count_aggs() -> list[Column]:
    """Return the aggregate expressions for `total_transacciones` and `total_fraudes`."""
    return [
        count("*").alias("total_transacciones"),
        count_if(flagged()).alias("total_fraudes"),
    ]


def fraud_metric_aggs() -> list[Column]:
    """Return `fraud_count_aggs` plus the total flagged amount, `monto_total`."""
    return [*fraud_count_aggs(), sum_money(if_flagged("monto")).alias("monto_total")]


def sum_counts(name: str) -> Column:
    """Sum the count column `name`, keeping its name and defaulting to 0."""
    return coalesce(F.sum(name), lit(0)).alias(name)


def fraud_metric_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up `fraud_metric_aggs` results to a coarser grain."""
    return [
        sum_counts("total_transacciones"),
        sum_counts("total_fraudes"),
        sum_money("monto_total").alias("monto_total"),
    ]


def fraud_metrics_with_rate() -> list[Column | str]:
    """Return the three fraud metrics and `tasa_fraude_pct`, in report column order."""
    fraud_rate = percent("total_fraudes", "total_transacciones").alias(
        "tasa_fraude_pct"
    )
    return ["total_transacciones", "total_fraudes", fraud_rate, "monto_total"]
