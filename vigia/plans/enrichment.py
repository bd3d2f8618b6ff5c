"""The wide fact table: transactions enriched with calendar, customer, account and USD columns.

The source does not enforce key constraints. Unmatched transactions are kept, customer and account
joins are null-safe, and duplicate dimension keys produce one output row per match.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, to_date, year

from vigia.functions.bands import age_segment, risk_level
from vigia.functions.dates import age_years, month_name, weekday_name, year_month
from vigia.functions.fraud import FRAUD_FLAG_COLUMN, flagged
from vigia.functions.money import to_usd
from vigia.operators.joins import lookup_join, prefilter_by_keys, star_join
from vigia.schemas import ACCOUNT_STATE, ALERTS
from vigia.sources.rate_feed import RATE_COLUMN
from vigia.sources.tables import read_tables

# Default as-of date for age calculations in named queries, fixed so results are reproducible.
REPORTING_DATE = date(2025, 1, 1)


class Dimensions(NamedTuple):
    """The dimension tables used to enrich transactions."""

    customers: DataFrame
    accounts: DataFrame
    rates: DataFrame


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the dimensions from a directory of Parquet tables."""
    return Dimensions(
        *read_tables(spark, data_dir, "clientes", "cuentas", "tipo_cambio")
    )


def calendar_fields() -> dict[str, Column]:
    """Return the calendar columns derived from `fecha`."""
    return {
        "anio_mes": year_month("fecha"),
        "hora": hour("fecha"),
        "dia_semana": weekday_name("fecha"),
        "mes": month_name("fecha"),
        "anio": year("fecha"),
    }


def with_day(transactions: DataFrame) -> DataFrame:
    """Add `fecha_dia`, the calendar date used as the exchange rate join key."""
    return transactions.withColumn("fecha_dia", to_date("fecha"))


def select_customer_attributes(customers: DataFrame, as_of: date) -> DataFrame:
    """Select the customer columns for alerts: names, gender, and age and segment on `as_of`."""
    age = age_years("fecha_nacimiento", as_of).alias("edad")
    return customers.select(
        "id_cliente", "nombre", "apellido_paterno", "apellido_materno", "genero", age
    ).withColumn("segmento_edad", age_segment(col("edad")))


def select_account_attributes(accounts: DataFrame) -> DataFrame:
    """Select the account columns for alerts. The owner is neither included nor validated."""
    return accounts.select("num_cuenta", *ACCOUNT_STATE.names)


def select_daily_rates(rates: DataFrame) -> DataFrame:
    """Select the rates with a non-null date and value. Missing dates are not filled."""
    return rates.select(col("fecha").alias("fecha_dia"), RATE_COLUMN).dropna()


def enrich(transactions: DataFrame, dimensions: Dimensions, as_of: date) -> DataFrame:
    """Enrich all transactions to the alert schema, followed by the fraud flag and `fecha_dia`."""
    dims_by_key = {
        "id_cliente": select_customer_attributes(dimensions.customers, as_of),
        "num_cuenta": select_account_attributes(dimensions.accounts),
    }
    filtered_dims = {
        key: prefilter_by_keys(dim, transactions, key)
        for key, dim in dims_by_key.items()
    }
    enriched = with_day(star_join(transactions, filtered_dims))
    rates = select_daily_rates(dimensions.rates)
    enriched = lookup_join(
        enriched, rates, "fecha_dia", keys_like=with_day(transactions)
    )
    # Derive these columns after the joins so they are never shuffled.
    derived_cols = {
        **calendar_fields(),
        "nivel_riesgo": risk_level(col("monto")),
        "monto_usd": to_usd(col("monto"), col(RATE_COLUMN)),
    }
    return enriched.withColumns(derived_cols).select(
        *ALERTS.names, FRAUD_FLAG_COLUMN, "fecha_dia"
    )


def alerts(transactions: DataFrame, dimensions: Dimensions, as_of: date) -> DataFrame:
    """Build the alert table by enriching the flagged transactions."""
    return enrich(transactions.filter(flagged()), dimensions, as_of).drop(
        FRAUD_FLAG_COLUMN, "fecha_dia"
    )
