"""Each step of the reporting job as a standalone query showing its inputs and outputs.

Use these to trace an incorrect published figure to the step that produced it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, try_divide

from vigia.functions import bands, money, parsing
from vigia.functions.fraud import flagged
from vigia.operators.joins import dimension_join, lookup_join
from vigia.plans import enrichment, queries
from vigia.plans.enrichment import REPORTING_DATE
from vigia.schemas import DATE, TIMESTAMP, columns
from vigia.sources.csv_datasets import read_dataset, write_dataset
from vigia.sources.csv_dialect import is_well_formed
from vigia.sources.csv_records import extract_records
from vigia.sources.rate_feed import RATE_COLUMN, add_source_label
from vigia.sources.scratch import new_scratch_path
from vigia.sources.tables import read_table, read_tables, read_transactions


def staging_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the notifications, including their hard-to-escape free text, through staging CSV."""
    return _round_trip_csv(
        read_table(spark, data_dir, "notificaciones"), time_of_day=False
    )


def csv_staging_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the transactions through staging CSV, which truncates timestamps to dates."""
    return _round_trip_csv(read_transactions(spark, data_dir), time_of_day=False)


def coerce_date_dmy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged date and its value parsed as day/month/year, or null if invalid."""
    return _select_staged_field(
        spark, data_dir, "fecha", parsing.parse_day_month_year(col("fecha"))
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged date and its value parsed as an ISO timestamp, or null if invalid."""
    return _select_staged_field(
        spark, data_dir, "fecha", parsing.parse_timestamp(col("fecha"))
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged amount and its value parsed as a number, or null if invalid."""
    return _select_staged_field(
        spark, data_dir, "monto", parsing.parse_number(col("monto"))
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions with a null in any column."""
    return read_transactions(spark, data_dir).dropna()


def fraud_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions flagged upstream, treating a null flag as not flagged."""
    return read_transactions(spark, data_dir).filter(flagged())


def select_rename(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Select the customer columns used in alerts."""
    return enrichment.select_customer_attributes(
        read_table(spark, data_dir, "clientes"), as_of
    )


def age_years(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's age in whole 365-day years."""
    return select_rename(spark, data_dir, as_of).select("id_cliente", "edad")


def age_segment(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's age and age segment."""
    return select_rename(spark, data_dir, as_of).select(
        "id_cliente", "edad", "segmento_edad"
    )


def fill_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount and the value used for its risk level, which is 0 if it is missing."""
    return _select_derived_column(
        spark, data_dir, "monto", bands.amount_or_zero(col("monto")).alias("judged")
    )


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount and its risk level."""
    level = bands.risk_level(col("monto")).alias("nivel_riesgo")
    return _select_derived_column(spark, data_dir, "monto", level)


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's hour, 0 to 23."""
    return _select_calendar_field(spark, data_dir, "hora")


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's weekday name in English."""
    return _select_calendar_field(spark, data_dir, "dia_semana")


def month_name_es(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's month name in Spanish."""
    return _select_calendar_field(spark, data_dir, "mes")


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's year."""
    return _select_calendar_field(spark, data_dir, "anio")


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's reporting month, or `NaT` if its date is null."""
    return _select_calendar_field(spark, data_dir, "anio_mes")


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's calendar date, the join key for exchange rates."""
    return enrichment.with_day(
        read_transactions(spark, data_dir).select("id_transaccion", "fecha")
    )


def join_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Left-join transactions to all customer rows with the same customer ID."""
    customers = select_rename(spark, data_dir, as_of)
    return dimension_join(read_transactions(spark, data_dir), customers, "id_cliente")


def join_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join transactions to all account rows with the same number, regardless of owner."""
    transactions, accounts = read_tables(spark, data_dir, "transacciones", "cuentas")
    return dimension_join(
        transactions, enrichment.select_account_attributes(accounts), "num_cuenta"
    )


def join_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join transactions to exchange rates on the exact date."""
    transactions, rates = read_tables(spark, data_dir, "transacciones", "tipo_cambio")
    return lookup_join(
        enrichment.with_day(transactions),
        enrichment.select_daily_rates(rates),
        "fecha_dia",
    )


def currency_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount with its daily exchange rate and USD value."""
    usd_amount = money.to_usd(col("monto"), col(RATE_COLUMN)).alias("monto_usd")
    return join_daily_rate(spark, data_dir).select(
        "id_transaccion", "monto", RATE_COLUMN, usd_amount
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each USD amount before and after rounding to the cent."""
    unrounded = try_divide("monto", RATE_COLUMN)
    return join_daily_rate(spark, data_dir).select(
        "id_transaccion",
        unrounded.alias("exact_usd"),
        money.round_half_even(unrounded).alias("monto_usd"),
    )


def provenance_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully converted amounts, labelled with their exchange rate source."""
    return add_source_label(
        currency_convert(spark, data_dir).dropna(subset="monto_usd")
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's percentage of all alerts."""
    return queries.fraud_by_channel(spark, data_dir).select("canal", "porcentaje")


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort categories by descending alert count, breaking ties by name."""
    return queries.fraud_by_category(spark, data_dir).select(
        "categoria", "total_fraudes"
    )


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort flagged transactions by ascending date, nulls last."""
    return fraud_filter(spark, data_dir).orderBy(
        asc_nulls_last("fecha"), "id_transaccion"
    )


def csv_result_sink(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Round-trip the alert table through result CSV, which preserves the time of day."""
    return _round_trip_csv(
        queries.fraud_alerts(spark, data_dir, as_of), time_of_day=True
    )


def _round_trip_csv(df: DataFrame, *, time_of_day: bool) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "dataset")
    write_dataset(df, path, time_of_day=time_of_day)
    type_overrides = {} if time_of_day else {TIMESTAMP: DATE}
    schema = columns(
        **{f.name: type_overrides.get(f.dataType, f.dataType) for f in df.schema}
    )
    return read_dataset(df.sparkSession, path, schema)


def _select_derived_column(
    spark: SparkSession, data_dir: str, source_col: str, derived_col: Column
) -> DataFrame:
    return read_transactions(spark, data_dir).select(
        "id_transaccion", source_col, derived_col
    )


def _select_calendar_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _select_derived_column(
        spark, data_dir, "fecha", enrichment.calendar_fields()[name].alias(name)
    )


def _select_staged_field(
    spark: SparkSession, data_dir: str, name: str, parsed_col: Column
) -> DataFrame:
    records = extract_records(read_table(spark, data_dir, "transacciones_csv")).filter(
        is_well_formed()
    )
    return records.select(
        "archivo", "num_linea", col(name).alias("text"), parsed_col.alias("parsed")
    )
