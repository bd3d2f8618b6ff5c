"""Column profiling, and audits of rows dropped or duplicated by report joins and cut-offs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    last_day,
    length,
    lit,
    posexplode,
    to_date,
    when,
)
from pyspark.sql.types import StructField

from vigia.functions.dates import DAY, HOUR, micros, year_month
from vigia.functions.fraud import sum_counts, flagged, fraud_count_aggs
from vigia.functions.money import sum_money, percent
from vigia.functions.parsing import is_missing
from vigia.maintenance.corrections import get_latest_postings, monthly_totals
from vigia.operators.joins import equi_join, lookup_join, with_size_statistics
from vigia.plans.enrichment import Dimensions, select_daily_rates, with_day
from vigia.plans.summaries import transaction_totals
from vigia.schemas import DOUBLE, STRING
from vigia.sources.rate_feed import RATE_COLUMN
from vigia.sources.tables import union_all


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count, distinct count and top value frequency of each table's columns.

    String columns also get their maximum length and `lost_in_staging`, the number of values that
    would become null after a CSV round trip. Each table is scanned once.
    """
    return union_all(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def audit_join_keys(transactions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return join keys that match zero or multiple dimension rows, with the extra rows they add.

    Null keys are always reported, since any match on them is accidental.
    """
    facts = with_day(transactions)
    return (
        _audit_dimension_key(facts, "clientes", dimensions.customers, "id_cliente")
        .union(
            _audit_dimension_key(facts, "cuentas", dimensions.accounts, "num_cuenta")
        )
        .union(
            _audit_dimension_key(
                facts, "tipo_cambio", select_daily_rates(dimensions.rates), "fecha_dia"
            )
        )
    )


def compute_alert_inflation(
    transactions: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compare monthly published alerts with the transactions whose latest posting is flagged.

    The difference comes from re-sent transactions and duplicate dimension keys.
    """
    flagged_rows = transactions.filter(flagged())
    published_totals = transaction_totals(flagged_rows, dimensions, "anio_mes").select(
        "anio_mes",
        col("alerts").alias("published_alerts"),
        col("monto_total").alias("published_amount"),
    )
    # Only ids flagged at least once can have a flagged latest posting, so filter to those first.
    flagged_ids = with_size_statistics(
        flagged_rows.select("id_transaccion").distinct(), "flagged-ids"
    )
    postings = lookup_join(
        transactions, flagged_ids, "id_transaccion", "left_semi", match_nulls=True
    )
    actual_totals = monthly_totals(get_latest_postings(postings)).toDF(
        "anio_mes", "true_alerts", "true_amount"
    )
    excess_alerts = col("published_alerts") - col("true_alerts")
    return (
        published_totals.join(actual_totals, "anio_mes", "full")
        .fillna(0)
        .withColumn("inflation_pct", percent(excess_alerts, "true_alerts"))
    )


def summarize_unconverted_amounts(
    transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return monthly flagged amounts excluded from the USD total by a missing exchange rate."""
    rate_coverage = (
        select_daily_rates(rates)
        .groupBy("fecha_dia")
        .agg(bool_or(col(RATE_COLUMN) != 0))
    )
    is_rate_missing = ~col("covered").eqNullSafe(True)
    return (
        with_day(transactions.filter(flagged()))
        .groupBy("fecha_dia")
        .agg(count("*").alias("rows"), sum_money("monto").alias("amount"))
        .join(rate_coverage.toDF("fecha_dia", "covered"), "fecha_dia", "left")
        .groupBy(year_month("fecha_dia").alias("anio_mes"))
        .agg(
            F.sum("rows").alias("total_fraudes"),
            sum_money("amount").alias("monto_total"),
            _count_rows_where(is_rate_missing).alias("uncovered_rows"),
            sum_money(when(is_rate_missing, col("amount"))).alias("uncovered_amount"),
            count(when(is_rate_missing, col("fecha_dia"))).alias("uncovered_days"),
        )
        .withColumn("uncovered_pct", percent("uncovered_rows", "total_fraudes"))
    )


def summarize_posting_delays(transactions: DataFrame) -> DataFrame:
    """Return each month's posting delay distribution and the fraud posted after month end."""
    delay = col("delay")
    is_late_fraud = flagged() & (to_date("fecha_registro") > col("month_end"))
    return (
        transactions.filter(col("fecha").isNotNull())
        .withColumn("delay", micros("fecha_registro") - micros("fecha"))
        .withColumn("month_end", last_day("fecha"))
        .groupBy("month_end")
        .agg(
            count("*").alias("total_transacciones"),
            count_if(delay.isNull()).alias("delay_unknown"),
            count_if(delay < 0).alias("delay_negative"),
            count_if(delay.between(0, HOUR)).alias("within_hour"),
            count_if(delay.between(HOUR + 1, 3 * DAY)).alias("within_3_days"),
            count_if(delay > 3 * DAY).alias("over_3_days"),
            count_if(is_late_fraud).alias("missed_frauds"),
            sum_money(when(is_late_fraud, col("monto"))).alias("missed_amount"),
        )
        .select(year_month("month_end").alias("anio_mes"), "*")
        .drop("month_end")
    )


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("rows"))), lit(0))


def _to_comparable_string(field: StructField) -> Column:
    # Adding zero normalizes -0.0 to 0.0, which would otherwise cast to a different string.
    value = col(field.name) + 0.0 if field.dataType == DOUBLE else col(field.name)
    return value.cast("string")


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    value = col("value")
    value_counts = (
        df.select(posexplode(array(*map(_to_comparable_string, df.schema))))
        .toDF("index", "value")
        .groupBy("index", value)
        .agg(count("*").alias("rows"))
    )
    # Add a placeholder row with a null count per column so that empty tables are still profiled.
    column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "index"
    )
    is_string = get(lit([field.dataType == STRING for field in df.schema]), "index")
    return (
        value_counts.unionByName(column_indexes, allowMissingColumns=True)
        .withColumn("index", col("index").cast("int"))
        .groupBy("index")
        .agg(
            lit(table_name).alias("tabla"),
            get(lit(df.columns), "index").alias("column_name"),
            sum_counts("rows").alias("filas"),
            _count_rows_where(value.isNull()).alias("null_values"),
            count(value).alias("distinct_values"),
            F.max(when(value.isNotNull(), col("rows")).otherwise(0)).alias(
                "top_value_rows"
            ),
            when(is_string, F.max(length(value))).cast("bigint").alias("max_length"),
            when(is_string, _count_rows_where(is_missing(value))).alias(
                "lost_in_staging"
            ),
        )
        .drop("index")
    )


def _audit_dimension_key(
    facts: DataFrame, dimension_name: str, dimension: DataFrame, join_key: str
) -> DataFrame:
    fact_counts = facts.groupBy(join_key).agg(*fraud_count_aggs())
    dimension_counts = dimension.groupBy(join_key).agg(
        count("*").alias("dimension_rows")
    )
    match_count = col("dimension_rows")
    return (
        equi_join(fact_counts, dimension_counts, [join_key], "left", match_nulls=True)
        .fillna(0, ["dimension_rows"])
        .filter((match_count != 1) | col(join_key).isNull())
        .select(
            lit(dimension_name).alias("dimension"),
            col(join_key).cast("string").alias("key_value"),
            match_count,
            "total_transacciones",
            "total_fraudes",
            (col("total_transacciones") * greatest(match_count - 1, lit(0))).alias(
                "extra_rows"
            ),
        )
    )
