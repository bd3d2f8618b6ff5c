"""Deduplicate postings and apply the change log to the transactions and their derived tables.

Only the latest change per id is applied. A delete removes all rows with that id; any other change
is an upsert that leaves exactly one row. Applying a change log is idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from vigia.functions.bands import amount_or_zero
from vigia.functions.dates import year_month
from vigia.functions.fraud import flagged, is_flagged
from vigia.functions.money import sum_money
from vigia.operators.joins import lookup_join
from vigia.operators.latest import max_row_per_key
from vigia.plans.enrichment import Dimensions, alerts
from vigia.schemas import ALERTS, RESULT_DATASETS, TRANSACTION_RECORD, TRANSACTIONS
from vigia.sources.scratch import materialize
from vigia.sources.stored import KeyedTable

ID_COLUMN = "id_transaccion"
AMOUNT_TOLERANCE = 0.005


def transaction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the transaction table at `path`, keyed by transaction id."""
    return KeyedTable(spark, path, TRANSACTIONS, [ID_COLUMN])


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table at `path`, keyed by transaction id."""
    return KeyedTable(spark, path, ALERTS, [ID_COLUMN])


def monthly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of `monthly_totals` at `path`, keyed by month."""
    return KeyedTable(spark, path, RESULT_DATASETS["fraude_por_mes"], ["anio_mes"])


def get_latest_postings(transactions: DataFrame) -> DataFrame:
    """Return the latest posted row for each id, with the id's original row count as `versions`.

    Ties on posting time are broken by the other columns in schema order. Rows with a null id
    cannot be deduplicated, so they are all kept.
    """
    order_by = [
        "fecha_registro",
        *(name for name in TRANSACTION_RECORD.names if name != ID_COLUMN),
    ]
    with_id = transactions.filter(col(ID_COLUMN).isNotNull())
    without_id = transactions.filter(col(ID_COLUMN).isNull()).withColumn(
        "versions", lit(1)
    )
    latest = max_row_per_key(
        with_id, [ID_COLUMN], order_by, count("*").alias("versions")
    )
    return without_id.select(*TRANSACTIONS.names, "versions").unionByName(latest)


def merge_changes(table: KeyedTable, change_log: DataFrame) -> None:
    """Merge the change log into the transaction table.

    The table is fully rewritten to avoid the merge-on-read cost of a log as large as the table.
    """
    changes = _get_latest_changes(change_log)
    unchanged = lookup_join(
        table.read(), changes.select(ID_COLUMN), ID_COLUMN, "left_anti"
    )
    table.replace(unchanged.unionByName(_get_upsert_rows(changes)))


def refresh_alerts(
    table: KeyedTable, change_log: DataFrame, dimensions: Dimensions, as_of: date
) -> None:
    """Upsert or delete the stored alerts for changed ids, enriching only those rows."""
    changes = _get_latest_changes(change_log)
    table.upsert(alerts(_get_upsert_rows(changes), dimensions, as_of), removing=changes)


def preview_alert_changes(transactions: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the ids whose alert the change log would raise, withdraw or amend, as a dry run.

    An alert is amended if its flagged row count, amount or timestamp would change.
    """
    changes = _get_latest_changes(change_log)
    current_alerts = (
        lookup_join(
            transactions.filter(flagged()),
            changes.select(ID_COLUMN),
            ID_COLUMN,
            "left_semi",
        )
        .groupBy(ID_COLUMN)
        .agg(
            count("*").alias("rows_before"),
            sum_money("monto").alias("amount_before"),
            F.min("fecha").alias("fecha_before"),
        )
    )
    is_flagged_after = is_flagged() & (col("operacion") != "D")
    amount_after = amount_or_zero(when(is_flagged_after, col("monto")))
    is_unchanged = (
        (col("rows_before") == 1)
        & (F.abs(col("amount_before") - amount_after) <= AMOUNT_TOLERANCE)
        & col("fecha_before").eqNullSafe(col("fecha"))
    )
    effect = (
        when(col("rows_before").isNull(), when(is_flagged_after, "raised"))
        .when(~is_flagged_after, "withdrawn")
        .when(~is_unchanged, "amended")
    )
    return (
        changes.join(current_alerts, ID_COLUMN, "left")
        .withColumns({"effect": effect, "amount_after": amount_after})
        .select(ID_COLUMN, "id_cambio", "effect", "amount_before", "amount_after")
        .dropna(subset="effect")
        .fillna(0, ["amount_before"])
    )


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate the count and total amount of flagged rows per month, without joins."""
    return (
        transactions.filter(flagged())
        .groupBy(year_month("fecha").alias("anio_mes"))
        .agg(count("*").alias("total_fraudes"), sum_money("monto").alias("monto_total"))
    )


def restate_months(
    table: KeyedTable, transactions: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Update the months affected by the change log; return every month's old and new totals."""
    changes = _get_latest_changes(change_log)
    unchanged = lookup_join(
        transactions.filter(flagged()),
        changes.select(ID_COLUMN),
        ID_COLUMN,
        "left_anti",
    )
    new_totals = monthly_totals(unchanged.unionByName(_get_upsert_rows(changes)))
    is_restated = (col("frauds_before") != col("frauds_after")) | (
        F.abs(col("amount_before") - col("amount_after")) > AMOUNT_TOLERANCE
    )
    comparison = materialize(
        table.read()
        .toDF("anio_mes", "frauds_before", "amount_before")
        .join(
            new_totals.toDF("anio_mes", "frauds_after", "amount_after"),
            "anio_mes",
            "full",
        )
        .fillna(0)
        .select(
            "anio_mes", "frauds_before", "frauds_after", "amount_before", "amount_after"
        )
        .withColumn("restated", is_restated),
        "restatement",
    )
    restated_months = comparison.filter("restated").select(
        "anio_mes", "frauds_after", "amount_after"
    )
    upserts = restated_months.filter(col("frauds_after") > 0).toDF(*table.schema.names)
    table.upsert(upserts, removing=restated_months)
    return comparison


def _get_latest_changes(change_log: DataFrame) -> DataFrame:
    value_columns = [name for name in TRANSACTIONS.names if name != ID_COLUMN]
    latest = max_row_per_key(
        change_log.dropna(subset=ID_COLUMN),
        [ID_COLUMN],
        ["id_cambio", "operacion", *value_columns],
    )
    return materialize(latest, "changes")


def _get_upsert_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(col("operacion") != "D").select(*TRANSACTIONS.names)
