"""Per-customer fraud profiles for investigators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, struct, when

from vigia.functions.bands import HIGH_RISK_THRESHOLD
from vigia.functions.dates import month_start
from vigia.functions.fraud import fraud_metric_aggs, if_flagged
from vigia.functions.money import sum_money


def build_fraud_profiles(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return activity, fraud history and most used channel for every customer, active or not.

    A single pass uses grouping sets that pair the customer with account, merchant, channel and
    fraud month. Counting those groups gives the distinct counts and spreads a high-volume
    customer's values across tasks instead of collecting them into one set.
    """
    dimensions = ["num_cuenta", "comercio", "canal", "fraud_month"]
    grouped = (
        transactions.filter(col("id_cliente").isNotNull())
        .withColumn("fraud_month", month_start(if_flagged("fecha")))
        .groupingSets(
            [["id_cliente", dimension] for dimension in dimensions],
            "id_cliente",
            *dimensions,
        )
        .agg(
            (grouping("fraud_month") == 0).alias("by_month"),
            *fraud_metric_aggs(),
            sum_money("monto").alias("total_amount"),
            count_if(if_flagged("monto") > HIGH_RISK_THRESHOLD).alias(
                "high_risk_frauds"
            ),
            F.min(if_flagged("fecha")).alias("first_fraud"),
            F.max(if_flagged("fecha")).alias("last_fraud"),
        )
    )

    def if_month_group(name: str) -> Column:
        """Use only the month grouping set to avoid double counting, as each set covers all rows."""
        return when(col("by_month"), col(name))

    channel_sort_key = when(
        col("canal").isNotNull(),
        struct((-col("total_transacciones")).alias("rank"), "canal"),
    )
    profiles = grouped.groupBy("id_cliente").agg(
        F.sum(if_month_group("total_transacciones")).alias("total_transacciones"),
        count("num_cuenta").alias("accounts_used"),
        count("comercio").alias("merchants_used"),
        sum_money(if_month_group("total_amount")).alias("total_amount"),
        F.min(channel_sort_key)["canal"].alias("usual_channel"),
        F.sum(if_month_group("total_fraudes")).alias("total_fraudes"),
        sum_money(if_month_group("monto_total")).alias("monto_total"),
        F.sum(if_month_group("high_risk_frauds")).alias("high_risk_frauds"),
        F.min("first_fraud").alias("first_fraud"),
        F.max("last_fraud").alias("last_fraud"),
        count("fraud_month").alias("fraud_months"),
    )
    customer_ids = customers.select("id_cliente").dropna().distinct()
    return customer_ids.join(profiles, "id_cliente", "left").fillna(0)
