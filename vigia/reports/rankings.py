"""Fraud rankings of merchants and accounts, and backtests of amount thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, desc, lit, rint, row_number, when

from vigia.functions.bands import RISK_EDGES
from vigia.functions.fraud import (
    fraud_metric_rollup_aggs,
    flagged,
    fraud_metric_aggs,
    fraud_metrics_with_rate,
)
from vigia.functions.money import percent
from vigia.functions.text import merchant_name
from vigia.operators.folds import prefix_scan, total
from vigia.schemas import BIGINT, BOOLEAN, DOUBLE, columns
from vigia.sources.tables import create_literal_df


def rank_top_merchants(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by alert count per category; ties go to fewer transactions.

    Names that differ only in case or whitespace are treated as the same merchant.
    """
    rank_window = Window.partitionBy("categoria").orderBy(
        desc("total_fraudes"), "total_transacciones", "merchant"
    )
    # Keep this as one predicate. If split, Spark would push down the null check and normalize the
    # name once per row instead of once per distinct spelling.
    is_eligible = when(col("total_fraudes") > 0, col("merchant")).isNotNull()
    # Spark also applies the `position` limit within each task, so no category is shuffled in full.
    return (
        transactions.dropna(subset=["categoria", "comercio"])
        .groupBy("categoria", "comercio")
        .agg(*fraud_metric_aggs())
        .groupBy("categoria", merchant_name(col("comercio")).alias("merchant"))
        .agg(*fraud_metric_rollup_aggs())
        .filter(is_eligible)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("categoria", "position", "merchant", *fraud_metrics_with_rate())
    )


def compute_loss_concentration(transactions: DataFrame) -> DataFrame:
    """Rank accounts with alerts by flagged amount, adding each one's cumulative share and decile."""
    losses = (
        transactions.filter(
            flagged() & col("num_cuenta").isNotNull() & (col("monto") > 0)
        )
        .groupBy("num_cuenta")
        .agg(F.sum(rint(col("monto") * 100)).alias("cents"))
    )
    aggs = {"accounts": total(lit(1)), "cents": total(col("cents"))}
    ranked = prefix_scan(
        losses,
        [],
        [desc("cents"), "num_cuenta"],
        {f"{name}_above": agg for name, agg in aggs.items()},
        whole={f"all_{name}": agg for name, agg in aggs.items()},
    ).fillna(0, ["accounts_above", "cents_above"])
    position = col("accounts_above") + 1
    return ranked.select(
        "num_cuenta",
        (col("cents") / 100).alias("monto_total"),
        position.alias("position"),
        percent(col("cents_above") + col("cents"), "all_cents").alias("cumulative_pct"),
        ceil(position * 10 / col("all_accounts")).cast("int").alias("decile"),
    )


def backtest_thresholds(transactions: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate for alerting above each amount threshold.

    The candidate thresholds are the flagged amounts and the risk level boundaries. Only rows with
    a positive amount and a non-null fraud flag are evaluated.
    """
    risk_thresholds = create_literal_df(
        transactions.sparkSession,
        [(boundary, 0, 0, True) for boundary in RISK_EDGES[:-1]],
        columns(threshold=DOUBLE, rows=BIGINT, frauds=BIGINT, is_threshold=BOOLEAN),
    )
    labeled = transactions.filter((col("monto") > 0) & flagged().isNotNull())
    counts_by_amount = (
        risk_thresholds.union(
            labeled.select("monto", lit(1), flagged().cast("int"), flagged())
        )
        .groupBy("threshold")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("frauds").alias("frauds"),
            bool_or("is_threshold").alias("is_threshold"),
        )
    )
    rows_agg = total(col("rows"))
    frauds_agg = total(col("frauds"))
    cumulative_counts = prefix_scan(
        counts_by_amount,
        [],
        [desc("threshold")],
        {"selected": rows_agg, "caught": frauds_agg},
        whole={"all_rows": rows_agg, "all_frauds": frauds_agg},
    )
    false_positives = col("selected") - col("caught")
    return (
        cumulative_counts.filter("is_threshold")
        .fillna(0, ["selected", "caught"])
        .select(
            "threshold",
            "selected",
            "caught",
            percent("caught", "selected").alias("precision_pct"),
            percent("caught", "all_frauds").alias("recall_pct"),
            percent(false_positives, col("all_rows") - col("all_frauds")).alias(
                "false_alarm_pct"
            ),
        )
    )
