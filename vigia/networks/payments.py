"""Payment graph analysis: pass-through accounts, risk propagation and community detection."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date, when

from vigia.functions.fraud import sum_counts, flagged
from vigia.operators.graphs import communities
from vigia.operators.joins import lookup_join, with_size_statistics, repeated_join
from vigia.sources.scratch import materialize, materialize_with_metrics

PAYER, PAYEE = "cuenta_origen", "cuenta_destino"


def filter_applied_payments(payments: DataFrame) -> DataFrame:
    """Keep applied payments with a timestamp, a positive amount and a distinct payer and payee."""
    return payments.filter(
        (col("estatus") == "Aplicado")
        & (col("monto") > 0)
        & col("fecha").isNotNull()
        & (col(PAYER) != col(PAYEE))
    )


def count_frauds_by(transactions: DataFrame, key: str) -> DataFrame:
    """Count flagged transactions per `key` as `total_fraudes`, omitting keys that have none."""
    return (
        transactions.filter(flagged())
        .groupBy(key)
        .agg(count("*").alias("total_fraudes"))
    )


def find_pass_through_days(
    payments: DataFrame,
    min_received: int = 10_000,
    min_sent_ratio: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find days when an account received a large sum and forwarded nearly all of it, but no more.

    Only outgoing payments at or after the day's first receipt count. Exact duplicates count once.
    """
    applied_payments = materialize(
        filter_applied_payments(payments)
        .distinct()
        .select(PAYER, PAYEE, "fecha", "monto", to_date("fecha").alias("fecha_dia")),
        "payments",
    )
    join_keys = ["num_cuenta", "fecha_dia"]
    receipts = (
        applied_payments.groupBy(col(PAYEE).alias("num_cuenta"), "fecha_dia")
        .agg(
            F.sum("monto").alias("received"),
            count_distinct(PAYER).alias("payers"),
            F.min("fecha").alias("first_receipt"),
        )
        .filter(col("received") >= min_received)
    )
    outgoing = applied_payments.withColumnRenamed(PAYER, "num_cuenta")
    return (
        lookup_join(
            outgoing,
            with_size_statistics(receipts, "large-receipts"),
            join_keys,
            "inner",
        )
        .filter(col("fecha") >= col("first_receipt"))
        .groupBy(*join_keys, "received", "payers")
        .agg(F.sum("monto").alias("sent"), count_distinct(PAYEE).alias("payees"))
        .filter(col("sent").between(col("received") * min_sent_ratio, col("received")))
        .select(*join_keys, "received", "sent", "payers", "payees")
    )


def propagate_risk(
    payments: DataFrame, transactions: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score accounts with personalized PageRank, weighted by amount paid and seeded by alert count.

    Scores sum to 1 and are highest where funds from alerted accounts accumulate. The score of
    dangling nodes (accounts with no outgoing payments) is redistributed to the alerted accounts.
    If there are no alerts, seeds are uniform.
    """
    edges = materialize(
        filter_applied_payments(payments)
        .distinct()
        .groupBy(PAYER, PAYEE)
        .agg(F.sum("monto").cast("double").alias("paid")),
        "flows",
    )
    accounts = _build_pagerank_seeds(edges, transactions)
    score, seed = col("risk_score"), col("seed")

    def materialize_scores(scores: DataFrame) -> tuple[DataFrame, float]:
        dangling_sum = F.sum(when(col("paid_out").isNull(), score))
        materialized_df, metrics = materialize_with_metrics(
            scores, "risk-scores", stranded=dangling_sum
        )
        return materialized_df, metrics["stranded"] or 0.0

    with repeated_join(edges, PAYER) as join_edges:
        scores, dangling_mass = materialize_scores(
            accounts.withColumn("risk_score", seed)
        )
        for _ in range(steps):
            score_per_peso = scores.select(
                col("num_cuenta").alias(PAYER),
                (score / col("paid_out")).alias("per_peso"),
            )
            contributions = join_edges(score_per_peso).select(
                col(PAYEE).alias("num_cuenta"),
                (col("paid") * col("per_peso") * damping).alias("risk_score"),
            )
            scores, dangling_mass = materialize_scores(
                accounts.withColumn(
                    "risk_score", seed * (1 - damping + damping * dangling_mass)
                )
                .unionByName(contributions, allowMissingColumns=True)
                .groupBy("num_cuenta")
                .agg(
                    *(
                        F.sum(c).alias(c)
                        for c in ("total_fraudes", "paid_out", "risk_score")
                    )
                )
            )
    return scores.select("num_cuenta", "total_fraudes", score)


def detect_account_communities(
    payments: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Assign each account to a payment community, identified by its lowest account number."""
    edges = (
        filter_applied_payments(payments)
        .distinct()
        .select(PAYER, PAYEE, lit(1))
        .toDF("a", "b", "weight")
    )
    members = materialize(
        communities(edges)
        .toDF("num_cuenta", "group")
        .join(count_frauds_by(transactions, "num_cuenta"), "num_cuenta", "left")
        .fillna(0, ["total_fraudes"]),
        "community-members",
    )
    community_stats = members.groupBy("group").agg(
        F.min("num_cuenta").alias("community"),
        count("*").alias("community_size"),
        F.sum("total_fraudes").alias("community_frauds"),
    )
    return lookup_join(members, community_stats, "group").drop("group")


def _build_pagerank_seeds(edges: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each account's alert count, `seed` weight and `paid_out` (null for dangling nodes)."""
    accounts, metrics = materialize_with_metrics(
        edges.select(col(PAYER).alias("num_cuenta"), "paid")
        .union(edges.select(PAYEE, lit(None)))
        .groupBy("num_cuenta")
        .agg(F.sum("paid").alias("paid_out"))
        .join(count_frauds_by(transactions, "num_cuenta"), "num_cuenta", "left")
        .fillna(0, ["total_fraudes"]),
        "accounts",
        accounts=count("*"),
        frauds=sum_counts("total_fraudes"),
    )
    if metrics["frauds"]:
        return accounts.withColumn("seed", col("total_fraudes") / metrics["frauds"])
    return accounts.withColumn("seed", lit(1 / max(metrics["accounts"], 1)))
