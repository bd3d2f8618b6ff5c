"""Association rule mining for attribute combinations with an unusually high fraud rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, grouping_id, lit, try_divide

from vigia.functions.bands import risk_level
from vigia.functions.dates import is_night
from vigia.functions.fraud import sum_counts, fraud_count_aggs
from vigia.sources.scratch import materialize_with_metrics

RULE_ATTRIBUTES = ("canal", "categoria", "tipo", "night", "nivel_riesgo")


def mine_high_lift_rules(
    transactions: DataFrame,
    min_lift: int = 2,
    min_frauds: int = 5,
    min_fraud_pct: int = 1,
) -> DataFrame:
    """Return every rule with a lift of at least `min_lift` and sufficient fraud support.

    A rule constrains one or more `RULE_ATTRIBUTES`; the rest are null (wildcards). With only five
    attributes, one cube over the distinct combinations counts all rules, so no candidate
    generation is needed.
    """
    combinations_df, totals = materialize_with_metrics(
        transactions.withColumns(
            {"night": is_night("fecha"), "nivel_riesgo": risk_level(col("monto"))}
        )
        .groupBy(*RULE_ATTRIBUTES)
        .agg(*fraud_count_aggs()),
        "attribute-combinations",
        rows=sum_counts("total_transacciones"),
        frauds=sum_counts("total_fraudes"),
    )
    row_count = col("total_transacciones")
    fraud_count = col("total_fraudes")
    null_count = sum(col(name).isNull().cast("int") for name in RULE_ATTRIBUTES)
    # Lift is compared by cross-multiplying counts, which would overflow 64 bits on large tables.
    rows_decimal = row_count.cast("decimal(20,0)")
    frauds_decimal = fraud_count.cast("decimal(20,0)")
    return (
        combinations_df.cube(*RULE_ATTRIBUTES)
        .agg(
            bit_count(grouping_id()).alias("free"),
            sum_counts("total_transacciones"),
            sum_counts("total_fraudes"),
        )
        .filter((col("free") < len(RULE_ATTRIBUTES)) & (col("free") == null_count))
        .filter(
            (fraud_count >= min_frauds)
            & (fraud_count * 100 >= min_fraud_pct * totals["frauds"])
        )
        .filter(
            frauds_decimal * totals["rows"]
            >= rows_decimal * totals["frauds"] * min_lift
        )
        .withColumn(
            "lift",
            try_divide(fraud_count / row_count * totals["rows"], lit(totals["frauds"])),
        )
        .drop("free")
    )
