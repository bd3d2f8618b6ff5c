"""Stratified sampling of transactions for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, count, least, lit, row_number, sha2

from vigia.functions.bands import risk_level
from vigia.functions.fraud import is_flagged
from vigia.operators.joins import equi_join

STRATA_COLUMNS = ["flagged", "canal", "nivel_riesgo"]


def stratified_sample(
    transactions: DataFrame, sample_size: int = 25, seed: str = "audit"
) -> DataFrame:
    """Sample up to `sample_size` ids per fraud flag, channel and risk level, with sampling weights.

    Ids are selected in order of the SHA-256 digest of `<seed>:<id>`, so an auditor can reproduce
    the sample with any tool. A different `seed` gives an independent sample.
    """
    population = (
        transactions.filter(col("id_transaccion").isNotNull())
        .select(is_flagged(), "canal", risk_level(col("monto")), "id_transaccion")
        .toDF(*STRATA_COLUMNS, "id_transaccion")
        .distinct()
    )
    digest = sha2(concat(lit(f"{seed}:"), col("id_transaccion").cast("string")), 256)
    # Spark also applies the `position` limit before the shuffle, so no task receives a full stratum.
    position = row_number().over(Window.partitionBy(*STRATA_COLUMNS).orderBy(digest))
    sampled_df = population.withColumn("position", position).filter(
        col("position") <= sample_size
    )
    stratum_sizes = population.groupBy(*STRATA_COLUMNS).agg(
        count("*").alias("stratum_size")
    )
    return equi_join(
        sampled_df, stratum_sizes, STRATA_COLUMNS, "inner", match_nulls=True
    ).select(
        *STRATA_COLUMNS,
        "position",
        "id_transaccion",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(sample_size))).alias("weight"),
    )
