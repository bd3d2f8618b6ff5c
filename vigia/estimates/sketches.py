"""Single-pass distinct counts, quantiles and heavy hitters using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    year,
)

from vigia.functions.dates import month_start, year_month
from vigia.functions.fraud import flagged, if_flagged

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_COLUMNS = ("comercio", "id_cliente", "num_cuenta")

# 2**15 registers give a standard error of 0.6% in at most 32 KB.
_HLL_PRECISION = 15
# Bounds the relative rank error at 1/2000.
_QUANTILE_ACCURACY = 2000
# Counts are overestimated by at most 0.043% of the rows.
_MAX_TRACKED_ITEMS = 6000
# Partial sketches are merged in two stages so that no single task receives them all.
_MERGE_BUCKETS = 256


def build_monthly_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build monthly row counts and HyperLogLog sketches of all customers and alerted customers."""
    return (
        transactions.dropna(subset=["id_cliente", "fecha"])
        .groupBy(month_start("fecha").alias("month"))
        .agg(
            count("*").alias("total_transacciones"),
            hll_sketch_agg("id_cliente", _HLL_PRECISION).alias("customers"),
            hll_sketch_agg(if_flagged("id_cliente"), _HLL_PRECISION).alias(
                "customers_affected"
            ),
        )
    )


def estimate_distinct_customers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall (`all`) from monthly sketches."""

    def estimate_cardinality(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    periods = array(
        year_month("month"), format_string("%04d", year("month")), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_transacciones").alias("total_transacciones"),
            estimate_cardinality("customers"),
            estimate_cardinality("customers_affected"),
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per category and year, along with the exact count, min and max."""
    quantiles = percentile_approx("monto", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        transactions.filter(col("monto").isNotNull())
        .groupBy("categoria", year("fecha").alias("anio"))
        .agg(
            count("*").alias("filas"),
            F.min("monto").alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("monto").alias("max_amount"),
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find merchants, customers and accounts in at least `min_share` of all rows or flagged rows.

    The frequent-items sketch never underestimates, so there are no false negatives. Values just
    below the threshold may appear as false positives.
    """
    scopes = when(flagged(), lit(["all", "flagged"])).otherwise(lit(["all"]))
    unpivoted_df = transactions.select(
        explode(scopes).alias("scope"),
        (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        *(col(name).cast("string") for name in HEAVY_HITTER_COLUMNS),
    ).unpivot(["scope", "lane"], list(HEAVY_HITTER_COLUMNS), "column_name", "value")

    max_tracked = lit(_MAX_TRACKED_ITEMS)
    partial_sketch = call_function("approx_top_k_accumulate", col("value"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # Request twice as many items as can reach `min_share`, to allow for overestimates and null.
    num_candidates = lit(2 * math.ceil(1 / min_share))
    most_frequent = call_function(
        "approx_top_k_estimate", col("sketch"), num_candidates
    )
    return (
        unpivoted_df.groupBy("scope", "column_name", "lane")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy("scope", "column_name")
        .agg(F.sum("rows").alias("scope_rows"), merged_sketch.alias("sketch"))
        .select("*", inline(most_frequent))
        .filter(
            col("item").isNotNull() & (col("count") / col("scope_rows") >= min_share)
        )
        .select(
            "scope",
            "column_name",
            col("item").alias("key_value"),
            "scope_rows",
            col("count").alias("estimated_rows"),
        )
    )
