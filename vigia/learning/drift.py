"""Feature drift detection against the models' training baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    ln,
    when,
)

from vigia.functions.dates import month_start, year_month
from vigia.learning.traits import (
    build_customer_profiles,
    feature_columns,
    join_customer_profiles,
)
from vigia.operators.joins import lookup_join
from vigia.sources.scratch import materialize, materialize_with_metrics

# Lower bound on the share of rare or empty bins, which keeps the PSI finite.
MIN_BIN_SHARE = 1e-4


def compute_monthly_psi(transactions: DataFrame, is_baseline: Column) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month outside the baseline.

    The PSI is 0 for identical distributions; by convention, above 0.25 is a major shift. Rows with
    a null date are excluded.
    """
    dated_df = transactions.filter(col("fecha").isNotNull())
    profiles = materialize(
        build_customer_profiles(dated_df.filter(is_baseline)), "habits"
    )
    features = feature_columns()
    bin_counts, metrics = materialize_with_metrics(
        join_customer_profiles(dated_df, profiles)
        .withColumns({**features, "month": when(~is_baseline, month_start("fecha"))})
        .unpivot("month", list(features), "trait", "value")
        .groupBy("month", "trait", "value")
        .agg(count("*").alias("rows")),
        "trait-counts",
        months=collect_set("month"),
    )
    totals = bin_counts.groupBy("month", "trait").agg(F.sum("rows").alias("size"))
    shares = lookup_join(
        bin_counts, totals, ["month", "trait"], match_nulls=True
    ).select(
        "month", "trait", "value", "rows", (col("rows") / col("size")).alias("share")
    )
    exploded_months = explode(lit(metrics["months"]).cast("array<date>")).alias("month")
    baseline_shares = shares.filter(col("month").isNull()).select(
        exploded_months, "trait", "value", col("share").alias("baseline_share")
    )
    actual, expected = (
        greatest(name, lit(MIN_BIN_SHARE)) for name in ("share", "baseline_share")
    )
    return (
        shares.dropna(subset="month")
        .join(baseline_shares, ["month", "trait", "value"], "full")
        .groupBy(year_month("month").alias("anio_mes"), "trait")
        .agg(
            F.sum("rows").alias("filas"),
            F.sum((actual - expected) * ln(actual / expected)).alias("stability_index"),
        )
    )
