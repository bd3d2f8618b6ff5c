"""Unsupervised anomaly scoring of transactions, independent of the fraud flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log2

from vigia.learning.traits import (
    build_customer_profiles,
    feature_columns,
    join_customer_profiles,
)
from vigia.operators.joins import lookup_join
from vigia.sources.scratch import materialize, materialize_with_count

# A rare channel or category is not anomalous in itself, so only behavioural features are scored.
BEHAVIOUR_FEATURES = ("amount", "amount_for_customer", "hours", "distance_from_home")


def compute_anomaly_scores(
    transactions: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Return each row's `passthrough_columns` and `anomaly_score`, its total surprisal in bits.

    A feature value with a relative frequency of 1 in 2**n adds n to the score (Goldstein and
    Dengel, "Histogram-based outlier score", 2012).
    """
    profiles = materialize(build_customer_profiles(transactions), "habits")
    features = [
        value.alias(name)
        for name, value in feature_columns().items()
        if name in BEHAVIOUR_FEATURES
    ]
    features_df, row_count = materialize_with_count(
        join_customer_profiles(transactions, profiles).select(
            *passthrough_columns, *features
        ),
        "described",
    )
    surprisal_df = materialize(
        features_df.unpivot([], list(BEHAVIOUR_FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .agg(log2(row_count / count("*")).alias("bits")),
        "surprises",
    )
    scored_df = features_df
    for name in BEHAVIOUR_FEATURES:
        feature_scores = (
            surprisal_df.filter(col("trait") == name)
            .drop("trait")
            .toDF(name, f"{name}_bits")
        )
        scored_df = lookup_join(scored_df, feature_scores, name, keys_like=features_df)
    total_bits = sum(col(f"{name}_bits") for name in BEHAVIOUR_FEATURES)
    return scored_df.select(*passthrough_columns, total_bits.alias("anomaly_score"))
