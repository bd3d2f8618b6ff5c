"""Interpretable transaction features, such as time of day and distance from home.

Both the fraud model and the anomaly score use these features. Because they are few and coarsely
binned, any number of transactions aggregates to a small table of counts, and scores can be
explained in terms of them. None of them depends on the fraud flag.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    rint,
    struct,
    try_divide,
    when,
)

from vigia.functions.bands import bucketize, lookup_label
from vigia.functions.geo import haversine_km, has_valid_coordinates
from vigia.operators.joins import lookup_join

# Features copied directly from source string columns, so their cardinality is unbounded.
CATEGORICAL_FEATURES = {"channel": "canal", "category": "categoria", "kind": "tipo"}

_HOURS_PER_BUCKET = 3
_AMOUNT_EXPONENTS = range(-1, 24)
_RATIO_EXPONENTS = range(-8, 13)
_DISTANCE_EDGES = (-math.inf, 50, 400, math.inf)
_DISTANCE_LABELS = ("under 50 km", "50 to 400 km", "over 400 km")


def build_customer_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each customer's typical amount and home location.

    Home is the centroid of the customer's transactions in their busiest one-degree grid cell.
    """
    has_location = has_valid_coordinates()
    log_amount = _log_amount()
    cell_stats_df = (
        transactions.filter(col("id_cliente").isNotNull())
        .withColumns(
            {name: when(has_location, col(name)) for name in ("latitud", "longitud")}
        )
        .groupBy("id_cliente", floor("latitud"), floor("longitud"))
        .agg(
            count("latitud").alias("visits"),
            avg("latitud").alias("latitude"),
            avg("longitud").alias("longitude"),
            count(log_amount).alias("amounts"),
            F.sum(log_amount).alias("log_amounts"),
        )
    )
    return cell_stats_df.groupBy("id_cliente").agg(
        F.max(struct("visits", "latitude", "longitude")).alias("home"),
        try_divide(F.sum("log_amounts"), F.sum("amounts")).alias("typical_log_amount"),
    )


def join_customer_profiles(
    transactions: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Enrich transactions with the customer profile columns that `feature_columns` requires."""
    home = col("home.latitude"), col("home.longitude")
    distance_km = when(
        has_valid_coordinates(), haversine_km(home, (col("latitud"), col("longitud")))
    )
    return lookup_join(transactions, profiles_df, "id_cliente").withColumn(
        "km_from_home", distance_km
    )


def feature_columns() -> dict[str, Column]:
    """Return a string column expression for each feature, with nulls replaced by `unknown`."""
    log_amount_ratio = rint(_log_amount() - col("typical_log_amount"))
    hour_labels = [
        f"{hour} to {hour + _HOURS_PER_BUCKET}"
        for hour in range(0, 24, _HOURS_PER_BUCKET)
    ]
    features = {
        "amount": _power_of_two_label(
            floor(_log_amount()), _AMOUNT_EXPONENTS, "from {:.0f}"
        ),
        "amount_for_customer": _power_of_two_label(
            log_amount_ratio, _RATIO_EXPONENTS, "{:g} times usual"
        ),
        "hours": lookup_label(hour_labels, F.hour("fecha") / _HOURS_PER_BUCKET),
        "distance_from_home": bucketize(
            col("km_from_home"), _DISTANCE_EDGES, _DISTANCE_LABELS
        ),
        **{feature: col(column) for feature, column in CATEGORICAL_FEATURES.items()},
    }
    return {name: coalesce(value, lit("unknown")) for name, value in features.items()}


def _log_amount() -> Column:
    """Return the amount's base-2 logarithm, or null unless the amount is positive and finite."""
    return log2(when(col("monto") < math.inf, col("monto")))


def _power_of_two_label(
    exponent: Column, exponent_range: range, template: str
) -> Column:
    """Return the label for 2 ** `exponent`, clamping the exponent to `exponent_range`."""
    labels = [template.format(2.0**power) for power in exponent_range]
    return (
        when(exponent < exponent_range[0], labels[0])
        .when(exponent > exponent_range[-1], labels[-1])
        .otherwise(lookup_label(labels, exponent - exponent_range[0]))
    )
