"""Forecasts of daily transactions and alerts per channel, for investigator capacity planning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    last_day,
    least,
    lit,
    month,
    sequence,
    to_date,
    transform,
    trunc,
    try_divide,
    when,
)

from vigia.functions.dates import DAYS_PER_YEAR
from vigia.functions.fraud import fraud_count_aggs
from vigia.sources.scratch import materialize, materialize_with_metrics

CHANNELS = ("App", "Web", "TPV", "ATM", "Sucursal")

_COUNT_COLUMNS = ["total_transacciones", "total_fraudes"]
# A small ridge penalty keeps the fit solvable despite collinear one-hot calendar features.
_L2_PENALTY = 1e-3


def forecast_volume(
    transactions: DataFrame,
    start_date: date,
    end_date: date,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return forecast and actual counts per channel and day, training on data before `start_date`.

    Volume is modelled with a Poisson regression on channel, weekday, day of month (to capture
    paydays), month and a trend. Alerts are too sparse to model daily, so they are estimated as the
    forecast volume times the channel's historical fraud rate.
    """
    is_historical = col("fecha_dia") < start_date
    daily_counts, metrics = materialize_with_metrics(
        _aggregate_daily_counts(transactions, start_date, end_date, channels),
        "daily-volume",
        past_rows=F.sum(when(is_historical, col("total_transacciones"))),
    )
    features_df = daily_counts.withColumn(
        "features", _build_calendar_features(start_date, channels)
    )
    training_df = features_df.filter(is_historical)
    future_df = features_df.filter(~is_historical)
    if metrics["past_rows"]:
        estimator = GeneralizedLinearRegression(
            family="poisson",
            labelCol="total_transacciones",
            predictionCol="forecast_transactions",
            regParam=_L2_PENALTY,
            tol=1e-3,
        )
        forecast_df = estimator.fit(training_df).transform(future_df)
    else:
        forecast_df = future_df.withColumn("forecast_transactions", lit(0.0))

    fraud_rates = training_df.groupBy("canal").agg(
        try_divide(F.sum("total_fraudes"), F.sum("total_transacciones")).alias(
            "fraud_rate"
        )
    )
    expected_frauds = col("forecast_transactions") * coalesce("fraud_rate", lit(0.0))
    return forecast_df.join(fraud_rates, "canal", "left").select(
        "canal",
        "fecha_dia",
        *_COUNT_COLUMNS,
        "forecast_transactions",
        expected_frauds.alias("forecast_frauds"),
    )


def _aggregate_daily_counts(
    transactions: DataFrame, start_date: date, end_date: date, channels: Sequence[str]
) -> DataFrame:
    """Return zero-filled daily counts for the forecast period and earlier months with activity."""
    day = col("fecha_dia")
    observed_counts = materialize(
        transactions.filter(col("canal").isin(*channels) & col("fecha").isNotNull())
        .groupBy("canal", to_date("fecha").alias("fecha_dia"))
        .agg(*fraud_count_aggs()),
        "observed-volume",
    )
    training_ranges = (
        observed_counts.filter(day < start_date)
        .select(trunc(day, "month"), least(last_day(day), date_sub(lit(start_date), 1)))
        .distinct()
    )
    forecast_range = transactions.sparkSession.range(1).select(
        lit(start_date), lit(end_date)
    )
    return (
        training_ranges.union(forecast_range)
        .toDF("start", "end")
        .select(explode(sequence("start", "end")).alias("fecha_dia"))
        .withColumn("canal", explode(lit(list(channels))))
        .join(observed_counts, ["canal", "fecha_dia"], "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def _build_calendar_features(start_date: date, channels: Sequence[str]) -> Column:
    def one_hot_encode(index: Column, size: int) -> Column:
        positions = sequence(lit(1), lit(size))
        return transform(positions, lambda position: (position == index).cast("double"))

    day = col("fecha_dia")
    return array_to_vector(
        concat(
            one_hot_encode(
                array_position(lit(list(channels)), col("canal")), len(channels)
            ),
            one_hot_encode(dayofweek(day), 7),
            one_hot_encode(dayofmonth(day), 31),
            one_hot_encode(month(day), 12),
            array(datediff(day, lit(start_date)) / DAYS_PER_YEAR),
        )
    )
