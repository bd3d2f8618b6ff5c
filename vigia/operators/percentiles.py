"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from vigia.operators.folds import prefix_scan, total


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null count (`filas`) and one column per entry in `quantiles`.

    Quantile p is linearly interpolated at position p * (n - 1) in the sorted values. Spark's
    `percentile` collects a group's values in one task; this ranks them in parallel.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    count_sum = total(col("_rows"))
    return (
        prefix_scan(
            counts, keys, [value_col], {"_below": count_sum}, whole={"filas": count_sum}
        )
        .fillna(0, ["_below"])
        .groupBy(*keys, "filas")
        .agg(
            *(
                _interpolate_percentile(value_col, quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def _interpolate_percentile(value_col: str, quantile: float) -> Column:
    position = (col("filas") - 1) * quantile
    lower = _value_at_position(value_col, floor(position))
    upper = _value_at_position(value_col, ceil(position))
    interpolated = lower + (position - floor(position)) * (upper - lower)
    return when(lower == upper, lower).otherwise(interpolated)


def _value_at_position(value_col: str, position: Column) -> Column:
    return F.max(when(col("_below") <= position, col(value_col)))
