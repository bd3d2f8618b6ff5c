"""Rounding, currency conversion and aggregation of monetary amounts stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    lit,
    nanvl,
    replace,
    rint,
    try_divide,
    when,
)

_MAX_EXACT_AMOUNT = 1e13


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None))


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, all in doubles.

    `F.round` and `F.bround` use the decimal string representation, so they can give different
    results for values such as 1.015.
    """
    return rint(value * 10**places) / 10**places


def round_binary_value(value: Column, places: int) -> Column:
    """Round the double's exact binary value to `places` decimal places."""
    return replace(format_number(value, places), lit(",")).try_cast("double")


def to_usd(pesos: Column, rate: Column) -> Column:
    """Convert pesos to USD, rounded to cents; null if either input is null or the rate is zero."""
    return round_half_even(try_divide(pesos, rate))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null on division by zero."""
    return try_divide(numerator, denominator) * 100


def split_cents_and_remainder(amount: Column) -> tuple[Column, Column]:
    """Split an amount into whole cents, which sum exactly as doubles, and a remainder in pesos.

    The remainder is zero for normal amounts. It holds any fraction of a cent, or the full value
    of an outlier large enough to cause precision loss in the sum of cents.
    """
    cents = when(F.abs(amount) < _MAX_EXACT_AMOUNT, rint(amount * 100)).otherwise(0.0)
    return cents, amount - cents / 100


def sum_money(amount: Column | str, weight: Column | None = None) -> Column:
    """Sum `amount`, counting each row `weight` times if given and defaulting to 0.

    Summing in cents makes the total independent of how the rows are partitioned.
    """
    parts = split_cents_and_remainder(
        col(amount) if isinstance(amount, str) else amount
    )
    cents, remainder = (
        F.sum(part if weight is None else part * weight) for part in parts
    )
    return coalesce(cents / 100 + remainder, lit(0.0))
