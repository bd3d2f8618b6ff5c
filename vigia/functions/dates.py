"""Calendar fields and time arithmetic on timezone-naive (TIMESTAMP_NTZ) values.

Nothing here depends on the session time zone, so daylight saving never shifts a value.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    datediff,
    expr,
    floor,
    hour,
    lit,
    lpad,
    pmod,
    to_date,
    trunc,
    weekday,
)

from vigia.functions.bands import lookup_label

# Durations in microseconds, the unit of `micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Labels used in the published reports: weekdays in English, months in Spanish.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
UNKNOWN_MONTH_LABEL = "NaT"

DAYS_PER_YEAR = 365
LAST_NIGHT_HOUR = 5

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. This is the inverse of `micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * epoch_micros


def period_index(epoch_micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `epoch_micros`, counted from 1970."""
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (micros(end) - micros(start)) / SECOND


def weekday_label(days_since_monday: Column) -> Column:
    """Return the English name for a weekday index from 0 (Monday) to 6."""
    return lookup_label(WEEKDAYS, days_since_monday)


def weekday_name(timestamp: Column | str) -> Column:
    """Return the English weekday name, `Monday` to `Sunday`."""
    return weekday_label(weekday(timestamp))


def month_name(timestamp: Column | str) -> Column:
    """Return the Spanish month name, `Enero` to `Diciembre`."""
    return lookup_label(MONTHS, F.month(timestamp) - 1)


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than `year_month`."""
    return trunc(to_date(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Format as `yyyy-MM`. Null timestamps become `NaT`, so they group together and sort last."""
    year = lpad(F.year(timestamp).cast("string"), 4, "0")
    month = lookup_label(
        [f"-{number:02d}" for number in range(1, 13)], F.month(timestamp) - 1
    )
    return coalesce(concat(year, month), lit(UNKNOWN_MONTH_LABEL))


def is_night(timestamp: Column | str) -> Column:
    """Return true for times from midnight up to, but not including, 06:00."""
    return hour(timestamp) <= LAST_NIGHT_HOUR


def age_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age on `as_of` in whole 365-day years; negative for a future birth date."""
    return floor(datediff(lit(as_of), birth_date) / DAYS_PER_YEAR)
