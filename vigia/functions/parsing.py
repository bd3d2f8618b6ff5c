"""Parsers from CSV text to typed values. Malformed values become null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    to_timestamp_ntz,
    transform,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

from vigia.functions.money import nan_to_null

# Strings that represent a missing value in a CSV field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept forms such as `1d`, `0x1p3` and `2024`, so validate the format first.
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *\z"
_IDENTIFIER_PATTERN = r"\A *+[+-]?\d++(?:\.0)? *\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_FLAG_PATTERN = r"(?i)\A(?:true|false|1|0)\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_DAY_MONTH_YEAR_PATTERN = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"

# RFC 4180 patterns for the contents of a quoted field and for a complete field.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf'"{QUOTED_TEXT_PATTERN}"|[^,"]*+'
# As in most CSV readers, a quote is a literal character unless the field starts with one.
LENIENT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'


def is_missing(text: Column) -> Column:
    """Return true for empty strings and missing-value tokens."""
    return text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return when(~is_missing(text), text)


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, ignoring surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def parse_identifier(text: Column) -> Column:
    """Parse an integer id, allowing the `.0` suffix left by a round trip through a float column."""
    return when(
        text.rlike(_IDENTIFIER_PATTERN), substring_index(text, ".", 1)
    ).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return when(text.rlike(_BOOLEAN_PATTERN), text).try_cast("boolean")


def parse_flag(text: Column) -> Column:
    """Parse `true`, `false`, `1` or `0` as a boolean. Forms such as `t` and `yes` become null."""
    is_common_literal = text.isin("false", "False", "true", "True")
    return when(is_common_literal | text.rlike(_FLAG_PATTERN), text).try_cast("boolean")


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a TIMESTAMP_NTZ using `pattern` if given, or from any ISO format otherwise."""
    if pattern is None:
        return text.try_cast("timestamp_ntz")
    is_parseable = try_to_timestamp(text, lit(pattern)).isNotNull()
    return when(is_parseable, to_timestamp_ntz(text, lit(pattern)))


def parse_exact_timestamp(text: Column) -> Column:
    """Parse only `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss`."""
    return parse_timestamp(when(text.rlike(_TIMESTAMP_PATTERN), text))


def parse_day_month_year(text: Column) -> Column:
    """Parse a valid day/month/year date, with or without zero padding."""
    iso_date = regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_MONTH_YEAR_PATTERN), iso_date).try_cast("date")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast a field of a CSV dataset to its declared type.

    Datasets are machine-generated, so this relies on Spark's casts, which are several times faster
    than validating each value's format.
    """
    value = null_if_missing(text)
    match data_type:
        case IntegralType():
            integer_text = when(
                text.endswith(".0"), left(text, length(text) - 2)
            ).otherwise(value)
            return integer_text.try_cast(data_type)
        case DoubleType():
            return nan_to_null(value.try_cast(data_type))
        case BooleanType():
            return parse_flag(text)
        case _:
            return value.try_cast(data_type)


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse a field of an untrusted record as its declared type, with strict format validation."""
    parsers = {
        StringType(): null_if_missing,
        LongType(): parse_identifier,
        DoubleType(): parse_number,
        BooleanType(): parse_flag,
        TimestampNTZType(): parse_exact_timestamp,
    }
    return parsers[data_type](text)


def split_record(record: Column, field: str = CSV_FIELD_PATTERN) -> Column:
    """Split a CSV record into unquoted fields; null unless each matches the `field` pattern."""
    terminated_record = concat(record, lit(","))
    is_valid = terminated_record.rlike(rf"\A(?:(?:{field}),)*+\z")
    fields = transform(
        regexp_extract_all(terminated_record, lit(f"({field}),"), 1), _unquote
    )
    return when(~record.contains('"'), split(record, ",")).when(is_valid, fields)


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*)', n)
        for n in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
