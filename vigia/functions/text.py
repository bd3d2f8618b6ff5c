"""Normalization of names and contact details, so that spelling variants compare equal."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    length,
    lower,
    regexp_replace,
    trim,
    when,
)

PHONE_DIGITS = 10


def merchant_name(text: Column) -> Column:
    """Lowercase a merchant name and collapse whitespace; null if the result is empty or `n/a`."""
    name = trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))
    return when(~name.isin("", "n/a"), name)


def normalize_name(*columns: str) -> Column:
    """Concatenate the name columns with single spaces, lowercase them and strip accents."""
    # Spark has no built-in Unicode decomposition, so use Arrow's vectorized implementation.
    decompose = arrow_udf(lambda names: pc.utf8_normalize(names, form="NFD"), "string")
    unaccented = regexp_replace(
        decompose(lower(concat_ws(" ", *columns))), r"\p{M}+", ""
    )
    return trim(regexp_replace(unaccented, r"(?U)\s+", " "))


def phone_number(text: Column) -> Column:
    """Strip non-digits from a phone number; null unless exactly ten digits remain."""
    digits = regexp_replace(text, "[^0-9]", "")
    return when(length(digits) == PHONE_DIGITS, digits)


def email_address(text: Column) -> Column:
    """Trim and lowercase an email address; null if it has no `@`."""
    return when(text.contains("@"), lower(trim(text)))
