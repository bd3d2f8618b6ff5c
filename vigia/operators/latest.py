"""Deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key, comparing `columns` left to right with nulls lowest.

    Uses an aggregate rather than a ranking window: each task shuffles one row per key however
    often the key repeats, and it also works on streams. `extra_aggs` are appended to the output.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*columns)).alias("_winner"), *extra_aggs
    )
    return max_rows.select(*keys, "_winner.*", *max_rows.columns[len(keys) + 1 :])
