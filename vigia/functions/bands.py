"""Bucketing of amounts and ages into labelled ranges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, when

# Bucket edges and labels of the published risk levels (pesos) and age segments (years).
RISK_EDGES = (0, 1000, 5000, math.inf)
RISK_LABELS = ("Bajo", "Medio", "Alto")
AGE_EDGES = (0, 29, 59, 120)
AGE_LABELS = ("Joven (18-29)", "Adulto (30-59)", "Senior (60+)")

HIGH_RISK_THRESHOLD = RISK_EDGES[-2]


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the `(low, high]` bucket containing `value`, or null if out of range."""
    return coalesce(
        *(
            when((value > low) & (value <= high), label)
            for (low, high), label in zip(pairwise(edges), labels, strict=True)
        )
    )


def lookup_label(labels: Sequence[str], index: Column) -> Column:
    """Return the label at zero-based `index`. This is far cheaper per row than string formatting."""
    return get(split(lit("\t".join(labels)), "\t"), index.cast("int"))


def amount_or_zero(amount: Column) -> Column:
    """Return the amount used for risk classification, treating null as zero."""
    return coalesce(amount, lit(0.0))


def risk_level(amount: Column) -> Column:
    """Return `Bajo`, `Medio` or `Alto`, or null for a missing, zero or negative amount."""
    return bucketize(amount_or_zero(amount), RISK_EDGES, RISK_LABELS)


def age_segment(age: Column) -> Column:
    """Return the age segment, or null if out of range. Minors fall in the youngest segment."""
    return bucketize(age, AGE_EDGES, AGE_LABELS)
