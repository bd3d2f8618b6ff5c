"""Skew-resistant running aggregates that distribute large groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    spark_partition_id,
)
from pyspark.sql.window import WindowSpec

from vigia.operators.joins import equi_join
from vigia.session import get_shuffle_partitions
from vigia.sources.scratch import materialize

Frame = Callable[[WindowSpec], WindowSpec]

_SLICE_COLUMN = "_slice"


def earlier_rows(window: WindowSpec) -> WindowSpec:
    """Apply a row frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def earlier_instants(window: WindowSpec) -> WindowSpec:
    """Apply a range frame covering rows with a strictly lower sort key (a single integer)."""
    return window.rangeBetween(Window.unboundedPreceding, -1)


def through_instant(window: WindowSpec) -> WindowSpec:
    """Apply a range frame covering all rows up to and including the current row and its ties."""
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` over `frame` whose partial results can be merged.

    The result is null when the frame contains no non-null values.
    """

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    frame: Frame

    def result(self) -> Column:
        """Return the aggregate expression for a whole group."""
        return self.aggregate(self.value)

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate as a window expression."""
        return self.result().over(self.frame(window))

    def of(self, value: Column) -> WindowAggregate:
        """Return a copy that aggregates a different value, such as its own partial results."""
        return replace(self, value=value)


def total(value: Column, frame: Frame = earlier_rows) -> WindowAggregate:
    """Build an aggregate for the sum of `value` over `frame`."""
    return WindowAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right), frame
    )


def window_max(value: Column, frame: Frame = earlier_rows) -> WindowAggregate:
    """Build an aggregate for the maximum of `value` over `frame`."""
    return WindowAggregate(value, F.max, greatest, frame)


def window_min(value: Column, frame: Frame = earlier_rows) -> WindowAggregate:
    """Build an aggregate for the minimum of `value` over `frame`."""
    return WindowAggregate(value, F.min, least, frame)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running_aggs: Mapping[str, WindowAggregate],
    *,
    whole: Mapping[str, WindowAggregate] | None = None,
) -> DataFrame:
    """Add `running_aggs` over a window on `keys` sorted by `order`, spreading each key over tasks.

    Rows are range-partitioned into slices of roughly equal size. Each slice is aggregated
    independently, then merged with the partial results of earlier slices. Aggregates in `whole`
    cover all rows of the key. `keys` may be empty. Rows that tie on `order` share a slice, so
    large groups of ties must be pre-aggregated to avoid skew.
    """
    whole = whole or {}
    # Range boundaries are sampled, so materialize the slices to keep them identical in both uses.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        ),
        "slices",
    )
    slice_keys = [*keys, _SLICE_COLUMN]
    slice_window = Window.partitionBy(*slice_keys)
    partials_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
    ).withColumns(
        {
            f"_own_{name}": agg.over(slice_window.orderBy(*order))
            for name, agg in running_aggs.items()
        }
        | {
            f"_own_{name}": agg.result().over(slice_window)
            for name, agg in whole.items()
        }
    )
    carries_df = broadcast(_compute_slice_carries(sliced_df, keys, running_aggs, whole))
    partial_columns = {
        name: (f"_carried_{name}", f"_own_{name}") for name in (*running_aggs, *whole)
    }
    return (
        equi_join(partials_df, carries_df, slice_keys, "left", match_nulls=True)
        .withColumns(
            {
                name: agg.merge(*map(col, partial_columns[name]))
                for name, agg in running_aggs.items()
            }
            | {name: coalesce(*partial_columns[name]) for name in whole}
        )
        .drop(_SLICE_COLUMN, *chain.from_iterable(partial_columns.values()))
    )


def _compute_slice_carries(
    df: DataFrame,
    keys: Sequence[str],
    running_aggs: Mapping[str, WindowAggregate],
    whole: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Compute the aggregates to carry into each slice for keys that span multiple slices.

    Only a slice's first and last keys can also appear in other slices, so the result has at most
    two rows per shuffle partition.
    """
    all_slices = Window.partitionBy(*keys)
    earlier_slices = earlier_rows(all_slices.orderBy(_SLICE_COLUMN))
    carry_columns = (
        agg.aggregate(name).over(window).alias(f"_carried_{name}")
        for aggs, window in ((running_aggs, earlier_slices), (whole, all_slices))
        for name, agg in aggs.items()
    )
    return (
        df.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(
                agg.result().alias(name)
                for name, agg in {**running_aggs, **whole}.items()
            )
        )
        .select(
            *keys,
            _SLICE_COLUMN,
            *carry_columns,
            count("*").over(all_slices).alias("_slices"),
        )
        .filter(col("_slices") > 1)
        .drop("_slices")
    )
