"""Skew-safe ordered operations per key: lag, running totals, rolling sums and as-of joins.

A window partitioned by account puts all of an account's rows in one task. Regular keys still use
such a window, with one shuffle for any number of steps, while hot keys use a parallel prefix
scan. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lit,
    struct,
    when,
)

from vigia.operators.folds import (
    WindowAggregate,
    window_max,
    prefix_scan,
    through_instant,
    total,
)
from vigia.operators.joins import equi_join, salted_join
from vigia.operators.skew import HotKeys

Transform = Callable[[DataFrame], DataFrame]

_TIMESTAMP_COLUMN = "_instant"
_AGE_COLUMN = "_age"
_EVENT_COLUMN = "_event"


@dataclass(frozen=True)
class RollingSum:
    """The sum of `value` over rows between `newest` and `oldest` microseconds back, inclusive.

    The sum is exact for integers, which can be subtracted again without rounding error.
    """

    value: Column
    oldest: int
    newest: int = 0


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key for ordered window operations, with hot keys handled separately."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, *keys: str, keys_like: DataFrame | None = None
    ) -> OrderedGroups:
        """Group `df` by `keys`, splitting off hot keys (detected in `keys_like`, if given)."""
        hot_keys = HotKeys.find(df if keys_like is None else keys_like, keys)
        if not hot_keys:
            return cls(keys, df.repartition(*keys), None)
        return cls(
            keys,
            df.filter(~hot_keys.holds()).repartition(*keys),
            df.filter(hot_keys.holds()),
        )

    def rows(self) -> DataFrame:
        """Return the union of the regular and hot-key rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, func: Transform) -> OrderedGroups:
        """Apply a transform that never mixes keys: a filter, a projection or a finer grouping."""
        return self._routes(func, func)

    def distinct(self) -> OrderedGroups:
        """Remove duplicate rows."""
        return self.transform(lambda df: df.distinct())

    def with_overall(self, name: str, aggregate: Column) -> OrderedGroups:
        """Add an aggregate computed over all rows with the same key."""

        def aggregate_and_join(df: DataFrame) -> DataFrame:
            # Safe to broadcast: one row per hot key, and fewer hot keys than shuffle partitions.
            agg_df = broadcast(df.groupBy(*self.keys).agg(aggregate.alias(name)))
            return equi_join(df, agg_df, self.keys, "left", match_nulls=True)

        window_expr = aggregate.over(Window.partitionBy(*self.keys))
        return self._routes(
            lambda df: df.withColumn(name, window_expr), aggregate_and_join
        )

    def with_preceding(
        self, order: Sequence[Column | str], **aggs: WindowAggregate
    ) -> OrderedGroups:
        """Add aggregates over the preceding rows in `order`, which must have no ties."""
        return self._routes(
            lambda df: self._windowed(df, order, aggs),
            lambda df: prefix_scan(df, self.keys, order, aggs),
        )

    def with_position(self, order: Sequence[Column | str], name: str) -> OrderedGroups:
        """Add a 1-based row number per key, sorted by `order`, which must have no ties."""
        return self.with_preceding(order, **{name: total(lit(1))}).transform(
            lambda df: df.withColumn(name, coalesce(name, lit(0)) + 1)
        )

    def with_previous(self, order: Sequence[str], *extra_cols: str) -> OrderedGroups:
        """Add a `previous` struct with the previous row's `order` and `extra_cols` columns."""
        record = struct(*order, *extra_cols)
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return self._routes(
            lambda df: df.withColumn("previous", lag(record).over(window)),
            lambda df: prefix_scan(
                df, self.keys, order, {"previous": window_max(record)}
            ),
        )

    def with_running(self, time_col: Column, **aggs: WindowAggregate) -> OrderedGroups:
        """Add running aggregates per key, ordered by the integer `time_col`, which may have ties.

        Each aggregate's frame must be `earlier_instants` or `through_instant`.
        """
        return self._routes(
            lambda df: self._windowed(
                df.withColumn(_TIMESTAMP_COLUMN, time_col), [_TIMESTAMP_COLUMN], aggs
            ),
            lambda df: self._scan_instants(
                df.withColumn(_TIMESTAMP_COLUMN, time_col), aggs
            ),
        ).transform(lambda df: df.drop(_TIMESTAMP_COLUMN))

    def with_trailing(
        self, time_col: Column, **measures: RollingSum | WindowAggregate
    ) -> OrderedGroups:
        """Add rolling sums over time windows (0 if empty), along with any running aggregates.

        Spark re-evaluates a sliding frame for every row, which is quadratic on a high-volume key.
        Instead, each value is added to a running total when it enters the window and subtracted
        when it leaves, so the cost is linear regardless of window size.
        """
        sums = {
            name: spec
            for name, spec in measures.items()
            if isinstance(spec, RollingSum)
        }
        bounds = {
            bound for spec in sums.values() for bound in (spec.newest, spec.oldest + 1)
        }
        offset = col(_AGE_COLUMN)
        offsets = lit(sorted(bounds | {0}))

        def to_running_agg(measure: RollingSum | WindowAggregate) -> WindowAggregate:
            if isinstance(measure, WindowAggregate):
                return measure.of(when(offset == 0, measure.value))
            delta = when(offset == measure.newest, measure.value)
            return total(
                delta.when(offset == measure.oldest + 1, -measure.value),
                through_instant,
            )

        return (
            self.transform(lambda df: df.withColumn(_AGE_COLUMN, explode(offsets)))
            .with_running(
                time_col + offset,
                **{name: to_running_agg(m) for name, m in measures.items()},
            )
            .transform(
                lambda df: df.filter(offset == 0)
                .drop(_AGE_COLUMN)
                .fillna(0, list(sums))
            )
        )

    def _routes(self, ordinary_func: Transform, hot_func: Transform) -> OrderedGroups:
        return OrderedGroups(
            self.keys,
            ordinary_func(self.ordinary),
            None if self.hot is None else hot_func(self.hot),
        )

    def _windowed(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        aggs: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})

    def _scan_instants(
        self, df: DataFrame, aggs: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Run a prefix scan; if timestamps are skewed, pre-aggregate by timestamp and join back."""
        group_keys = [*self.keys, _TIMESTAMP_COLUMN]
        hot_keys = HotKeys.find(df, group_keys)
        if not hot_keys:
            return prefix_scan(df, self.keys, [_TIMESTAMP_COLUMN], aggs)
        partials = df.groupBy(*group_keys).agg(
            *(agg.result().alias(name) for name, agg in aggs.items())
        )
        merge_aggs = {name: agg.of(col(name)) for name, agg in aggs.items()}
        results = prefix_scan(partials, self.keys, [_TIMESTAMP_COLUMN], merge_aggs)
        return salted_join(df, results, hot_keys, "left", match_nulls=True)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    event_at: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the `value` of the latest event with the same key and `event_at <= at`, or null.

    Both times are integers; negate them to find the earliest event at or after a time. Ties are
    broken by the greatest `value`. Null keys and null times never match. Rows and events are
    unioned and processed in one ordered pass, avoiding a range join.
    """
    event_records = events.select(
        *keys,
        event_at.alias("_at"),
        struct(event_at.alias("at"), value.alias("value")).alias(_EVENT_COLUMN),
    ).dropna(subset=[*keys, "_at"])
    merged = df.withColumn("_at", at).unionByName(
        event_records, allowMissingColumns=True
    )
    return (
        OrderedGroups.of(merged, *keys)
        .with_running(
            col("_at"), _latest=window_max(col(_EVENT_COLUMN), through_instant)
        )
        .rows()
        .filter(col(_EVENT_COLUMN).isNull())
        .select(*df.columns, col("_latest.value").alias(name))
    )
