"""Skew-safe joins between a large table and a keyed lookup table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    count,
    lit,
    xxhash64,
)

from vigia.operators.skew import SALT_COLUMN, HotKeys
from vigia.session import get_conf_bytes
from vigia.sources.scratch import materialize

# With fewer rows per combination of keys, joining the combinations costs more than it saves.
_MIN_ROWS_PER_COMBINATION = 2


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def with_size_statistics(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to get accurate size statistics, unless it can already be broadcast.

    Intended for results that are probably a small subset of a large table. Spark's estimates
    assume that filters and aggregations keep all their input. Materializing lets `lookup_join`
    broadcast the result if it is in fact small, and avoids rescanning the large table on each use.
    """
    return df if fits_in_broadcast(df) else materialize(df, label)


def prefilter_by_keys(lookup_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large `lookup_df` to the keys in `rows`, if those keys can be broadcast.

    A left join cannot broadcast its left side, so without this a small batch would shuffle the
    whole lookup table.
    """
    distinct_keys = rows.select(key).distinct()
    if fits_in_broadcast(lookup_df) or not fits_in_broadcast(distinct_keys):
        return lookup_df
    return materialize(
        lookup_join(lookup_df, distinct_keys, key, "left_semi", match_nulls=True),
        "matching-rows",
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df` on key columns with the same names and types.

    If `lookup_df` is within the broadcast threshold, it is broadcast and `rows` is not shuffled.
    Otherwise both sides are shuffled and the hot keys of `rows` are salted. AQE skew handling is
    not enough: it does not apply when `lookup_df` ends in an aggregation on the join key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. `match_nulls` enables null-safe key
    equality. `keys_like` is a cheaper DataFrame with about the same key distribution as `rows`,
    such as the input of an earlier join; it is sampled instead of `rows` to detect hot keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_in_broadcast(lookup_df):
        return equi_join(rows, broadcast(lookup_df), keys, how, match_nulls=match_nulls)
    hot_keys = HotKeys.find(rows if keys_like is None else keys_like, keys)
    return salted_join(rows, lookup_df, hot_keys, how, match_nulls=match_nulls)


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe left `lookup_join` against a dimension that may itself be skewed.

    For the dimension's hot keys the sides are swapped: the dimension rows are salted and the
    matching fact rows are replicated.
    """
    hot_keys = not fits_in_broadcast(dimension) and HotKeys.find(dimension, [key])
    if not hot_keys:
        return lookup_join(rows, dimension, key, match_nulls=True, keys_like=keys_like)
    hot_dim = dimension.filter(hot_keys.holds())
    regular_dim = dimension.filter(~hot_keys.holds())
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    hot_keys_df = broadcast(hot_dim.select(key).distinct())
    hot_rows, regular_rows = (
        equi_join(rows, hot_keys_df, [key], how, match_nulls=True)
        for how in ("left_semi", "left_anti")
    )
    return lookup_join(
        regular_rows, regular_dim, key, match_nulls=True, keys_like=keys_like
    ).unionByName(
        salted_join(
            hot_dim,
            hot_rows,
            hot_keys,
            "inner",
            match_nulls=True,
            also_by=hot_dim.columns,
        )
    )


def star_join(rows: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `dimension_join` for each entry in `dimensions`, a mapping of join key to table.

    With sequential joins, each dimension above the broadcast threshold would reshuffle an ever
    wider `rows`. When it is cheaper, those dimensions are first joined to the distinct key
    combinations, and `rows` is shuffled once to join the result. Broadcast dimensions are joined
    last so their columns are never shuffled. The order of the added columns is therefore not fixed.
    """
    large_dims = {
        key: dim for key, dim in dimensions.items() if not fits_in_broadcast(dim)
    }
    small_dims = {key: dim for key, dim in dimensions.items() if key not in large_dims}
    joined = rows
    remaining_dims = large_dims | small_dims
    if _should_combine_dimensions(rows, large_dims):
        combined = combinations = materialize(
            rows.select(*large_dims).distinct(), "key-combinations"
        )
        for key, dim in large_dims.items():
            combined = lookup_join(
                combined, dim, key, match_nulls=True, keys_like=combinations
            )
        joined = lookup_join(rows, combined, list(large_dims), match_nulls=True)
        remaining_dims = small_dims
    for key, dim in remaining_dims.items():
        joined = dimension_join(joined, dim, key, keys_like=rows)
    return joined


def many_to_many_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join, spreading each hot key's output over all tasks whatever the input partitioning."""
    hot_keys = HotKeys.find(rows, keys)
    return salted_join(
        rows, right_df, hot_keys, "inner", match_nulls=False, also_by=rows.columns
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    hot_keys: HotKeys,
    how: str,
    *,
    match_nulls: bool,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Shuffle-join on `hot_keys.keys`, salting the hot keys of `rows` across all tasks."""
    if not hot_keys:
        return equi_join(rows, right_df, hot_keys.keys, how, match_nulls=match_nulls)
    aliases = _right_key_aliases([*hot_keys.keys, SALT_COLUMN])
    left_exprs = _join_key_expressions(list(aliases), match_nulls)
    right_exprs = _join_key_expressions(list(aliases.values()), match_nulls)
    # Fix the partition count: duplicate rows compress to almost nothing, so AQE would treat the
    # salted partitions as tiny and coalesce them again.
    left = hot_keys.spread(rows, also_by).repartition(hot_keys.partitions, *left_exprs)
    right = hot_keys.replicate(right_df).withColumnsRenamed(aliases)
    conditions = [lhs == rhs for lhs, rhs in zip(left_exprs, right_exprs, strict=True)]
    joined = left.join(
        right.repartition(hot_keys.partitions, *right_exprs), conditions, how
    )
    return joined.drop(SALT_COLUMN, *aliases.values())


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins `rows` to a given DataFrame, for iterative jobs.

    `rows` is salted, shuffled and sorted once and then cached, so each join shuffles only the
    other side. Lost cached partitions are recomputed.
    """
    hot_keys = HotKeys.find(rows, [key])
    cached_df = (
        hot_keys.spread(rows)
        .repartition(key, SALT_COLUMN)
        .sortWithinPartitions(key, SALT_COLUMN)
        .persist()
    )
    try:
        yield lambda df: cached_df.join(
            hot_keys.replicate(df), [key, SALT_COLUMN]
        ).drop(SALT_COLUMN)
    finally:
        cached_df.unpersist()


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Join on `keys`, preserving the left side's column order."""
    aliases = _right_key_aliases(keys)
    conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _should_combine_dimensions(
    rows: DataFrame, dimensions: Mapping[str, DataFrame]
) -> bool:
    """Return whether multi-key combinations repeat enough in `rows` and no dimension is skewed."""
    if len(dimensions) < 2:
        return False
    num_combinations = approx_count_distinct(xxhash64(*dimensions))
    (has_repeats,) = rows.agg(
        count("*") > _MIN_ROWS_PER_COMBINATION * num_combinations
    ).first()
    return has_repeats and not any(
        HotKeys.find(dim, [key]) for key, dim in dimensions.items()
    )


def _right_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_right_{key}" for key in keys}


def _join_key_expressions(keys: Sequence[str], match_nulls: bool) -> list[Column]:
    """Build expressions to both partition and join on, so the join needs no extra shuffle.

    For null-safe joins, keys are wrapped in arrays, where nulls compare equal; the appended null
    gives both sides the same array type. The leading hash is a cheap first sort key.
    """
    if not match_nulls:
        return [col(key) for key in keys]
    return [xxhash64(*keys), *(array(key, lit(None)) for key in keys)]
