"""Exact similarity joins that avoid all-pairs comparison."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from vigia.operators.joins import lookup_join, many_to_many_join
from vigia.operators.ordered import OrderedGroups
from vigia.session import get_shuffle_partitions
from vigia.sources.scratch import materialize, materialize_with_count
from vigia.sources.tables import union_all

MAX_EDITS = 2

_NUM_SEGMENTS = 5


def find_similar_sets(
    members: DataFrame, threshold: Fraction, smallest: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least `threshold`.

    `members` is a table of (set name, member) without nulls. Sets with fewer than `smallest`
    members are ignored. The result has columns `a`, `b`, `shared` and `similarity`, with `a` < `b`.

    Uses prefix filtering: with each set sorted by ascending member frequency, the prefixes of two
    similar sets must overlap. Only prefixes are joined, so a very common member, which sorts last,
    generates no candidates (Xiao et al., "Efficient similarity joins for near duplicate detection").
    """
    ranked = _rank_members_by_frequency(members.toDF("name", "member"), smallest)
    candidates = materialize(
        _generate_candidate_pairs(ranked, threshold, smallest), "candidate-pairs"
    )
    small_set_members = ranked.select(col("name").alias("small"), "member")
    large_set_members = ranked.select(col("name").alias("large"), "member")
    union_size = col("sizes") - col("shared")
    return (
        lookup_join(small_set_members, candidates, "small", "inner")
        .join(large_set_members, ["large", "member"], "left_semi")
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold(col("shared"), threshold, union_size))
        .select(
            least("small", "large").alias("a"),
            greatest("small", "large").alias("b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _meets_threshold(count: Column, ratio: Fraction, total: Column) -> Column:
    """Test `count >= ratio * total` in integers, so pairs exactly at the threshold are kept."""
    return count * ratio.denominator >= total * ratio.numerator


def _rank_members_by_frequency(members: DataFrame, smallest: int) -> DataFrame:
    """Rank each set's members rarest first, adding `size` and `remaining` (the suffix length)."""
    members = materialize(members.distinct(), "set-members")
    sizes = members.groupBy("name").agg(F.count("*").alias("size"))
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))
    with_size = lookup_join(
        members, sizes.filter(col("size") >= smallest), "name", "inner"
    )
    with_frequency = lookup_join(
        with_size, frequencies, "member", "inner", keys_like=members
    )
    return materialize(
        OrderedGroups.of(with_frequency, "name", keys_like=members)
        .with_position(["frequency", "member"], "position")
        .rows()
        .withColumn("remaining", col("size") - col("position") + 1)
        .select("name", "member", "size", "remaining"),
        "ranked-members",
    )


def _join_on_prefix(ranked: DataFrame, threshold: Fraction, smallest: int) -> DataFrame:
    """Return one row per prefix member that a set shares with a potentially larger set.

    The overlap must cover a higher fraction of the smaller set than of the larger one, so the
    smaller side uses a shorter prefix.
    """
    remaining = col("remaining")
    size = col("size")
    small_overlap_ratio = 2 * threshold / (1 + threshold)
    min_overlap = math.ceil(small_overlap_ratio * smallest)
    small_prefixes, large_prefixes = (
        ranked.filter(
            _meets_threshold(remaining, ratio, size) & (remaining >= min_overlap)
        )
        .withColumn(
            "trailing", greatest(_ceil_fraction(size, ratio), lit(min_overlap)) - 1
        )
        .toDF(side, "member", f"{side}_size", f"{side}_remaining", f"{side}_trailing")
        for side, ratio in (("small", small_overlap_ratio), ("large", threshold))
    )
    return many_to_many_join(large_prefixes, small_prefixes, ["member"])


def _ceil_fraction(total: Column, ratio: Fraction) -> Column:
    return ceil(total * ratio.numerator / ratio.denominator)


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: Fraction, smallest: int
) -> DataFrame:
    """Return the pairs, smaller set first, with enough prefix overlap to possibly be similar."""
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    # Any further shared members must sort after the last prefix match and lie in one set's
    # suffix, which gives an upper bound on the overlap.
    max_suffix_size = greatest("small_trailing", "large_trailing")
    max_extra_overlap = least(
        least("small_remaining", "large_remaining") - 1, max_suffix_size
    )
    max_overlap = col("most_shared")
    return (
        _join_on_prefix(ranked, threshold, smallest)
        .filter(is_ordered & _meets_threshold(small_size, threshold, large_size))
        .groupBy("small", "large", (small_size + large_size).alias("sizes"))
        .agg((F.count("*") + F.min(max_extra_overlap)).alias("most_shared"))
        .filter(_meets_threshold(max_overlap, threshold, col("sizes") - max_overlap))
        .drop("most_shared")
    )


def find_similar_texts(texts: DataFrame, crowd: int = 100) -> DataFrame:
    """Return all pairs of texts in the same block within Levenshtein distance `MAX_EDITS`.

    `texts` is a table of (block, text). The result has columns `block`, `a`, `b` and `edits`,
    lists each pair once, and includes self-pairs.

    Two edits affect at most two of a text's five segments, so texts are joined on signatures that
    mask two segments. If more than `crowd` texts share a signature, as with common surnames, the
    bucket is split recursively on the masked parts, which must also be within two edits to match.
    """
    return (
        _join_on_signatures(texts.toDF("block", "text"), crowd)
        .filter((length("a") < length("b")) | (col("a") <= col("b")))
        .select("block", "a", "b", levenshtein("a", "b", MAX_EDITS).alias("edits"))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _join_on_signatures(texts: DataFrame, crowd: int) -> DataFrame:
    """Return one row per signature shared by a text `a` and a text `b` that is at least as long."""
    # Fix the partition count: Spark would size the tasks without knowing that each text is about
    # to explode into dozens of signatures.
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    keys = ["block", "signature"]
    texts = materialize(
        texts.repartition(num_partitions, "block", "text").distinct(), "texts"
    )
    texts = texts.withColumns({"blanked": col("text"), "signature": lit(0)})
    shorter = texts.withColumn("growth", lit(0))
    longer = texts.withColumn("growth", _explode_range(0, MAX_EDITS))
    candidate_dfs = []
    while True:
        shorter, longer = _generate_signatures(
            shorter, shifted=False
        ), _generate_signatures(longer, shifted=True)
        # Texts with at most two masked characters all match, so their buckets are not split.
        bucket_sizes = (
            shorter.filter(length("blanked") > MAX_EDITS).groupBy(*keys).count()
        )
        oversized, num_oversized = materialize_with_count(
            bucket_sizes.filter(col("count") > crowd), "crowded"
        )
        joinable = (
            lookup_join(shorter, oversized, keys, "left_anti")
            if num_oversized
            else shorter
        )
        left = joinable.select(*keys, col("text").alias("a"))
        right = longer.select(*keys, "text")
        candidate_dfs.append(
            many_to_many_join(left, right.withColumnRenamed("text", "b"), keys)
        )
        if not num_oversized:
            return union_all(candidate_dfs)
        shorter, longer = (
            materialize(
                lookup_join(side, oversized, keys, "left_semi"), "crowded-texts"
            )
            for side in (shorter, longer)
        )


def _explode_range(start: Column | int, stop: int) -> Column:
    return explode(sequence(lit(start), lit(stop)))


def _generate_signatures(texts: DataFrame, shifted: bool) -> DataFrame:
    """Generate a `signature` for each way of masking two segments of `blanked`.

    Segment boundaries are those of a text `growth` characters shorter. Of that length difference,
    `shift` goes to the first masked segment and the rest to the second, which offsets the parts
    between and after them.
    """
    first, second, length_diff, shift = map(col, ("first", "second", "growth", "shift"))
    base_length = length("blanked") - length_diff

    def boundary(index: Column | int, offset: Column | int) -> Column:
        return (base_length * index / _NUM_SEGMENTS).cast("int") + offset

    mask_bounds = (
        boundary(first, 0),
        boundary(first + 1, shift),
        boundary(second, shift),
        boundary(second + 1, length_diff),
    )
    bounds = lit(0), *mask_bounds, length("blanked")
    parts = [
        col("blanked").substr(start + 1, end - start) for start, end in pairwise(bounds)
    ]
    signature = xxhash64("signature", base_length, first, second, *parts[::2])
    return (
        texts.withColumn("first", _explode_range(0, _NUM_SEGMENTS - 2))
        .withColumn("second", _explode_range(first + 1, _NUM_SEGMENTS - 1))
        .withColumn("shift", _explode_range(-1, MAX_EDITS) if shifted else lit(0))
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= MAX_EDITS)
        .filter((shift == 0) | (second > first + 1))
        .withColumns({"signature": signature, "blanked": concat(*parts[1::2])})
        .select(*texts.columns)
    )
