"""Tests for the DataFrame operators against brute force, on the default and hot-key code paths."""

from __future__ import annotations

import itertools
import random
import string
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    nullif,
    sort_array,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, edit_distance, frame, get_physical_plan
from vigia.operators import similarity
from vigia.operators.folds import (
    earlier_instants,
    window_max,
    prefix_scan,
    through_instant,
    total,
)
from vigia.operators.graphs import communities, connected_components
from vigia.operators.joins import (
    dimension_join,
    lookup_join,
    many_to_many_join,
    prefilter_by_keys,
    repeated_join,
    star_join,
)
from vigia.operators.ordered import OrderedGroups, RollingSum, as_of_join
from vigia.operators.percentiles import exact_percentiles
from vigia.operators.similarity import find_similar_sets, find_similar_texts
from vigia.operators.skew import HotKeys


def make_skewed_df(session, hot_key):
    """Build a 60,000-row DataFrame in which a third of the rows have `hot_key` as their key."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1000)
    return session.range(60_000, numPartitions=16).select(key.alias("key"))


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_keys_exceeding_partition_size_are_hot(spark):
    df = make_skewed_df(spark, 7)
    hot_keys = HotKeys.find(df, ["key"])
    assert df.filter(hot_keys.holds()).distinct().collect() == [(7,)]
    assert not HotKeys.find(df.filter("key != 7"), ["key"])


@pytest.fixture(scope="module")
def no_broadcast(spark):
    """Return a session that disables broadcast joins but still coalesces small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("match_nulls", [True, False])
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_balances_duplicate_rows_of_hot_key(
    no_broadcast, hot_key, match_nulls
):
    lookup_df = frame(
        no_broadcast, "key bigint, value int", [(hot_key, 1), (hot_key, 2), (8, 3)]
    )
    df = make_skewed_df(no_broadcast, hot_key)
    joined_df = lookup_join(df, lookup_df, "key", match_nulls=match_nulls)
    condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    baseline_df = df.join(lookup_df, condition, "left").select(df.key, "value")
    assert_same_rows(
        joined_df.groupBy(*joined_df).count(), baseline_df.groupBy(*baseline_df).count()
    )
    assert max_partition_share(baseline_df) > 0.5 > 0.3 > max_partition_share(joined_df)
    assert get_physical_plan(joined_df).count("Exchange") == 2


def test_dimension_join_handles_dimension_side_skew(no_broadcast):
    dim_df = make_skewed_df(no_broadcast, None).withColumn("value", lit(1))
    fact_df = frame(no_broadcast, "key bigint", [(None,), (None,), (1,), (-5,)])
    joined_df = dimension_join(fact_df, dim_df, "key")
    expected = [(None, 1, 40_000), (1, 1, 40), (-5, None, 1)]
    assert_same_rows(joined_df.groupBy(*joined_df).count(), expected)
    assert max_partition_share(joined_df) < 0.4


@pytest.mark.parametrize("hot_key", [7, None])
def test_star_join_matches_sequential_joins_and_handles_skew(no_broadcast, hot_key):
    fact_df = make_skewed_df(no_broadcast, hot_key).withColumn(
        "other", nullif(col("key") % 5, lit(3))
    )
    dim_a_df = frame(
        no_broadcast,
        "key bigint, a int",
        [(7, 1), (7, 1), (None, 2), (None, 3), (8, 4)],
    )
    dim_b_df = frame(
        no_broadcast, "other bigint, b int", [(2, 5), (2, 6), (None, 7), (9, 8)]
    )
    joined_df = star_join(fact_df, {"key": dim_a_df, "other": dim_b_df}).select(
        "key", "other", "a", "b"
    )
    baseline_df = (
        fact_df.join(dim_a_df, fact_df.key.eqNullSafe(dim_a_df.key), "left")
        .join(dim_b_df, fact_df.other.eqNullSafe(dim_b_df.other), "left")
        .select(fact_df.key, fact_df.other, "a", "b")
    )
    assert_same_rows(
        joined_df.groupBy(*joined_df).count(), baseline_df.groupBy(*baseline_df).count()
    )
    assert max_partition_share(baseline_df) > 0.5 > 0.4 > max_partition_share(joined_df)


def test_star_join_handles_dimension_side_skew(no_broadcast):
    fact_df = frame(no_broadcast, "key bigint, other int", [(None, 1)] * 3)
    skewed_dim_df = make_skewed_df(no_broadcast, None).withColumn("a", lit(1))
    small_dim_df = frame(no_broadcast, "other int, b int", [(1, 2)])
    joined_df = star_join(fact_df, {"other": small_dim_df, "key": skewed_dim_df})
    assert_same_rows(
        joined_df.groupBy("key", "other", "a", "b").count(), [(None, 1, 1, 2, 60_000)]
    )
    assert max_partition_share(joined_df) < 0.4


def test_many_to_many_join_balances_hot_key_from_single_partition(no_broadcast):
    left_df = no_broadcast.range(6_000, numPartitions=1).selectExpr(
        "id", "int(7 + id % 1) AS key"
    )
    right_df = frame(no_broadcast, "key int, other int", [(7, n) for n in range(20)])
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert joined_df.count() == 120_000 and max_partition_share(joined_df) < 0.4


def test_repeated_join_does_not_reshuffle_cached_side(no_broadcast):
    with repeated_join(make_skewed_df(no_broadcast, 7), "key") as join:
        joined_df = join(no_broadcast.range(7, 9).toDF("key"))
        assert len(joined_df.collect()) == 20_080
        plan_above_cache, cache_scan, _ = get_physical_plan(joined_df).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_cache


def test_lookup_join_broadcasts_only_within_threshold(spark):
    df = make_skewed_df(spark, 7)
    small_df, large_df = (spark.range(size).toDF("key") for size in (1000, 10**9))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, small_df, "key", "left_semi")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, large_df, "key", "left_semi")
    )


def test_prefilter_restricts_large_table_to_small_key_set(spark):
    large_df = spark.range(3_000_000).select(nullif("id", lit(0)).alias("key"))
    filtered_df = prefilter_by_keys(
        large_df, frame(spark, "key bigint", [(None,), (5,), (5,), (-1,)]), "key"
    )
    assert_same_rows(filtered_df, [(None,), (5,)])
    assert prefilter_by_keys(large_df, large_df, "key") is large_df


def test_prefix_scan_partitions_single_group_evenly(cluster_like):
    scanned_df = prefix_scan(
        cluster_like.range(20_000),
        [],
        [desc("id")],
        {"above": total(lit(1))},
        whole={"largest": window_max(col("id"))},
    )
    expected = [(n, 19_999 - n or None, 19_999) for n in range(20_000)]
    assert_same_rows(scanned_df.select("id", "above", "largest"), expected)
    assert max_partition_share(scanned_df.filter("above > 0")) < 0.2


@pytest.mark.parametrize("crowded_instant", [False, True])
def test_cumulative_and_rolling_aggregates_match_brute_force(
    cluster_like, crowded_instant
):
    rng = np.random.default_rng(1)
    size = 12_000
    keys = np.where(rng.random(size) < 0.7, 0, rng.integers(1, 60, size))
    times = rng.integers(-2000, 2000, size)
    if crowded_instant:
        times[rng.random(size) < 0.5] = 17
    values = rng.integers(-50, 50, size)
    rows = list(zip(keys.tolist(), times.tolist(), values.tolist(), strict=True))

    groups = OrderedGroups.of(
        frame(cluster_like, "key int, t bigint, value int", rows), "key"
    )
    assert groups.hot is not None
    aggregated = groups.with_overall("rows", count("*")).with_trailing(
        col("t"),
        recent=RollingSum(col("value"), oldest=30),
        lagging=RollingSum(lit(1), oldest=100, newest=5),
        so_far=total(col("value"), through_instant),
        last_seen=window_max(col("t"), earlier_instants),
    )

    def compute_expected_row(key, t, value):
        age = t - times[keys == key]
        group_values = values[keys == key]
        last_seen = t - int(age[age > 0].min()) if (age > 0).any() else None
        recent_sum = group_values[(age >= 0) & (age <= 30)].sum()
        lagged_count = ((age >= 5) & (age <= 100)).sum()
        running_total = group_values[age >= 0].sum()
        return (
            key,
            t,
            value,
            len(group_values),
            int(recent_sum),
            int(lagged_count),
            int(running_total),
            last_seen,
        )

    assert_same_rows(aggregated.rows(), itertools.starmap(compute_expected_row, rows))


def test_lag_and_row_number_span_slice_boundaries(cluster_like):
    df = cluster_like.range(9000).select(
        when(col("id") % 30 == 0, 1).alias("key"), "id"
    )
    groups = OrderedGroups.of(df, "key")
    assert groups.hot is not None
    result_df = groups.with_previous(["id"]).with_position(["id"], "position").rows()
    ids_per_key = [range(0, 9000, 30), [n for n in range(9000) if n % 30]]
    expected = [
        (n, ids[i - 1] if i else None, i + 1)
        for ids in ids_per_key
        for i, n in enumerate(ids)
    ]
    assert_same_rows(result_df.select("id", "previous.id", "position"), expected)


def test_as_of_join_matches_latest_event_without_fan_out(spark):
    rows = [("a", 4), ("a", 5), ("a", 5), ("a", 9), ("a", None), ("b", 9), (None, 9)]
    events = [
        ("a", 5, "x"),
        ("a", 5, "y"),
        ("a", 8, None),
        ("a", None, "z"),
        (None, 1, "z"),
    ]
    joined_df = as_of_join(
        frame(spark, "key string, t bigint", rows),
        frame(spark, "key string, t bigint, label string", events),
        ["key"],
        at=col("t"),
        event_at=col("t"),
        value=col("label"),
        name="label",
    )
    labels = [None, "y", "y", None, None, None, None]
    assert_same_rows(
        joined_df, [(*row, label) for row, label in zip(rows, labels, strict=True)]
    )


def test_exact_percentiles_match_numpy(cluster_like):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=3000),
        None: rng.integers(0, 4, 999),
        "one": [5],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    quantiles = {"least": 0.0, "low": 0.123, "middle": 0.5, "most": 1.0}
    df = frame(
        cluster_like,
        "name string, value double",
        [*rows, ("one", None), ("none", None)],
    )
    assert_same_rows(
        exact_percentiles(df, ["name"], "value", quantiles),
        [
            (name, len(values), *np.quantile(values, list(quantiles.values())).tolist())
            for name, values in groups.items()
        ],
    )


def test_connected_components_of_long_chain_star_and_cycle(cluster_like):
    chain = [(n, n + 1) for n in range(200)]
    star = [(n, 1000) for n in range(1001, 5000)]
    edges_df = frame(
        cluster_like,
        "a bigint, b bigint",
        [*chain, *star, (-2, -1), (-1, -2), (-9, -9)],
    )
    by_component = connected_components(edges_df).groupBy("component")
    result_df = by_component.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert_same_rows(result_df, [(0, 200, 201), (1000, 4999, 4000), (-2, -1, 2)])


def test_communities_separate_weakly_linked_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    clique_edges = [
        (a, b, 3) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges_df = frame(
        spark, "a int, b int, weight int", [*clique_edges, (0, 10, 1), (11, 20, 1)]
    )
    result_df = (
        communities(edges_df).groupBy("community").agg(sort_array(collect_list("node")))
    )
    assert sorted(row[1] for row in result_df.collect()) == [
        list(clique) for clique in cliques
    ]


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(7, 10)])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = random.Random(3)
    sets = {n: {-1, *rng.sample(range(22), rng.randint(1, 16))} for n in range(150)}
    members = [(name, member) for name, values in sets.items() for member in values]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 4 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert any(row[3] == float(threshold) for row in expected)
    members_df = frame(spark, "name int, member int", members * 2)
    assert_same_rows(find_similar_sets(members_df, threshold, smallest=4), expected)


def test_prefix_filter_prunes_pairs_sharing_only_frequent_members(spark):
    members_df = spark.range(3_000 * 10).selectExpr(
        "id DIV 10", "if(id % 10 < 4, -1 - id % 10, id)"
    )
    ranked_df = similarity._rank_members_by_frequency(
        members_df.toDF("name", "member"), 5
    )
    assert similarity._join_on_prefix(ranked_df, Fraction(2, 5), 5).count() == 3_000 * 5


def test_candidate_pairs_grow_near_linearly_for_texts_with_common_suffix(spark):
    def count_candidate_pairs(num_texts):
        rng = random.Random(num_texts)
        names = (
            "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(num_texts)
        )
        texts_df = frame(
            spark,
            "block int, text string",
            [(1, f"{x} garcia hernandez") for x in names],
        )
        return similarity._join_on_signatures(texts_df, crowd=100).count()

    assert (
        count_candidate_pairs(4_000)
        < 5 * count_candidate_pairs(1_000)
        < 5 * 1_000 * 100
    )


@pytest.mark.parametrize("crowd", [100, 2])
def test_similar_texts_match_brute_force(spark, crowd):
    rng = random.Random(4)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", "a", "ñ", "😀"])
            num_removed = rng.randint(0, 1)
            text = text[:position] + inserted + text[position + num_removed :]
        return text

    originals = [
        "".join(rng.choices("abcde", k=size)) for size in (1, 3, 5, 8, 11, 14, 27)
    ]
    texts = sorted(
        {apply_random_edits(text) for text in originals for _ in range(40)} - {""}
    )
    pairs = itertools.combinations_with_replacement(texts, 2)
    candidates = [
        (a, b, edit_distance(a, b)) for a, b in pairs if abs(len(a) - len(b)) <= 2
    ]
    texts_df = frame(
        spark, "block int, text string", [(1, text) for text in texts] + [(2, texts[0])]
    )
    result_df = find_similar_texts(texts_df, crowd).selectExpr(
        "block", "least(a, b)", "greatest(a, b)", "edits"
    )
    expected = [(1, a, b, edits) for a, b, edits in candidates if edits <= 2]
    assert_same_rows(result_df, [*expected, (2, texts[0], texts[0], 0)])
