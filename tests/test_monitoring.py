"""Tests for the monitoring rules at their window boundaries and one microsecond past them."""

from __future__ import annotations

import statistics
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, at, table
from vigia.monitoring import bursts, cases, departures

START = at("2024-03-09 12:00")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def make_account_transactions(spark, *entries, **overrides):
    """Build one account's transactions from (offset from START, amount) pairs, with IDs from 0."""
    common_fields = {"num_cuenta": "01", "id_cliente": 1, "comercio": "", **overrides}
    rows = [
        {**common_fields, "id_transaccion": n, "fecha": START + offset, "monto": amount}
        for n, (offset, amount) in enumerate(entries)
    ]
    return table(spark, "transacciones", rows)


def test_extreme_amounts_do_not_affect_later_windows(spark):
    entries = [(0 * DAY, 1e18), (HOUR, 20_000_000_000_000.25), (21 * DAY, 10.0)]
    assert (
        bursts.velocity(make_account_transactions(spark, *entries))
        .filter("monto = 10")
        .first()
        .amount_24h
        == 10
    )


def test_velocity_windows_exclude_lower_bound(cluster_like):
    entries = [(0 * HOUR, 1e20), (HOUR - TICK, 0.1), (HOUR, None), (HOUR, 0.2)]
    entries += [(DAY, 4.0), (3 * DAY, None)]
    result_df = bursts.velocity(make_account_transactions(cluster_like, *entries)).drop(
        "num_cuenta", "fecha", "monto"
    )
    assert_same_rows(
        result_df,
        [
            (0, 1, 1, 1e20, None),
            (1, 2, 2, 1e20, 3599.999999),
            (2, 3, 4, 1e20, 0.000001),
            (3, 3, 4, 1e20, 0.000001),
            (4, 1, 4, 4.3, 82_800.0),
            (5, 1, 1, 0.0, 172_800.0),
        ],
    )


def test_probe_window_includes_lower_bound_and_excludes_upper_bound(spark):
    probes = [
        (-TICK, 1.0),
        (0 * HOUR, 50.0),
        (TICK, 1.0),
        (HOUR - TICK, 1.0),
        (HOUR + TICK, 1.0),
    ]
    non_probes = [(TICK, 0.0), (TICK, 50.01), (HOUR, 5000.0), (HOUR + TICK, 9000.0)]
    df = make_account_transactions(spark, (HOUR, 5000.01), *probes, *non_probes)
    result_df = bursts.probed_charges(df.union(df)).drop("fecha", "num_cuenta", "monto")
    assert_same_rows(result_df, [(0, 3, START)])


def test_duplicate_charge_requires_distinct_id_within_two_minutes(spark):
    gap = timedelta(minutes=2)
    same_amount_entries = [
        (offset, 9.0) for offset in (0 * gap, 0 * gap, gap, 2 * gap + TICK)
    ]
    df = make_account_transactions(spark, *same_amount_entries, (gap, 8.0))
    duplicates_df = bursts.find_duplicate_charges(df.union(df))
    result_df = duplicates_df.select("id_transaccion", "previous_id", "seconds")
    assert_same_rows(result_df, [(1, 0, 0.0), (2, 1, 120.0)])


def test_gap_of_exactly_one_day_continues_alert_session(cluster_like):
    entries = (0 * DAY, 10.0), (DAY, 2000.0), (2 * DAY, None), (3 * DAY + TICK, None)
    assert_same_rows(
        cases.sessionize_alerts(
            make_account_transactions(cluster_like, *entries, es_fraude_potencial=True)
        ).drop("ended"),
        [
            ("01", START, 3, 2010.0, 1, "Medio"),
            ("01", START + 3 * DAY + TICK, 1, 0.0, 1, None),
        ],
    )


def test_stddev_is_numerically_stable_for_large_amounts(spark):
    history = [900_000_000 + cents / 100 for cents in range(0, 50, 5)]
    entries = [(n * DAY, amount) for n, amount in enumerate(history)]
    entries += [(20 * DAY, 900_000_002.0)] * 2
    outliers = departures.unusual_amounts(
        make_account_transactions(spark, *entries)
    ).collect()
    assert [row.history_rows for row in outliers] == [10, 10]
    assert outliers[0].history_stddev == pytest.approx(
        statistics.stdev(history), rel=1e-9
    )


def test_account_is_dormant_after_180_idle_days(spark):
    df = make_account_transactions(
        spark, *((day * DAY, 9000.0) for day in (0, 179, 359)), (900 * DAY, 5000.0)
    )
    assert [
        row.idle_days for row in departures.find_dormant_reactivations(df).collect()
    ] == [180]
