"""Tests for the physical plans the jobs rely on at scale, and for the order of sorted results."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_sample_dir,
    write_tables,
)
from vigia.estimates.queries import audit_sample
from vigia.monitoring.bursts import probed_charges, velocity
from vigia.monitoring.departures import unusual_amounts
from vigia.plans import queries
from vigia.reports.queries import fraud_loss_concentration, top_fraud_merchants
from vigia.sources.csv_records import accepted, extract_records
from vigia.sources.tables import read_table, read_transactions


def find_transaction_scan(plan):
    (scan,) = re.findall("FileScan.*es_fraude_potencial.*", plan)
    return scan


def test_alerts_push_down_filter_and_avoid_shuffle_with_small_dimensions(spark):
    plan = get_physical_plan(queries.fraud_alerts(spark, get_sample_dir("sf0.01")))
    assert "EqualTo(es_fraude_potencial,true)" in find_transaction_scan(plan)
    assert "Exchange hashpartitioning" not in plan


def test_no_broadcast_above_threshold(cluster_like):
    plan = get_physical_plan(
        queries.fraud_alerts(cluster_like, get_sample_dir("sf0.01"))
    )
    assert "Broadcast" not in plan


def test_transactions_are_shuffled_once_to_join_two_large_dimensions(
    cluster_like, tmp_path
):
    keys = [(1, "01"), (1, None), (None, "01"), (2, "02")] * 5
    data_dir = write_tables(
        tmp_path,
        transacciones=[
            {"id_cliente": customer_id, "num_cuenta": account}
            for customer_id, account in keys
        ],
        clientes=[
            {"id_cliente": 1, "genero": "F"},
            {"id_cliente": None, "genero": "X"},
        ],
        cuentas=[{"num_cuenta": "01", "saldo": 1.0}] * 2
        + [{"num_cuenta": None, "saldo": 2.0}],
    )
    enriched_df = queries.enriched_transactions(cluster_like, data_dir)
    plan = get_physical_plan(enriched_df)
    shuffles = re.findall("Exchange.*", plan[: plan.index(find_transaction_scan(plan))])
    # This session does not broadcast even the rates table, so that join adds the final shuffle.
    assert ["fecha_dia" in shuffle for shuffle in shuffles] == [True, False]
    assert_same_rows(
        enriched_df.groupBy("id_cliente", "num_cuenta", "genero", "saldo").count(),
        [
            (1, "01", "F", 1.0, 10),
            (1, None, "F", 2.0, 5),
            (None, "01", "X", 1.0, 10),
            (2, "02", None, None, 5),
        ],
    )


@pytest.mark.parametrize("rule", [velocity, probed_charges, unusual_amounts])
def test_monitoring_rule_uses_single_shuffle(spark, rule):
    plan = get_physical_plan(rule(read_transactions(spark, get_sample_dir("sf0.001"))))
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("query", [audit_sample, top_fraud_merchants])
def test_top_n_limit_is_applied_before_shuffle(spark, query):
    plan = get_physical_plan(query(spark, get_sample_dir("sf0.001")))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_global_ranking_avoids_single_partition_window(cluster_like):
    plan = get_physical_plan(
        fraud_loss_concentration(cluster_like, get_sample_dir("sf0.001"))
    )
    window_node = next(
        line for line in plan.splitlines() if "Window" in line and "num_cuenta" in line
    )
    assert re.search(r"\], \[_slice#\d+\], \[", window_node)


def test_codegen_for_wide_projections_stays_under_jit_method_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines_df = read_table(session, get_sample_dir("sf0.001"), "transacciones_csv")
    accepted(extract_records(lines_df)).explain("codegen")
    queries.enriched_transactions(session, get_sample_dir("sf0.001")).explain("codegen")
    # The JVM never JIT-compiles larger methods, and interpreting them is several times slower.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
