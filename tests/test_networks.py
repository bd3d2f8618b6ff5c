"""Tests for the graph analyses: brute-force comparisons and boundary conditions."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, at, run_duckdb_query, get_sample_dir, table
from vigia.networks import affinity, payments, queries, trails
from vigia.statements import load_sql

APPLIED_PAYMENTS_SQL = f"""
    SELECT cuenta_origen, cuenta_destino, monto::DOUBLE FROM ({load_sql("applied_payments")})
"""
FRAUD_COUNTS_SQL = "SELECT num_cuenta, count(*) FROM transacciones WHERE es_fraude_potencial GROUP BY 1"
START = at("2024-01-01")


def paid(spark, *transfers):
    """Build applied payments from (payer, payee, hours after START, amount) tuples."""
    rows = [
        {
            "cuenta_origen": payer,
            "cuenta_destino": payee,
            "fecha": START + timedelta(hours=hours),
            "monto": Decimal(amount),
            "estatus": "Aplicado",
        }
        for payer, payee, hours, amount in transfers
    ]
    return table(spark, "pagos", rows)


def test_risk_propagation_matches_reference_pagerank(cluster_like, hostile_dir):
    transfers = run_duckdb_query(hostile_dir, APPLIED_PAYMENTS_SQL)
    fraud_counts = Counter(dict(run_duckdb_query(hostile_dir, FRAUD_COUNTS_SQL)))
    accounts = {account for transfer in transfers for account in transfer[:2]}
    outflow = Counter()
    for payer, _, amount in transfers:
        outflow[payer] += amount
    total_alerts = sum(fraud_counts[account] for account in accounts)
    scores = seeds = {
        account: fraud_counts[account] / total_alerts for account in accounts
    }
    for _ in range(20):
        dangling_mass = sum(scores[account] for account in accounts - outflow.keys())
        received = {account: dangling_mass * seeds[account] for account in accounts}
        for payer, payee, amount in transfers:
            received[payee] += scores[payer] * amount / outflow[payer]
        scores = {
            account: 0.15 * seeds[account] + 0.85 * received[account]
            for account in accounts
        }

    assert sum(scores.values()) == pytest.approx(1)
    assert_same_rows(
        queries.payment_risk_propagation(cluster_like, hostile_dir),
        [(account, fraud_counts[account], scores[account]) for account in accounts],
    )


def test_risk_is_seeded_uniformly_without_alerts(spark):
    no_alerts_df = table(spark, "transacciones", [])
    risk_df = payments.propagate_risk(
        paid(spark, ("a", "b", 0, 5)), no_alerts_df, steps=1
    )
    assert_same_rows(risk_df, [("a", 0, 0.2875), ("b", 0, 0.7125)])


def test_communities_have_high_modularity_and_match_across_spark_configs(
    spark, cluster_like
):
    data_dir = get_sample_dir("sf0.01")
    rows = queries.payment_communities(spark, data_dir).collect()
    community_by_account = {row.num_cuenta: row.community for row in rows}
    edges = [
        (community_by_account[payer], community_by_account[payee])
        for payer, payee, _ in run_duckdb_query(data_dir, APPLIED_PAYMENTS_SQL)
    ]
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    internal_share = sum(a == b for a, b in edges) / len(edges)
    assert (
        internal_share
        - sum((degree / degrees.total()) ** 2 for degree in degrees.values())
        > 0.7
    )

    fraud_counts = Counter(dict(run_duckdb_query(data_dir, FRAUD_COUNTS_SQL)))
    members = {
        label: [a for a in community_by_account if community_by_account[a] == label]
        for label in degrees
    }
    assert_same_rows(
        rows,
        [
            (
                account,
                fraud_counts[account],
                min(group),
                len(group),
                sum(fraud_counts[a] for a in group),
            )
            for group in members.values()
            for account in group
        ],
    )
    assert_same_rows(queries.payment_communities(cluster_like, data_dir), rows)


def test_empty_payments_return_no_communities_or_risk_scores(spark, empty_dir):
    assert queries.payment_communities(spark, empty_dir).collect() == []
    no_alerts_df = table(spark, "transacciones", [])
    assert payments.propagate_risk(paid(spark), no_alerts_df, steps=1).collect() == []


def test_fund_tracing_follows_time_order_and_uses_earliest_arrival(spark):
    payments_df = paid(
        spark,
        ("x", "a", 1, 1),
        ("a", "b", 2, 1),
        ("x", "b", 9, 1),
        ("b", "same-instant", 2, 1),
        ("b", "c", 3, 1),
        ("c", "x", 4, 1),
        ("c", "too-far", 4, 1),
    )
    accounts_df = table(spark, "cuentas", [{"num_cuenta": "x", "estatus": "Bloqueada"}])
    assert_same_rows(
        trails.trace_blocked_funds(payments_df, accounts_df, most_hops=3),
        [
            (account, hops, START + timedelta(hours=hours))
            for account, hops, hours in [("a", 1, 1), ("b", 1, 2), ("c", 3, 3)]
        ],
    )


def test_round_trip_requires_increasing_timestamps_within_72_hours(spark):
    def make_cycle(prefix, *hours):
        return [
            (f"{prefix}{n}", f"{prefix}{(n + 1) % 3}", hour, 1)
            for n, hour in enumerate(hours)
        ]

    transfers = [
        *make_cycle("edge", 0, 50, 72) * 2,
        *make_cycle("slow", 0, 1, 72.001),
        *make_cycle("tied", 0, 5, 5),
    ]
    assert_same_rows(
        trails.find_round_trips(paid(spark, *transfers, ("edge0", "edge1", 49, 1))),
        [("edge0", "edge1", "edge2", 2, START, START + timedelta(hours=49))],
    )


def test_pass_through_requires_90_to_100_percent_outflow_after_first_receipt(spark):
    outflows = {"low": "8999.99", "least": "9000", "all": "10000", "more": "10000.01"}
    transfers = [
        t
        for a, amount in outflows.items()
        for t in (("in", a, 9, 10_000), (a, "out", 9, amount))
    ]
    result_df = payments.find_pass_through_days(
        paid(spark, *transfers, *transfers, ("low", "out", 8, 500))
    )
    assert sorted(row.num_cuenta for row in result_df.collect()) == ["all", "least"]


def test_contact_rings_are_transitive_and_ignore_placeholders(spark):
    # Synthetic contact details.
    contacts = [
        {"id_cliente": 5, "telefono": "(000) 000-0001"},
        {"id_cliente": 3, "telefono": "0000000001", "correo": "A@buzon.test "},
        {"id_cliente": 9, "correo": "a@buzon.test"},
        *[{"id_cliente": 4, "correo": "alone@buzon.test"}] * 2,
        *({"id_cliente": n, "telefono": "0000000000"} for n in range(100, 121)),
    ]
    frauds_df = table(
        spark, "transacciones", [{"id_cliente": 9, "es_fraude_potencial": True}] * 2
    )
    rings_df = affinity.find_contact_rings(
        table(spark, "datos_personales", contacts), frauds_df
    )
    assert_same_rows(rings_df, [(customer_id, 3, 3, 2) for customer_id in (3, 5, 9)])
