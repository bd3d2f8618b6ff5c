"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

from __future__ import annotations

import re
import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_arrow_table, assert_same_rows, at, table
from vigia import cli
from vigia.plans.enrichment import REPORTING_DATE, Dimensions, alerts
from vigia.sources.csv_records import FIELD_NAMES
from vigia.sources.stored import BatchTable, DailyEventLog, KeyedTable
from vigia.sources.tables import stream_table
from vigia.streaming.escalation import RepeatFraudWatchlist, UnnotifiedAlertEscalator
from vigia.streaming.feeds import (
    AccountUpdater,
    AlertFeed,
    TransactionDeduplicator,
    StagedFileLoader,
)
from vigia.streaming.indicators import ChannelMonitor, MonthlyIndicators
from vigia.streaming.job import await_queries

# Falls in the daylight saving gap of the cluster-like session's time zone.
START = at("2024-03-10 02:00")


def after(hours):
    return START + timedelta(hours=hours)


def make_alert(transaction_id, hours, **overrides):
    event_time = after(hours)
    row = {
        "id_transaccion": transaction_id,
        "fecha": event_time,
        "fecha_registro": event_time,
        "num_cuenta": "01",
    }
    return {**row, "monto": 10.0, "es_fraude_potencial": True, **overrides}


@pytest.fixture
def land(cluster_like, tmp_path):
    """Return a helper that writes rows to a table's landing directory and returns its stream."""

    def write_rows(rows, table_name="transacciones"):
        landing_dir = tmp_path / "landing" / table_name
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            landing_dir / f"{uuid.uuid4().hex}.parquet",
        )
        return stream_table(cluster_like, str(landing_dir), table_name)

    return write_rows


@pytest.fixture
def crash_after_storing(monkeypatch):
    """Return a helper that fails a job between batch write and checkpoint, then restarts it."""

    def run(start_job, table_class, method_name):
        original_write = getattr(table_class, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("lost")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(table_class, method_name, write_then_fail)
            await_queries(start_job())
        await_queries(start_job())

    return run


def test_streaming_alerts_match_batch_output(
    cluster_like, tmp_path, land, crash_after_storing
):
    dimensions = Dimensions(
        table(cluster_like, "clientes", [{"nombre": "Sin clave"}]),
        table(cluster_like, "cuentas", [{"num_cuenta": "01"}] * 2),
        table(
            cluster_like,
            "tipo_cambio",
            [{"fecha": START.date(), "tipo_cambio_mxn_usd": 20.0}],
        ),
    )
    first_batch = [make_alert(1, 0), make_alert(2, 0, es_fraude_potencial=None)]
    second_batch = [make_alert(1, 0), make_alert(None, -999)]
    job = AlertFeed(cluster_like, f"{tmp_path}/job")
    await_queries(job.start(land(first_batch), dimensions, REPORTING_DATE))
    stream = land(second_batch)
    crash_after_storing(
        lambda: job.start(stream, dimensions, REPORTING_DATE), BatchTable, "append"
    )
    transactions_df = table(cluster_like, "transacciones", first_batch + second_batch)
    expected_df = alerts(transactions_df, dimensions, REPORTING_DATE)
    assert expected_df.count() == 6
    assert_same_rows(job.alerts.read(), expected_df)


def test_deduplicates_across_restarts(
    cluster_like, tmp_path, land, crash_after_storing
):
    job = TransactionDeduplicator(cluster_like, f"{tmp_path}/job")
    await_queries(
        job.start(
            land(
                [make_alert(1, 0, monto=None)] * 2
                + [make_alert(2, 9000), make_alert(None, 0)]
            )
        )
    )
    duplicate = make_alert(1, 0, monto=None, fecha_registro=after(9999))
    stream = land([duplicate, make_alert(1, 0), make_alert(3, -9000)])
    crash_after_storing(lambda: job.start(stream), BatchTable, "append")
    delivered_df = job.delivered.read().select("id_transaccion", "monto")
    assert_same_rows(delivered_df, [(1, None), (1, 10.0), (2, 10.0), (3, 10.0)])
    assert job.set_aside.read().count() == 1


def test_late_row_updates_monthly_indicators_via_cli(spark, tmp_path, land):
    command = (
        f"stream months --landing {tmp_path}/landing --store {tmp_path}/job".split()
    )
    for rows in (
        [make_alert(1, 0), make_alert(2, 900, es_fraude_potencial=False)],
        [
            make_alert(3, 1, monto=30.0),
            make_alert(4, 0, fecha=None, monto=float("nan")),
        ],
    ):
        land(rows)
        assert cli.main(command) == cli.SUCCESS
    assert_same_rows(
        MonthlyIndicators(spark, f"{tmp_path}/job").months.read(),
        [
            ("2024-03", 2, 2, 100.0, 40.0, 30.0),
            ("2024-04", 1, 0, 0.0, 0.0, None),
            ("NaT", 1, 1, 100.0, 0.0, None),
        ],
    )


def test_windows_accept_rows_within_allowed_lateness(cluster_like, tmp_path, land):
    def expected_windows(hours, row_count, fraud_count):
        return [
            (
                after(hours - offset / 4),
                None,
                row_count,
                fraud_count,
                10.0 * fraud_count,
            )
            for offset in range(4)
        ]

    job = ChannelMonitor(cluster_like, f"{tmp_path}/job")
    earliest_posting = make_alert(3, 73, fecha_registro=after(72))
    unflagged = {**earliest_posting, "es_fraude_potencial": False}
    await_queries(
        job.start(
            land([make_alert(1, -50), make_alert(2, 0), earliest_posting, unflagged])
        )
    )
    at_cutoff, past_cutoff = (
        make_alert(n, 0, fecha_registro=after(h)) for n, h in ((4, 72), (5, 72.01))
    )
    window_query, _ = queries = job.start(
        land([at_cutoff, past_cutoff, make_alert(6, 0, fecha=None)])
    )
    await_queries(queries)

    open_windows = expected_windows(0, 2, 2) + expected_windows(73, 2, 1)
    assert_same_rows(job.windows.read(), expected_windows(-50, 1, 1) + open_windows)
    assert window_query.lastProgress["stateOperators"][0]["numRowsTotal"] == len(
        open_windows
    )
    assert_same_rows(job.set_aside.read().select("id_transaccion"), [(5,), (6,)])


def test_small_and_large_files_load_exactly_once(cluster_like, tmp_path):
    def write_csv(filename, *records):
        lines = [",".join(FIELD_NAMES), *records]
        (tmp_path / "in" / filename).write_text("\n".join(lines), encoding="utf-8")

    # The truncated record and the misquoted records are deliberately malformed.
    valid = '1,2024-10-01,7,007,2.5,,,"two\nlines",App,,,True'
    truncated = "2,2024-10"
    job = StagedFileLoader(cluster_like, f"{tmp_path}/job")
    (tmp_path / "in").mkdir()
    misquoted = [
        valid.replace('"two\nlines"', merchant)
        for merchant in ('TV 32" Sol', '"El" Sol')
    ]
    write_csv("año [1]+50%.csv", valid, "", truncated, *misquoted)
    write_csv("header only.csv")
    await_queries(job.start(f"{tmp_path}/in"))
    write_csv("large {2}.csv", *[valid] * 5000, "", truncated, *misquoted)
    await_queries(job.start(f"{tmp_path}/in"))

    assert_same_rows(
        job.manifest.read(),
        [("año [1]+50%.csv", 1, 3, 1, 2.5), ("large {2}.csv", 5000, 3, 5000, 12_500.0)],
    )
    assert_same_rows(
        job.quarantine.read().select("linea"),
        [(text,) for text in (truncated, *misquoted)] * 2,
    )
    assert job.accepted.read().select("comercio").distinct().collect() == [
        ("two\nlines",)
    ]


def test_stale_change_does_not_overwrite_newer_state(
    cluster_like, tmp_path, land, crash_after_storing
):
    def make_change(change_id, account, hours, status):
        row = {
            "id_cambio": change_id,
            "num_cuenta": account,
            "vigente_desde": after(hours),
        }
        return {**row, "estatus": status}

    account_rows = [
        {"num_cuenta": account, "estatus": "Activa"}
        for account in ("a", "a", "b", "b", None)
    ]
    initial_df = table(cluster_like, "cuentas", account_rows)
    job = AccountUpdater(cluster_like, f"{tmp_path}/job")
    first_batch = [make_change(2, "a", 5, None), make_change(3, "new", 5, "Activa")]
    await_queries(job.start(land(first_batch, "cuentas_cambios"), initial_df))
    stream = land(
        [make_change(9, "a", 4, "Vieja"), make_change(4, "new", 5, "Bloqueada")],
        "cuentas_cambios",
    )
    crash_after_storing(lambda: job.start(stream, initial_df), KeyedTable, "upsert")
    assert_same_rows(
        job.accounts.read().select("num_cuenta", "estatus", "id_cambio"),
        [
            ("a", None, 2),
            ("new", "Bloqueada", 4),
            *((n, "Activa", None) for n in ("b", "b", None)),
        ],
    )


def test_out_of_order_notifications_clear_escalations(
    cluster_like, tmp_path, land, crash_after_storing
):
    def land_notifications(*notifications):
        rows = [
            {"id_transaccion": transaction_id, "fecha_envio": after(hours)}
            for transaction_id, hours in notifications
        ]
        return land(rows, "notificaciones")

    def get_escalated_ids():
        return sorted(row.id_transaccion for row in job.escalations.read().collect())

    job = UnnotifiedAlertEscalator(cluster_like, f"{tmp_path}/job")
    alert_stream = land(
        [make_alert(1, 0), make_alert(2, 0), make_alert(2, 0), make_alert(1, 900)]
    )
    await_queries(
        job.start(alert_stream, land_notifications((2, -0.001), (2, 1.001), (3, 51)))
    )
    assert get_escalated_ids() == [1, 1, 2, 2]
    streams = land([make_alert(3, 50), make_alert(4, 50)]), land_notifications((1, 1))
    crash_after_storing(lambda: job.start(*streams), KeyedTable, "upsert")
    assert get_escalated_ids() == [1, 2, 2, 4]
    assert [row.id_transaccion for row in job.overdue(after(51)).collect()] == [2, 2]


def test_late_row_reads_only_adjacent_day_partitions(
    cluster_like, tmp_path, land, monkeypatch
):
    original_read = DailyEventLog.read
    days_read = set()

    def spy_read(log, days):
        df = original_read(log, days)
        days_read.update(
            int(re.search(r"day=(\d+)", file)[1]) for file in df.inputFiles()
        )
        return df

    def run_jobs(alert_rows, notification_rows):
        streams = land(alert_rows), land(notification_rows, "notificaciones")
        await_queries(
            [*watchlist_job.start(streams[0]), *escalation_job.start(*streams)]
        )

    watchlist_job = RepeatFraudWatchlist(cluster_like, f"{tmp_path}/watchlist")
    escalation_job = UnnotifiedAlertEscalator(cluster_like, f"{tmp_path}/unnotified")
    # Alert 77's notification is sent after midnight, in a partition the next batch does not read.
    history = [
        make_alert(day, 24 * day, num_cuenta=None if day % 2 else "01")
        for day in range(40)
    ]
    run_jobs(
        [*history, make_alert(77, 141.5)],
        [{"id_transaccion": 77, "fecha_envio": after(142.2)}],
    )
    monkeypatch.setattr(DailyEventLog, "read", spy_read)
    run_jobs([make_alert(77, 24 * 5), make_alert(88, 24 * 40)], [])
    assert sorted(day - min(days_read) + 4 for day in days_read) == [4, 5, 6, 40]
    assert escalation_job.escalations.read().count() == 42
    assert_same_rows(
        watchlist_job.watchlist.read(), [("01", after(144), after(144), 1)]
    )


def test_late_alert_backdates_watchlist_entry(
    cluster_like, tmp_path, land, crash_after_storing
):
    job = RepeatFraudWatchlist(cluster_like, f"{tmp_path}/job")
    recent_alerts = [make_alert(n, 500) for n in (7, 8, 9)]
    await_queries(
        job.start(
            land(
                [make_alert(1, 0), make_alert(1, 0), make_alert(2, 24), *recent_alerts]
            )
        )
    )
    assert_same_rows(job.watchlist.read(), [("01", after(500), after(500), 3)])
    stream = land([make_alert(3, 1), make_alert(1, 0), recent_alerts[0]])
    crash_after_storing(lambda: job.start(stream), KeyedTable, "upsert")
    assert_same_rows(job.watchlist.read(), [("01", after(24), after(500), 4)])
