"""Tests for persisted tables across repeated, interrupted and incremental runs."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, at, get_physical_plan, get_sample_dir, table
from vigia.maintenance import corrections, queries
from vigia.maintenance.archive import TransactionArchive
from vigia.sources import files


def make_transaction(transaction_id, event_time, registered_at):
    return {
        "id_transaccion": transaction_id,
        "fecha": event_time and at(event_time),
        "fecha_registro": registered_at and at(registered_at),
    }


ROWS = [
    *[make_transaction(1, "2024-01-05", "2024-01-05")] * 2,
    make_transaction(2, "2024-01-20", "2024-02-01"),
    make_transaction(3, None, "2024-02-09"),
    make_transaction(4, "2024-02-10", None),
]


def test_incremental_archive_loads_each_row_exactly_once(spark, tmp_path):
    archive = TransactionArchive(spark, str(tmp_path))
    archive.extend(table(spark, "transacciones", ROWS), at("2024-02-01"))
    archive.extend(table(spark, "transacciones", ROWS), at("2023-01-01"))
    archive.extend(table(spark, "transacciones", ROWS))
    updated_df = table(
        spark,
        "transacciones",
        [*ROWS, ROWS[-1], make_transaction(5, "2024-01-31", "2024-03-01")],
    )
    assert archive.extend(updated_df) == 4

    assert_same_rows(archive.read().select(*updated_df.columns), updated_df)
    assert_same_rows(
        archive.control_totals().select("run", "anio_mes", "filas"),
        [(1, "2024-01", 2), (3, "2024-01", 1), (3, "NaT", 1), (3, "2024-02", 1)]
        + [(4, "2024-01", 1), (4, "2024-02", 1)],
    )
    assert (tmp_path / "anio_mes=2024-01").is_dir()


def test_future_timestamp_does_not_cause_later_rows_to_be_skipped(spark, tmp_path):
    archive = TransactionArchive(spark, str(tmp_path))
    rows = [*ROWS]
    for registered_at, now in (
        ("2099-01-01", "2024-03-01"),
        ("2024-03-02", "2024-04-01"),
    ):
        rows.append(make_transaction(9, "2024-02-20", registered_at))
        archive.extend(table(spark, "transacciones", rows), now=at(now))
    source_df = table(
        spark, "transacciones", [*rows, make_transaction(10, None, "2099-01-01")]
    )
    archive.extend(source_df, at("2099-06-01"), now=at("2100-01-01"))
    assert_same_rows(archive.read().select(*source_df.columns), source_df)


def test_merged_transactions_are_read_without_shuffle(cluster_like):
    merged_df = queries.transactions_merge_changes(
        cluster_like, get_sample_dir("sf0.001")
    )
    assert "Exchange" not in get_physical_plan(merged_df)


def test_archive_retry_after_uncommitted_write_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    archive = TransactionArchive(spark, str(tmp_path))
    source_df = table(spark, "transacciones", ROWS)
    write_record = files.write_record

    def interrupt_before_commit(session, path, record):
        if "_finished" in path:
            raise KeyboardInterrupt
        write_record(session, path, record)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_record", interrupt_before_commit)
        archive.extend(source_df)
    assert archive.read().isEmpty()
    archive.extend(source_df, at("2024-01-10"))
    assert_same_rows(archive.read().select(*source_df.columns), source_df)


@pytest.mark.parametrize(
    "query", [queries.transactions_merge_changes, queries.alerts_incremental_refresh]
)
def test_applying_change_log_is_idempotent(spark, tmp_path, query):
    first_run_rows = query(spark, get_sample_dir("sf0.001"), str(tmp_path)).collect()
    assert_same_rows(
        query(spark, get_sample_dir("sf0.001"), str(tmp_path)), first_run_rows
    )


def test_repeated_upsert_leaves_rates_unchanged(spark, tmp_path):
    first_df, second_df = (
        queries.rate_history_upsert(spark, get_sample_dir("sf0.001"), str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(
        second_df, [(day, rate, rate, "kept") for day, rate, *_ in first_df.collect()]
    )


def test_restatement_rewrites_only_changed_months(spark, tmp_path):
    def make_fraud(transaction_id, day):
        return {
            **make_transaction(transaction_id, day, day),
            "monto": 10.0,
            "es_fraude_potencial": True,
        }

    transactions_df = table(
        spark,
        "transacciones",
        [make_fraud(1, "2024-01-05"), make_fraud(2, "2024-02-05")],
    )
    date_update = {**make_fraud(2, "2024-03-05"), "id_cambio": 8, "operacion": "U"}
    superseded_delete = {"id_transaccion": 2, "id_cambio": 7, "operacion": "D"}
    totals_table = corrections.monthly_table(spark, str(tmp_path))
    totals_table.replace(corrections.monthly_totals(transactions_df))
    change_log_df = table(
        spark, "transacciones_cambios", [date_update, superseded_delete, date_update]
    )
    corrections.restate_months(totals_table, transactions_df, change_log_df)

    assert_same_rows(totals_table.read(), [("2024-01", 1, 10.0), ("2024-03", 1, 10.0)])
    written_df = spark.read.parquet(f"{tmp_path}/000000002-changes")
    assert {row.anio_mes for row in written_df.collect()} == {"2024-02", "2024-03"}
