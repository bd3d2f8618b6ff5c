"""Tests for duplicate customer detection and the tables written by validation and ingestion."""

from __future__ import annotations

import itertools
import unicodedata

from tests.support import (
    assert_same_rows,
    at,
    edit_distance,
    run_duckdb_query,
    get_sample_dir,
    table,
)
from vigia.quality import queries, staged, validation
from vigia.sources.tables import read_tables


def test_duplicate_customers_match_brute_force(cluster_like, hostile_dir):
    def normalize_name(name):
        decomposed = unicodedata.normalize("NFD", name.lower())
        return " ".join(
            "".join(c for c in decomposed if not unicodedata.combining(c)).split()
        )

    customers_sql = """
        SELECT
            id_cliente, fecha_nacimiento, concat_ws(' ', nombre, apellido_paterno, apellido_materno)
        FROM clientes WHERE id_cliente IS NOT NULL AND fecha_nacimiento IS NOT NULL ORDER BY 1
    """
    customers = [
        (n, dob, normalize_name(name))
        for n, dob, name in run_duckdb_query(hostile_dir, customers_sql)
        if normalize_name(name)
    ]
    min_distances = {}
    for (a, dob_a, name_a), (b, dob_b, name_b) in itertools.combinations(customers, 2):
        if a != b and dob_a == dob_b and abs(len(name_a) - len(name_b)) <= 2:
            min_distances[a, b] = min(
                edit_distance(name_a, name_b), min_distances.get((a, b), 3)
            )
    expected = [(a, b, edits) for (a, b), edits in min_distances.items() if edits <= 2]
    assert {edits for *_, edits in expected} == {0, 1, 2}
    assert_same_rows(queries.duplicate_customers(cluster_like, hostile_dir), expected)


def test_empty_customer_table_returns_no_duplicates(spark, empty_dir):
    assert queries.duplicate_customers(spark, empty_dir).collect() == []


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, tmp_path):
    tables = read_tables(
        spark, get_sample_dir("sf0.001"), "transacciones", "clientes", "cuentas"
    )
    accepted_df, quarantine_df = validation.validate(*tables, str(tmp_path))
    assert not accepted_df.isEmpty() and not quarantine_df.isEmpty()
    assert_same_rows(accepted_df.union(quarantine_df.drop("reasons")), tables[0])


def test_staged_records_are_cast_quarantined_and_reconciled(spark, tmp_path):
    # Synthetic, deliberately corrupted records.
    malformed = ["", "1,2024-10-01,cut", "1,,,,,,,,,,,,extra", '1,,,,,,,"unclosed,,,,']
    parseable = [
        '1.0,2024-10-01T08:00:00, 7 ,007,1.25e3,"NA", x ,"a,""b""\nc",App,,,TRUE',
        '1,14/10/2024,,,"$1,250.00",,,,,,,yes',
        "2,,,,,,,,,,,",
        "N/A,,,,,,,,,,,",
    ]
    lines = [
        {"archivo": "a.csv", "num_linea": line_number, "linea": line}
        for line_number, line in enumerate(["header", *malformed, *parseable], 1)
    ]
    header_only = {"archivo": "b.csv", "num_linea": 1, "linea": "header"}
    lines_df = table(spark, "transacciones_csv", [*lines, header_only])

    accepted_df, quarantine_df = staged.ingest(lines_df, str(tmp_path))
    assert_same_rows(quarantine_df, [("a.csv", line) for line in malformed])
    parsed_row = (
        1,
        at("2024-10-01 08:00"),
        7,
        "007",
        1250.0,
        None,
        " x ",
        'a,"b"\nc',
        "App",
    )
    parsed_row += (None, None, True)
    null_fields = (None,) * 11
    assert_same_rows(
        accepted_df.drop("archivo"),
        [
            (*parsed_row, 0),
            (1, *null_fields, 3),
            (2, *null_fields, 0),
            (None, *null_fields, 0),
        ],
    )

    source_rows = [
        {"id_transaccion": 1, "fecha": at("2024-10-01 23:00"), "monto": 1250.0},
        {},
    ] * 2
    assert_same_rows(
        staged.reconcile(lines_df, table(spark, "transacciones", source_rows)),
        [("a.csv", 8, 4, 1, 1, 1, 1), ("b.csv", 0, 0, 0, 0, 0, 0)],
    )
