"""A synthetic, adversarial copy of the sample tables.

It contains hot keys that hold a third of the rows, a large group of exact duplicates, sub-second
timestamps, sub-cent amounts, NaNs, and nulls wherever the schemas allow them.
"""

from __future__ import annotations

from tests.support import connect_duckdb
from vigia.schemas import SOURCE_TABLES

HOT_ACCOUNT = "000000000007"
HOT_CUSTOMER = 7


def _one_in_n_predicate(n: int, seed: str) -> str:
    return f"md5_number(i || '{seed}') % {n} = 0"


def _inject_nulls_sql(*columns: str) -> str:
    return ", ".join(
        f"if({_one_in_n_predicate(40, column)}, NULL, {column}) AS {column}"
        for column in columns
    )


_HOT_KEY_PREDICATE = _one_in_n_predicate(3, "hot")

_MUTATION_QUERIES = {
    "transacciones": f"""
        SELECT * EXCLUDE (i) REPLACE (
            if({_HOT_KEY_PREDICATE}, {HOT_CUSTOMER}, id_cliente) AS id_cliente,
            if({_HOT_KEY_PREDICATE}, '{HOT_ACCOUNT}', num_cuenta) AS num_cuenta,
            CASE
                WHEN {_HOT_KEY_PREDICATE} AND {_one_in_n_predicate(2, "burst")}
                    THEN TIMESTAMP '2023-04-02' + to_minutes((i * 7 % 6000)::INTEGER)
                WHEN {_one_in_n_predicate(9, "micros")} THEN fecha + to_microseconds(i)
                ELSE fecha
            END AS fecha,
            CASE
                WHEN {_one_in_n_predicate(60, "nan")} THEN 'NaN'::DOUBLE
                WHEN {_one_in_n_predicate(50, "fraction")} THEN monto + 0.0012
                WHEN {_HOT_KEY_PREDICATE} AND {_one_in_n_predicate(2, "probe")} THEN 25
                ELSE monto
            END AS monto,
            if({_HOT_KEY_PREDICATE} AND {_one_in_n_predicate(2, "flag")}, true, es_fraude_potencial) AS es_fraude_potencial,
            if({_one_in_n_predicate(70, "position")}, 'NaN'::DOUBLE, latitud) AS latitud,
            {_inject_nulls_sql("id_transaccion", "comercio", "canal", "fecha_registro")}
        ) FROM numbered
        UNION ALL
        SELECT original.* FROM (
            SELECT * EXCLUDE (i) FROM numbered WHERE es_fraude_potencial ORDER BY i LIMIT 1
        ) AS original, range(8000)
    """,
    "clientes": f"""
        SELECT * EXCLUDE (i) REPLACE (
            if(i < 3, {HOT_CUSTOMER}, if({_one_in_n_predicate(300, "id")}, NULL, id_cliente)) AS id_cliente,
            if({_HOT_KEY_PREDICATE}, DATE '1900-01-01', fecha_nacimiento) AS fecha_nacimiento,
            {_inject_nulls_sql("nombre", "apellido_paterno", "genero")}
        ) FROM numbered
    """,
    "cuentas": f"""
        SELECT * EXCLUDE (i) REPLACE (
            if(i < 3, '{HOT_ACCOUNT}', if({_one_in_n_predicate(400, "id")}, NULL, num_cuenta)) AS num_cuenta,
            if({_one_in_n_predicate(30, "nan")}, 'NaN'::DOUBLE, saldo) AS saldo,
            {_inject_nulls_sql("id_cliente", "estatus", "fecha_apertura")}
        ) FROM numbered
    """,
    "tipo_cambio": f"""
        SELECT * EXCLUDE (i) REPLACE (
            if({_one_in_n_predicate(30, "nan")}, 'NaN'::DOUBLE, tipo_cambio_mxn_usd) AS tipo_cambio_mxn_usd
        ) FROM numbered
        WHERE fecha IS NULL OR fecha BETWEEN DATE '2022-02-01' AND DATE '2024-11-15'
    """,
    "cuentas_cambios": f"""
        SELECT * EXCLUDE (i) FROM numbered
        UNION ALL
        SELECT * EXCLUDE (i, n) REPLACE (
            id_cambio + n * 1000000000000 AS id_cambio, '{HOT_ACCOUNT}' AS num_cuenta
        ) FROM numbered, range(1, 4) AS copies (n)
    """,
    "pagos": f"""
        SELECT * EXCLUDE (i) REPLACE ({_inject_nulls_sql("id_pago", "fecha", "monto")}) FROM numbered
        UNION ALL
        SELECT * EXCLUDE (i) REPLACE (
            '{HOT_ACCOUNT}' AS cuenta_origen,
            cuenta_origen AS cuenta_destino,
            fecha - to_hours((i % 60)::INTEGER) AS fecha
        ) FROM numbered
        UNION ALL
        SELECT * EXCLUDE (i) REPLACE (
            cuenta_destino AS cuenta_origen,
            '{HOT_ACCOUNT}' AS cuenta_destino,
            fecha + to_hours((i % 50)::INTEGER) AS fecha
        ) FROM numbered
    """,
    "notificaciones": """
        SELECT * EXCLUDE (i) FROM numbered
        UNION ALL
        SELECT * EXCLUDE (i, n) REPLACE (
            (SELECT min(id_transaccion) FROM transacciones WHERE es_fraude_potencial)
                AS id_transaccion,
            fecha_envio + to_days(n::INTEGER) AS fecha_envio
        ) FROM numbered, range(1, 4) AS copies (n)
    """,
}


def write_adversarial_tables(source_dir: str, target_dir: str) -> str:
    """Write an adversarial copy of every source table in `source_dir` to `target_dir`."""
    with connect_duckdb(source_dir) as connection:
        for table_name in SOURCE_TABLES:
            numbered_sql = (
                f"SELECT *, row_number() OVER (ORDER BY t) AS i FROM {table_name} AS t"
            )
            mutation_sql = _MUTATION_QUERIES.get(
                table_name, "SELECT * EXCLUDE (i) FROM numbered"
            )
            connection.execute(
                f"COPY (WITH numbered AS ({numbered_sql}) {mutation_sql}) "
                f"TO '{target_dir}/{table_name}.parquet' (ROW_GROUP_SIZE 4096)"
            )
    return target_dir
