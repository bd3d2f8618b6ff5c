"""Small synthetic tables containing boundary values for the jobs' business rules.

Each column is sampled from a small pool of values, so ties, duplicate keys and nulls occur in every
combination, and many time gaps equal a window duration or differ from it by one microsecond.
"""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.small_bank import RATE_DOWNLOAD
from tests.support import write_tables
from vigia.schemas import SOURCE_TABLES

_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2023, 7, 5),
    datetime(2023, 12, 31, 23),
]
_TIMESTAMPS = [
    start + timedelta(minutes=minutes, microseconds=micros)
    for start in _BASE_TIMESTAMPS
    for minutes in (0, 2, 60, 24 * 60, 25 * 60, 72 * 60, 720 * 60)
    for micros in (-1, 0, 0, 1)
]
_ACCOUNT_NUMBERS = ["01", "1", "", "NA", "ñ", "😀", "～"]
_STATUSES = ["Activa", "activa", "Bloqueada", "Cancelada"]

_BOUNDARY_VALUES = {
    "id_transaccion": [-(2**63), 2**63 - 1, *range(150)],
    "id_cliente": [-1, 0, 1, 2, 2**53 + 1],
    "num_cuenta": _ACCOUNT_NUMBERS[:5],
    "monto": [
        -5.0,
        0.0,
        0.01,
        20.0,
        50.0,
        1000.0,
        4000.0,
        4500.5,
        5000.0,
        5000.01,
        float("nan"),
    ],
    "tipo": ["Compra", "null"],
    "categoria": ["Ocio", "Ocio ", "é", "é"],
    "comercio": ["Sol", " SOL\t", "", "N/A", "😀", "～", 'a,"b"\r\nc'],
    "canal": ["App", "Web", "web"],
    "latitud": [0.0, 0.05, -0.05, 0.1, 90.0, -90.0, 90.5],
    "longitud": [0.0, 0.05, 180.0, -180.0, -180.5],
    "es_fraude_potencial": [True, False],
    "nombre": ["Ana", "NA"],
    "apellido_paterno": ["Peña", "PENA"],
    "apellido_materno": [""],
    "genero": ["F", "f"],
    "fecha_nacimiento": [
        date(1900, 1, 1),
        date(1995, 1, 9),
        date(1995, 1, 10),
        date(2030, 1, 1),
    ],
    "tipo_cuenta": ["Ahorro", "Nómina"],
    "saldo": [-1.0, 0.0, 7.25, float("nan")],
    "estatus": _STATUSES,
    "fecha_apertura": [date(2023, 7, 5), date(2023, 12, 31), date(2024, 1, 1)],
    "tipo_cambio_mxn_usd": [0.0, -1.0, 16.0, 20.0, float("nan")],
    "fuente": ["x"],
    "telefono": ["(000) 000-0001", "0000000001", "0000000002", "s/n"],
    "correo": ["A@buzon.test ", "a@buzon.test", ""],
    "direccion": ["Calle\nUno"],
    "id_pago": [1, 2],
    "cuenta_origen": _ACCOUNT_NUMBERS,
    "cuenta_destino": _ACCOUNT_NUMBERS,
    "concepto": ["", "N/A"],
    "id_notificacion": [1],
    "medio": ["SMS"],
    "mensaje": [" ", "\\", "None"],
    "leida": [True, False],
    **dict.fromkeys(
        ["fecha", "fecha_registro", "fecha_envio", "vigente_desde"], _TIMESTAMPS
    ),
}

# Deliberately corrupted CSV fields.
_CSV_FIELD_VALUES = [
    "",
    "NA",
    '"nan"',
    "1",
    "1.0",
    "2.5e0",
    "True",
    "t",
    '"a,""b""\nc"',
    "2023-07-05",
    "$5",
]


def write_boundary_tables(output_dir: os.PathLike, seed: int = 0) -> str:
    """Generate every source table from boundary values and write it to `output_dir`."""
    rng = random.Random(seed)

    def generate_rows(table_name, num_rows, **overrides):
        pools = {
            column: [*values, None] for column, values in _BOUNDARY_VALUES.items()
        } | overrides
        columns = [
            column for column in SOURCE_TABLES[table_name].names if column in pools
        ]
        sampled_rows = [
            {column: rng.choice(pools[column]) for column in columns}
            for _ in range(num_rows)
        ]
        rows = [
            {**row, "id_cambio": change_id}
            for change_id, row in enumerate(sampled_rows)
        ]
        return rows + rows[: num_rows // 10]

    def generate_csv_record():
        return ",".join(
            rng.choices(_CSV_FIELD_VALUES, k=rng.choice([1, 11, 12, 12, 12, 13]))
        )

    return write_tables(
        output_dir,
        transacciones=generate_rows("transacciones", 900),
        clientes=generate_rows("clientes", 7),
        cuentas=generate_rows("cuentas", 7),
        tipo_cambio=generate_rows(
            "tipo_cambio", 20, fecha=[None, *(ts.date() for ts in _TIMESTAMPS)]
        ),
        datos_personales=generate_rows("datos_personales", 6),
        notificaciones=generate_rows("notificaciones", 900),
        pagos=generate_rows(
            "pagos",
            300,
            monto=[None, *map(Decimal, ("0", "1000", "9000", "10000"))],
            estatus=["Aplicado"] * 5 + ["aplicado"],
        ),
        cuentas_cambios=generate_rows(
            "cuentas_cambios",
            150,
            num_cuenta=_ACCOUNT_NUMBERS,
            vigente_desde=_TIMESTAMPS,
        ),
        transacciones_cambios=generate_rows(
            "transacciones_cambios",
            120,
            operacion="IUDd",
            id_transaccion=range(100, 180),
            fecha_registro=_TIMESTAMPS,
        ),
        transacciones_csv=[
            {
                "archivo": file_name,
                "num_linea": line_number,
                "linea": "header" if line_number == 1 else generate_csv_record(),
            }
            for file_name, num_lines in (("a.csv", 200), ("b b.csv", 30), ("c.csv", 1))
            for line_number in range(1, num_lines + 1)
        ],
        tipo_cambio_archivo=[
            {"num_linea": 2 * index + 1, "contenido": line}
            for index, line in enumerate(RATE_DOWNLOAD.split(b"\n"))
        ],
    )
