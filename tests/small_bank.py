"""Synthetic bank dataset of eleven transactions, with expected results computed by hand."""

from __future__ import annotations

from pathlib import Path

_PREAMBLE = ["Cotización del día", "", "01/01/2020,99", *["Aviso"] * 14, ""]
_RATE_LINES = [
    "Fecha,Valor",
    "01/02/2022,16.0",
    '"3/1/2022"," 2e1"',
    "04/01/2022,N/E",
    "05/01/2022,",
    "31/02/2022,19.0",
    "06/01/2022,NaN",
    '07/01/2022,"18,5"',
    "10/01/2022,18,5",
]
RATE_DOWNLOAD = "\n".join([*_PREAMBLE, "", *_RATE_LINES]).encode("latin-1")

STAGED_CSV = {
    "tipo_cambio_banxico": """\
fuente,fecha,tipo_cambio_mxn_usd
x,2022-01-03,20.0
x,2022-02-01,16.0
x,2022-01-08,NaN
x,,17.0
""",
    "clientes": """\
id_cliente,nombre,apellido_paterno,apellido_materno,genero,fecha_nacimiento
1,Ana,Ruiz,Peña,F,1995-01-10
2,Luis,Mora,Díaz,M,1995-01-09
3,Eva,Soto,Gil,F,1965-01-16
4,Teo,Luna,Paz,M,2015-01-01
5,Sol,Vega,,F,
6,Noé,Ríos,Rey,M,2024-06-01
,Sin,Clave,,F,1965-01-17
""",
    "cuentas": """\
num_cuenta,tipo_cuenta,saldo,estatus
0101,Ahorro,1500.00,Activa
0102,Nómina,0.00,Activa
0103,Cheques,-20.50,Bloqueada
""",
    "transacciones": """\
id_transaccion,fecha,id_cliente,num_cuenta,monto,tipo,categoria,comercio,canal,latitud,longitud,\
es_fraude_potencial
1,2022-01-03 14:30:00,1.0,0101,1000.00,Compra,Viajes,m1,App,19.4,-99.1,True
2,2022-01-03 00:00:00,2.0,0102,1000.01,Compra,Viajes,m1,Web,19.4,-99.1,True
3,2022-01-08 09:00:00,3.0,0103,5000.00,Compra,Viajes,"m2
norte",App,19.4,-99.1,True
4,2022-02-01 23:59:59,4.0,101,5000.01,Compra,Salud,m3,,19.4,-99.1,True
5,2022-02-01 08:00:00,99.0,0101,2.00,Compra,N/A,m4,Web,19.4,-99.1,True
6,2022-02-01 10:00:00,5.0,0101,,Retiro,Ocio,m5,ATM,,,1
7,not-a-date,6.0,0102,0.00,Compra,Salud,m3,App,19.4,-99.1,True
,2022-01-03 12:00:00,,0103,-10.00,Abono,Salud,m3,App,19.4,-99.1,True
9,2022-01-03 12:00:00,1.0,0101,300.00,Compra,Viajes,m1,App,19.4,-99.1,False
10,2022-01-04 12:00:00,2.0,0102,9000.00,Compra,Ocio,m5,Web,19.4,-99.1,
11,2022-03-01 12:00:00,3.0,0103,50.00,Compra,Ocio,m5,Web,19.4,-99.1,t
""",
}

ALERT_COLUMNS = (
    "id_transaccion anio_mes hora dia_semana mes anio monto_usd nivel_riesgo edad segmento_edad "
    "tipo_cuenta"
).split()
EXPECTED_ALERTS = [
    (
        1,
        "2022-01",
        14,
        "Monday",
        "Enero",
        2022,
        50.0,
        "Bajo",
        29,
        "Joven (18-29)",
        "Ahorro",
    ),
    (
        2,
        "2022-01",
        0,
        "Monday",
        "Enero",
        2022,
        50.0,
        "Medio",
        30,
        "Adulto (30-59)",
        "Nómina",
    ),
    (
        3,
        "2022-01",
        9,
        "Saturday",
        "Enero",
        2022,
        None,
        "Medio",
        60,
        "Senior (60+)",
        "Cheques",
    ),
    (
        4,
        "2022-02",
        23,
        "Tuesday",
        "Febrero",
        2022,
        312.5,
        "Alto",
        10,
        "Joven (18-29)",
        None,
    ),
    (5, "2022-02", 8, "Tuesday", "Febrero", 2022, 0.12, "Bajo", None, None, "Ahorro"),
    (6, "2022-02", 10, "Tuesday", "Febrero", 2022, None, None, None, None, "Ahorro"),
    (7, "NaT", None, None, None, None, None, None, 0, None, "Nómina"),
    (
        None,
        "2022-01",
        12,
        "Monday",
        "Enero",
        2022,
        -0.5,
        None,
        59,
        "Adulto (30-59)",
        "Cheques",
    ),
]

# Expected records of the four summaries, in the required output order.
EXPECTED_SUMMARIES = {
    "fraude_por_categoria": [
        ["Viajes", "3", "7000.01", str(7000.01 / 3)],
        ["Salud", "2", "4990.01", str(4990.01 / 3)],
        ["Ocio", "1", "0.0", ""],
    ],
    "fraude_por_canal": [
        ["App", "3", "5990.0", "37.5"],
        ["Web", "2", "1002.01", "25.0"],
        ["ATM", "1", "0.0", "12.5"],
    ],
    "fraude_por_mes": [
        ["2022-01", "3", "6990.01"],
        ["2022-02", "3", "5002.01"],
        ["NaT", "1", "0.0"],
    ],
    "resumen_general": [
        ["11", "8", "72.7273", "11992.02", "412.12", "1713.15", "5000.01"]
    ],
}


def write_staging(staging_dir: Path, **overrides: str) -> str:
    """Create a staging directory with one CSV file per table and return its path.

    `overrides` maps table names to CSV text that replaces the default content.
    """
    staging_dir.mkdir()
    for name, text in (STAGED_CSV | overrides).items():
        (staging_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(staging_dir)
