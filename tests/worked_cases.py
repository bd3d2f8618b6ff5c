"""Synthetic edge-case inputs and hand-computed expected results for each query.

Each case is named after its query and returns the input tables and the expected rows.
"""

from __future__ import annotations

import hmac
import math
from datetime import date, timedelta
from hashlib import sha256

from tests.support import at

NOON = at("2024-01-01 12:00")
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

CASES = {}


def case(tables_and_rows):
    CASES[tables_and_rows.__name__] = tables_and_rows
    return tables_and_rows


def make_legit_transaction(**overrides):
    return {
        "id_transaccion": 1,
        "fecha": NOON,
        "es_fraude_potencial": False,
        **overrides,
    }


def make_fraud_transaction(**overrides):
    return make_legit_transaction(**overrides) | {"es_fraude_potencial": True}


def state(change_id, hours, status, **overrides):
    row = {
        "id_cambio": change_id,
        "num_cuenta": "a",
        "vigente_desde": NOON + hours * HOUR,
    }
    return row | {"estatus": status, **overrides}


def make_exchange_rate(day, rate):
    return {"fecha": day and date(2024, 1, day), "tipo_cambio_mxn_usd": rate}


@case
def fraud_rate_cube():
    rows = [
        make_fraud_transaction(monto=1000.0, canal="App"),
        make_legit_transaction(monto=0.01),
        make_legit_transaction(monto=0.01),
    ]
    expected = []
    for month, month_bit in (("2024-01", 0), (None, 8)):
        for level, level_bit in (("Bajo", 0), (None, 1)):
            for category_bit in (0, 4):
                expected += [
                    (
                        month_bit + category_bit + level_bit,
                        month,
                        None,
                        "App",
                        level,
                        1,
                        1,
                        100.0,
                        1000.0,
                    ),
                    (
                        month_bit + category_bit + level_bit,
                        month,
                        None,
                        None,
                        level,
                        2,
                        0,
                        0.0,
                        0.0,
                    ),
                    (
                        month_bit + category_bit + level_bit + 2,
                        month,
                        None,
                        None,
                        level,
                        3,
                        1,
                        100 / 3,
                        1000.0,
                    ),
                ]
    return {"transacciones": rows}, expected


@case
def fraud_by_weekday_hour():
    rows = [
        make_fraud_transaction(monto=5.0),
        make_legit_transaction(),
        *[make_legit_transaction(fecha=at("2024-01-07 23:59:59"))] * 2,
        make_fraud_transaction(fecha=None),
    ]
    metrics_by_slot = {
        ("Monday", 12): (2, 1, 50.0, 5.0, 2.0),
        ("Sunday", 23): (2, 0, 0.0, 0.0, 0.0),
    }
    days = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
    slots = [(day, hour) for day in days for hour in range(24)]
    return {"transacciones": rows}, [
        slot + metrics_by_slot.get(slot, (0, 0, None, 0.0, None)) for slot in slots
    ]


@case
def fraud_by_age_gender():
    demographics = [
        (1, "M", date(1950, 1, 1)),
        (1, "F", date(1995, 1, 9)),
        (1, None, date(1995, 1, 9)),
    ]
    demographics += [(2, "f", date(1995, 1, 10)), (None, "X", date(1980, 1, 1))]
    customers = [
        dict(zip(("id_cliente", "genero", "fecha_nacimiento"), row, strict=True))
        for row in demographics
    ]
    rows = [
        *[make_fraud_transaction(id_cliente=1, monto=4.0)] * 2,
        make_legit_transaction(id_cliente=2),
        make_legit_transaction(id_cliente=9),
        make_fraud_transaction(),
    ]
    return {"transacciones": rows, "clientes": customers}, [
        ("Adulto (30-59)", "F", 2, 2, 100.0, 8.0, 1, 1),
        ("Joven (18-29)", "f", 1, 0, 0.0, 0.0, 1, 0),
        (None, None, 2, 1, 50.0, 0.0, 1, 0),
    ]


@case
def fraud_by_account_profile():
    profiles = [
        ("a", "Ahorro", 70.0),
        ("a", "Nómina", 60.0),
        ("b", "Ahorro", -5.0),
        ("c", None, 9.0),
    ]
    accounts = [
        {"num_cuenta": account, "tipo_cuenta": account_type, "saldo": balance}
        for account, account_type, balance in profiles
    ] + [{}]
    rows = [
        *[make_fraud_transaction(num_cuenta="a", monto=2.0)] * 2,
        make_fraud_transaction(num_cuenta="b"),
        make_legit_transaction(num_cuenta="b"),
    ]
    return {
        "transacciones": [
            *rows,
            make_fraud_transaction(num_cuenta="z"),
            make_fraud_transaction(),
        ],
        "cuentas": accounts,
    }, [
        ("Ahorro", None, 2, 4, 3, 75.0, 4.0, 2, 70.0),
        (None, None, 1, 0, 0, None, 0.0, 0, 0.0),
    ]


@case
def fraud_by_account_vintage():
    opening_dates = [
        *((account, date(2023, 12, 31)) for account in "abcd"),
        ("a", date(2024, 5, 1)),
        ("e", None),
    ]
    alerts = [
        ("a", "2023-12-31"),
        ("a", "2024-04-01"),
        ("b", "2023-12-30"),
        ("b", "2024-04-01"),
    ]
    return {
        "cuentas": [
            {"num_cuenta": account, "fecha_apertura": day}
            for account, day in opening_dates
        ],
        "transacciones": [
            make_fraud_transaction(num_cuenta=account, fecha=at(day))
            for account, day in alerts
        ]
        * 2,
    }, [("2023-Q4", 0, 4, 1, 25.0), ("2023-Q4", 2, 4, 1, 50.0)]


@case
def fraud_amount_percentiles():
    rows = [
        make_fraud_transaction(monto=amount)
        for amount in (-10.0, 0.0, 0.0, 100.0, math.nan, None)
    ]
    return {
        "transacciones": [
            *rows,
            make_legit_transaction(monto=7.0, es_fraude_potencial=None),
        ]
    }, [
        (None, True, 4, -2.5, 0.0, 25.0, 85.0, 97.0, 100.0),
        (None, False, 1, *[7.0] * 6),
    ]


@case
def fraud_monthly_trend():
    days = ["2023-11-30"] * 2 + ["2023-12-01"] * 3 + ["2024-02-29"]
    rows = [
        make_fraud_transaction(fecha=at(day), canal="App", monto=10.0) for day in days
    ]
    return {
        "transacciones": [
            *rows,
            make_fraud_transaction(fecha=at("2020-01-01")),
            make_legit_transaction(canal="Web"),
        ]
    }, [
        ("App", "2023-11", 2, 20.0, None, None, 2.0, 20.0),
        ("App", "2023-12", 3, 30.0, 50.0, None, 2.5, 50.0),
        ("App", "2024-01", 0, 0.0, -100.0, None, 5 / 3, 0.0),
        ("App", "2024-02", 1, 10.0, None, None, 4 / 3, 10.0),
    ]


@case
def fraud_daily_spikes():
    counts = [
        ("App", 27, 28),
        ("App", 28, 3),
        ("Web", 27, 27),
        ("Web", 28, 3),
        ("ATM", 28, 2),
    ]
    rows = [
        make_fraud_transaction(canal=channel, fecha=NOON + day * DAY)
        for channel, day, n in counts
        for _ in range(n)
    ]
    return {"transacciones": [make_legit_transaction(), *rows]}, [
        ("Web", date(2024, 1, 29), 3, 27 / 28, 0.0)
    ]


@case
def alert_notification_delay():
    notifications = [
        (1, -1, True),
        (1, 3600, False),
        (2, 3601, None),
        (2, 9000, True),
        (2, 9000, True),
    ]
    return {
        "transacciones": [
            *(make_fraud_transaction(id_transaccion=n) for n in (1, 2, 3)),
            make_fraud_transaction(fecha=NOON + 40 * DAY),
        ],
        "notificaciones": [
            {
                "id_transaccion": n,
                "fecha_envio": NOON + delay * SECOND,
                "leida": is_read,
            }
            for n, delay, is_read in notifications
        ],
    }, [("2024-01", 3, 2, 1, 1, 3600.5, 3601.0)]


@case
def top_fraud_merchants():
    merchants = [" El\tSOL", "el  sol\n", "N/A", "N/A", "N/A", " ", *"abcdefghijk"]
    rows = [
        make_fraud_transaction(categoria="Ocio", comercio=merchant, monto=1.0)
        for merchant in merchants
    ]
    rows += [
        make_legit_transaction(categoria="Ocio", comercio="a"),
        make_legit_transaction(categoria="Salud", comercio="z"),
    ]
    tied_rows = [
        ("Ocio", rank, merchant, 1, 1, 100.0, 1.0)
        for rank, merchant in enumerate("bcdefghij", 2)
    ]
    return {"transacciones": rows}, [
        ("Ocio", 1, "el sol", 2, 2, 100.0, 2.0),
        *tied_rows,
    ]


@case
def fraud_loss_concentration():
    losses = [
        ("b", 0.1),
        ("b", 0.2),
        ("a", 0.3),
        ("c", 0.6),
        ("c", -9.0),
        (None, 9.0),
        ("d", 0.0),
    ]
    return {
        "transacciones": [
            make_fraud_transaction(num_cuenta=account, monto=amount)
            for account, amount in losses
        ]
    }, [
        ("c", 0.6, 1, 50.0, 4),
        ("a", 0.3, 2, 75.0, 7),
        ("b", 0.3, 3, 100.0, 10),
    ]


@case
def risk_threshold_backtest():
    rows = [
        make_fraud_transaction(monto=1000.0),
        make_fraud_transaction(monto=2000.0),
        make_legit_transaction(monto=10.0),
        make_legit_transaction(monto=3000.0),
    ]
    return {
        "transacciones": [
            *rows,
            make_fraud_transaction(monto=0.0),
            make_legit_transaction(monto=9e3, es_fraude_potencial=None),
        ]
    }, [
        (0.0, 4, 2, 50.0, 100.0, 100.0),
        (1000.0, 2, 1, 50.0, 50.0, 50.0),
        (2000.0, 1, 0, 0.0, 0.0, 50.0),
        (5000.0, 0, 0, None, 0.0, 0.0),
    ]


@case
def customer_fraud_profile():
    prior_year_time = at("2023-01-15")
    rows = [
        make_fraud_transaction(
            id_cliente=1, num_cuenta="a", comercio="x", canal="Web", monto=5000.0
        ),
        make_fraud_transaction(
            id_cliente=1,
            num_cuenta="a",
            comercio="X",
            canal="App",
            monto=5001.0,
            fecha=prior_year_time,
        ),
        *[make_legit_transaction(id_cliente=1, monto=-0.5)] * 2,
        make_fraud_transaction(id_cliente=3),
    ]
    return {
        "transacciones": rows,
        "clientes": [{"id_cliente": n} for n in (1, 1, 2, None)],
    }, [
        (1, 4, 1, 2, 10_000.0, "App", 2, 10_001.0, 1, prior_year_time, NOON, 2),
        (2, 0, 0, 0, 0.0, None, 0, 0.0, 0, None, None, 0),
    ]


@case
def fraud_hotspots():
    coordinates = (
        [(-0.01, 0.06)] * 3
        + [(0.01, 0.01)] * 4
        + [(0.06, 0.01)] * 2
        + [(0.11, 0.01)] * 3
    )
    rows = [
        make_fraud_transaction(latitud=lat, longitud=lon, monto=1.0)
        for lat, lon in coordinates + [(0.0, 0.0), (91.0, 5.0)] * 3
    ]
    return {"transacciones": rows}, [
        (-1, 1, 3, 3.0, -1, 1, 2, 7),
        (0, 0, 4, 4.0, -1, 1, 2, 7),
        (2, 0, 3, 3.0, 2, 0, 1, 3),
    ]


@case
def impossible_travel():
    # A degree along the equator is 111.19 km, which takes 444.8 seconds at 900 km/h.
    km_per_degree = 6371 * math.pi / 180
    waypoints = [(0, 1.0), (444, 2.0), (889, 3.0), (889, 3.5), (889, 4.5)]
    rows = [
        make_legit_transaction(
            id_transaccion=n,
            id_cliente=7,
            fecha=NOON + seconds * SECOND,
            latitud=0.0,
            longitud=lon,
        )
        for n, (seconds, lon) in enumerate([*waypoints, (890, 0.0)])
    ]
    second_time = NOON + 444 * SECOND
    last_time = NOON + 889 * SECOND
    return {"transacciones": rows * 2}, [
        (7, 1, second_time, 0, NOON, km_per_degree, 444.0),
        (7, 4, last_time, 3, last_time, km_per_degree, 0.0),
    ]


@case
def split_amounts():
    payments = [("a", 0, 4000.01), ("a", 1, 5000.0), ("a", 2, 4500.0), ("a", 3, 4000.0)]
    payments += [("b", 10, 4500.0), ("b", 11, 4500.0), ("b", 12, 4500.0)]
    rows = [
        make_legit_transaction(
            num_cuenta=account, fecha=NOON + hours * HOUR, monto=amount
        )
        for account, hours, amount in payments
    ]
    return {
        "transacciones": [
            *rows * 2,
            make_fraud_transaction(num_cuenta="a", monto=4000.01),
        ]
    }, [("a", NOON.date(), 3, 13_500.01, NOON, NOON + 2 * HOUR, 1)]


@case
def common_point_of_purchase():
    earliest = NOON - 720 * HOUR
    latest = NOON - SECOND
    purchases = [
        ("a", "", earliest),
        ("a", "", latest),
        ("b", "", latest),
        ("a", "old", earliest - SECOND),
    ]
    rows = [
        make_legit_transaction(num_cuenta=account, comercio=merchant, fecha=event_time)
        for account, merchant, event_time in purchases
    ]
    rows += [
        make_fraud_transaction(num_cuenta="a", comercio="same"),
        make_fraud_transaction(num_cuenta="a", fecha=NOON + DAY),
    ]
    return {"transacciones": rows}, [("", 1, 2, 50.0, earliest, latest)]


@case
def closed_account_activity():
    states = [state(1, 0, "Bloqueada"), state(2, 5, "Cancelada"), state(3, 5, "Activa")]
    rows = [
        make_legit_transaction(num_cuenta="a", fecha=event_time)
        for event_time in (NOON - SECOND, NOON, NOON + 5 * HOUR)
    ]
    return {"transacciones": rows, "cuentas_cambios": states}, [
        (1, NOON, "a", None, NOON, "Bloqueada")
    ]


@case
def audit_sample():
    rows = [
        make_fraud_transaction(id_transaccion=n, monto=5000.0)
        for n in [*range(30), 3, None]
    ] + [make_legit_transaction()]
    sampled_ids = sorted(
        range(30), key=lambda n: sha256(f"audit:{n}".encode()).digest()
    )[:25]
    return {"transacciones": rows}, [
        *(
            (True, None, "Medio", rank, n, 30, 1.2)
            for rank, n in enumerate(sampled_ids, 1)
        ),
        (False, None, None, 1, 1, 1, 1.0),
    ]


@case
def fraud_pattern_rules():
    rows = [make_fraud_transaction(canal="Web", fecha=at("2024-01-01 05:59"))] * 5 + [
        make_fraud_transaction(tipo="Pago", fecha=None)
    ] * 4
    rows += [make_legit_transaction(canal="Web", fecha=None)] * 5 + [
        make_legit_transaction(fecha=at("2024-01-01 00:00"))
    ] * 22
    return {"transacciones": rows}, [
        ("Web", None, None, None, None, 10, 5, 2.0),
        ("Web", None, None, True, None, 5, 5, 4.0),
    ]


@case
def source_column_profile():
    accounts = [
        {"num_cuenta": text, "saldo": math.nan}
        for text in ("NA", "NA", "na", "", "😀😀😀")
    ]
    empty_columns = {
        "transacciones": (
            "id_transaccion fecha id_cliente monto latitud longitud es_fraude_potencial "
            "fecha_registro",
            "num_cuenta tipo categoria comercio canal",
        ),
        "clientes": (
            "id_cliente fecha_nacimiento",
            "nombre apellido_paterno apellido_materno genero",
        ),
        "cuentas": ("id_cliente saldo fecha_apertura", "tipo_cuenta estatus"),
    }
    expected = [("cuentas", "num_cuenta", 5, 0, 4, 2, 3, 3)]
    for table, (non_string_columns, string_columns) in empty_columns.items():
        row_count = 5 if table == "cuentas" else 0
        expected += [
            (table, name, row_count, row_count, 0, 0, None, None)
            for name in non_string_columns.split()
        ]
        expected += [
            (table, name, row_count, row_count, 0, 0, None, 0)
            for name in string_columns.split()
        ]
    return {"cuentas": accounts}, expected


@case
def join_key_audit():
    return {
        "transacciones": [
            *[make_fraud_transaction(id_cliente=1, num_cuenta="01")] * 2,
            make_legit_transaction(num_cuenta="1", fecha=None),
        ],
        "clientes": [{"id_cliente": 1}] * 3 + [{}],
        "cuentas": [{"num_cuenta": "01"}],
        "tipo_cambio": [make_exchange_rate(1, None), make_exchange_rate(None, 17.0)],
    }, [
        ("clientes", "1", 3, 2, 2, 4),
        ("clientes", None, 1, 1, 0, 0),
        ("cuentas", "1", 0, 1, 0, 0),
        ("tipo_cambio", "2024-01-01", 0, 2, 2, 0),
        ("tipo_cambio", None, 0, 1, 0, 0),
    ]


@case
def report_inflation():
    rows = [
        make_fraud_transaction(id_cliente=1, monto=10.0),
        make_fraud_transaction(id_cliente=1, monto=12.0, fecha_registro=NOON),
    ]
    rows += [
        make_fraud_transaction(id_transaccion=2, fecha=None),
        make_legit_transaction(id_transaccion=2, fecha_registro=NOON),
    ]
    return {"transacciones": rows, "clientes": [{"id_cliente": 1}] * 2}, [
        ("2024-01", 4, 44.0, 1, 12.0, 300.0),
        ("NaT", 1, 0.0, 0, 0.0, None),
    ]


@case
def missing_rate_exposure():
    rows = [
        make_fraud_transaction(fecha=NOON + days * DAY, monto=10.0)
        for days in (0, 1, 1, 2)
    ] + [make_fraud_transaction(fecha=None)]
    rates = [
        make_exchange_rate(1, 17.0),
        make_exchange_rate(1, 18.0),
        make_exchange_rate(2, 0.0),
        make_exchange_rate(3, math.nan),
    ]
    return {"transacciones": [*rows, make_legit_transaction()], "tipo_cambio": rates}, [
        ("2024-01", 4, 40.0, 3, 30.0, 2, 75.0),
        ("NaT", 1, 0.0, 1, 0.0, 0, 100.0),
    ]


@case
def late_posting_report():
    delays = [
        -SECOND,
        0 * SECOND,
        HOUR,
        HOUR + SECOND,
        72 * HOUR,
        72 * HOUR + SECOND,
        366 * DAY,
    ]
    rows = [
        make_fraud_transaction(fecha_registro=NOON + delay, monto=3.0)
        for delay in delays
    ]
    rows += [
        make_fraud_transaction(),
        make_fraud_transaction(fecha=None),
        make_legit_transaction(fecha_registro=NOON + 40 * DAY),
    ]
    return {"transacciones": rows}, [("2024-01", 9, 1, 1, 2, 2, 3, 1, 3.0)]


@case
def staged_csv_type_inference():
    lines = [
        "header",
        ' 7 ,NA,9223372036854775808,007,1e3,TRUE,"a,b",1,"",inf,+.5,true',
        "1,short",
    ]
    lines.append('-8,,1,"8",2,false,NULL,true,nan,1,1.,1')
    staged_rows = [
        {"archivo": "f", "num_linea": n, "linea": line}
        for n, line in enumerate(lines, 1)
    ]
    return {"transacciones_csv": staged_rows}, [
        (1, "id_transaccion", 0, 2, 0, 0, 0, "bigint"),
        (2, "fecha", 2, 0, 0, 0, 0, "double"),
        (3, "id_cliente", 0, 1, 1, 0, 0, "double"),
        (4, "num_cuenta", 0, 2, 0, 0, 0, "bigint"),
        (5, "monto", 0, 1, 1, 0, 0, "double"),
        (6, "tipo", 0, 0, 0, 2, 0, "boolean"),
        (7, "categoria", 1, 0, 0, 0, 1, "string"),
        (8, "comercio", 0, 1, 0, 1, 0, "string"),
        (9, "canal", 2, 0, 0, 0, 0, "double"),
        (10, "latitud", 0, 1, 0, 0, 1, "string"),
        (11, "longitud", 0, 0, 2, 0, 0, "double"),
        (12, "es_fraude_potencial", 0, 1, 0, 1, 0, "string"),
    ]


@case
def transactions_deduplicate():
    rows = [
        make_fraud_transaction(monto=9.0, canal="App"),
        make_fraud_transaction(fecha_registro=NOON),
        make_legit_transaction(monto=1.0, fecha_registro=NOON),
    ]
    return {
        "transacciones": [*rows, *[make_legit_transaction(id_transaccion=None)] * 2]
    }, [
        (1, NOON, None, None, 1.0, *[None] * 6, False, NOON, 3),
        *[(None, NOON, *[None] * 9, False, None, 1)] * 2,
    ]


@case
def pending_alert_changes():
    change_log = [
        (1, "D", make_legit_transaction(id_transaccion=1)),
        (2, "U", make_fraud_transaction(id_transaccion=2, monto=6.0)),
        (3, "D", make_legit_transaction(id_transaccion=3)),
        (4, "U", make_fraud_transaction(id_transaccion=3, monto=5.0)),
        (5, "I", make_fraud_transaction(id_transaccion=4, monto=8.0)),
        (6, "U", make_legit_transaction(id_transaccion=5)),
    ]
    return {
        "transacciones": [
            make_fraud_transaction(id_transaccion=n, monto=5.0) for n in (1, 2, 3)
        ],
        "transacciones_cambios": [
            row | {"id_cambio": n, "operacion": operation}
            for n, operation, row in change_log
        ],
    }, [
        (1, 1, "withdrawn", 5.0, 0.0),
        (2, 2, "amended", 5.0, 6.0),
        (4, 5, "raised", 0.0, 8.0),
    ]


@case
def account_status_history():
    states = [state(9, 0, None), state(2, 1, None, saldo=5.0), state(3, 2, "Bloqueada")]
    states += [state(4, 2, "Activa"), state(5, 3, "activa")]
    return {"cuentas_cambios": states * 2}, [
        ("a", 1, None, None, NOON, NOON + 2 * HOUR, False),
        ("a", 2, None, "Activa", NOON + 2 * HOUR, NOON + 3 * HOUR, False),
        ("a", 3, None, "activa", NOON + 3 * HOUR, None, True),
    ]


@case
def alerts_account_state_as_of():
    states = [
        state(7, -1, "Activa", saldo=5.0),
        state(2, 0, "Z"),
        state(3, 0, "Bloqueada"),
        state(4, 1, "Z"),
    ]
    rows = [
        *[make_fraud_transaction(num_cuenta="a")] * 2,
        make_fraud_transaction(num_cuenta="a", fecha=NOON - DAY),
        make_legit_transaction(num_cuenta="a"),
    ]
    return {"transacciones": rows, "cuentas_cambios": states}, [
        *[(1, NOON, "a", None, NOON, None, None, "Bloqueada")] * 2,
        (1, NOON - DAY, "a", *[None] * 5),
    ]


@case
def usd_at_last_known_rate():
    rates = [
        make_exchange_rate(2, 15.0),
        make_exchange_rate(2, 16.0),
        make_exchange_rate(3, 0.0),
        make_exchange_rate(4, math.nan),
        make_exchange_rate(6, 99.0),
    ]
    return {
        "transacciones": [
            make_legit_transaction(monto=2.0),
            make_legit_transaction(monto=2.0, fecha=NOON + 4 * DAY),
        ],
        "tipo_cambio": rates,
    }, [
        (1, NOON, 2.0, False, None, None, None, None),
        (1, NOON + 4 * DAY, 2.0, False, date(2024, 1, 2), 16.0, 3, 0.12),
    ]


@case
def extract_change_capture():
    def expected_row(operation, transaction_id, amount, *row_counts):
        return (
            operation,
            transaction_id,
            NOON,
            None,
            None,
            amount,
            *[None] * 6,
            False,
            *row_counts,
        )

    change_log = [
        ("U", 1, None),
        ("U", 2, 6.0),
        ("D", 3, None),
        ("U", 4, math.nan),
        ("I", 5, None),
    ]
    return {
        "transacciones": [
            make_legit_transaction(id_transaccion=n) for n in (1, 1, 2, 3, 4, None)
        ],
        "transacciones_cambios": [
            make_legit_transaction(
                id_cambio=n,
                operacion=operation,
                id_transaccion=n,
                monto=amount,
                fecha_registro=NOON,
            )
            for operation, n, amount in change_log
        ],
    }, [
        expected_row("U", 1, None, 2, 1),
        *(expected_row("U", 2, None, 1, 0), expected_row("U", 2, 6.0, 0, 1)),
        *(expected_row("D", 3, None, 1, 0), expected_row("I", 5, None, 0, 1)),
    ]


@case
def pseudonymized_alerts():
    def compute_hmac(message):
        return hmac.new(b"example-secret", message.encode(), sha256).hexdigest()

    calendar_fields = NOON, "2024-01", 12, "Monday", "Enero", 2024
    return {
        "transacciones": [
            make_fraud_transaction(num_cuenta="", latitud=-19.41, longitud=180.5),
            make_legit_transaction(),
        ],
        "clientes": [{"nombre": "Ana", "genero": "F"}],
    }, [
        (
            compute_hmac("id_transaccion:1"),
            *calendar_fields,
            *[None] * 8,
            -19.5,
            None,
            None,
            "F",
            None,
            None,
        )
        + (compute_hmac("num_cuenta:"), None, None, None)
    ]
