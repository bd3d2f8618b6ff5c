"""Edge-case tests for column expressions."""

from __future__ import annotations

import hmac
import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import at, frame
from vigia.functions import bands, dates, geo, money, parsing, text
from vigia.functions.tokens import hmac_sha256
from vigia.schemas import BIGINT, DATE, DOUBLE, INT


def assert_column_mapping(spark, column_fn, input_type, expected):
    df = frame(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_risk_level_upper_bounds_are_inclusive(spark):
    expected = {-1.0: None, 0.0: None, 0.01: "Bajo", 1000.0: "Bajo", 1000.01: "Medio"}
    expected |= {5000.0: "Medio", 5000.01: "Alto", math.inf: "Alto", None: None}
    assert_column_mapping(spark, bands.risk_level, "double", expected)


def test_age_segments_cover_ages_1_to_120(spark):
    young, adult, senior = bands.AGE_LABELS
    expected = {
        0: None,
        1: young,
        29: young,
        30: adult,
        59: adult,
        60: senior,
        120: senior,
    }
    assert_column_mapping(
        spark, bands.age_segment, "bigint", expected | {121: None, None: None}
    )


def test_age_uses_365_day_years_and_floors_negatives(spark):
    expected = {
        date(1995, 1, 10): 29,
        date(1995, 1, 9): 30,
        date(2025, 1, 2): -1,
        None: None,
    }
    assert_column_mapping(
        spark,
        lambda birth_date: dates.age_years(birth_date, date(2025, 1, 1)),
        "date",
        expected,
    )


def test_cents_are_rounded_half_to_even_on_the_scaled_double(spark):
    expected = {0.125: 0.12, 0.135: 0.14, 1.015: 1.01, -0.125: -0.12, None: None}
    assert_column_mapping(spark, money.round_half_even, "double", expected)


def test_binary_rounding_matches_python_round(spark):
    rates = [fraud_count / 80_000 * 100 for fraud_count in range(1, 400)] + [
        12345.67895
    ]
    expected = {rate: round(rate, 4) for rate in rates}
    assert_column_mapping(
        spark, lambda rate: money.round_binary_value(rate, 4), "double", expected
    )


def test_to_usd_returns_null_for_zero_exchange_rate(spark):
    expected = {16.0: 0.12, 0.0: None, None: None}
    assert_column_mapping(
        spark, lambda rate: money.to_usd(lit(2.0), rate), "double", expected
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1] * 10, 1.0),
        ([None], 0.0),
        ([0.004, 0.004], 0.008),
        ([1e300, 0.25, -1e300], 0.25),
        ([math.inf, 1.0], math.inf),
    ],
)
def test_money_totals_are_exact(spark, amounts, expected):
    df = frame(spark, "monto double", [(amount,) for amount in amounts])
    assert df.agg(money.sum_money("monto")).first()[0] == expected


def test_timestamps_in_dst_gap_are_not_shifted(cluster_like):
    dst_gap_timestamp = at("2023-03-12 02:30:00.000007")
    df = frame(cluster_like, "t timestamp_ntz", [(dst_gap_timestamp,)]).select(
        dates.from_micros(dates.micros("t")),
        dates.seconds_between(dates.timestamp_literal(at("2023-03-12 01:30")), "t"),
        dates.is_night("t"),
        dates.weekday_name("t"),
        dates.month_name("t"),
    )
    assert tuple(df.first()) == (
        dst_gap_timestamp,
        3600.000007,
        True,
        "Sunday",
        "Marzo",
    )


def test_year_month_maps_null_timestamps_to_nat(spark):
    expected = {
        at("2022-12-31 23:59:59"): "2022-12",
        at("0987-01-05"): "0987-01",
        None: "NaT",
    }
    assert_column_mapping(spark, dates.year_month, "timestamp_ntz", expected)


def test_period_index_uses_floor_division_before_epoch(spark):
    expected = {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 10: 1}
    assert_column_mapping(
        spark, lambda instant: dates.period_index(instant, 10), "bigint", expected
    )


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_number,
            {" 1.25e3 ": 1250.0, "-.5": -0.5, "+7.": 7.0},
            [
                "$1,250.00",
                "1,5",
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "0x1p3",
                "1\n",
                ".",
                "",
            ],
        ),
        (
            parsing.parse_identifier,
            {
                "100042.0": 100042,
                " 007 ": 7,
                "-3.0 ": -3,
                "9223372036854775807": 2**63 - 1,
            },
            ["1.5", "1.00", "1e3", "9223372036854775808", "\t1", "١", ""],
        ),
        (
            parsing.parse_flag,
            {"True": True, "tRUE": True, "1": True, "FALSE": False, "0": False},
            ["t", "yes", " true", "1.0", ""],
        ),
        (
            parsing.parse_exact_timestamp,
            {
                "2024-02-29": at("2024-02-29"),
                "2024-10-01T08:00:09": at("2024-10-01 08:00:09"),
            },
            [
                "2023-02-29",
                "2024",
                "14/10/2024",
                "2024-10-01 08:00",
                "2024-10-01 24:00:00",
            ],
        ),
        (
            parsing.parse_day_month_year,
            {"3/1/2022": date(2022, 1, 3), "01/02/2022": date(2022, 2, 1)},
            [
                "31/02/2022",
                "2022-01-03",
                "3/1/22",
                "003/1/2022",
                "3/1/2022 x",
                "1/1/0000",
            ],
        ),
        (
            lambda value: parsing.parse_timestamp(value, "dd/MM/yyyy HH:mm"),
            {"14/10/2024 08:30": at("2024-10-14 08:30")},
            ["2024-10-14", "never"],
        ),
        (
            parsing.null_if_missing,
            {" ": " ", "na": "na", "NaT": "NaT", " NA": " NA"},
            parsing.MISSING_TOKENS,
        ),
        (
            lambda value: parsing.parse_as(value, BIGINT),
            {"12.0": 12},
            ["1.2.0", "1.5", "NA"],
        ),
        (lambda value: parsing.parse_as(value, INT), {"23": 23}, ["3000000000"]),
        (
            lambda value: parsing.parse_as(value, DOUBLE),
            {"1.0E7": 1e7},
            ["NAN", "nan", "x"],
        ),
        (
            lambda value: parsing.parse_as(value, DATE),
            {"2022-01-03": date(2022, 1, 3)},
            ["soon"],
        ),
        (text.merchant_name, {" Café\t\r\n  SOL ": "café sol"}, ["", " \n", " N/A"]),
        # These contact details are synthetic test data.
        (
            text.phone_number,
            {"(000) 000-0012": "0000000012"},
            ["s/n", "+00 0000000012"],
        ),
        (text.email_address, {"Ana@Buzon.Test ": "ana@buzon.test"}, ["sin correo"]),
    ],
)
def test_parsers_return_null_for_invalid_input(spark, parse, readable, unreadable):
    assert_column_mapping(
        spark, parse, "string", readable | dict.fromkeys([*unreadable, None])
    )


def test_split_record_follows_rfc_4180(spark):
    escaped_quotes = '""' * 50_000
    expected = {
        'a,"b,""c""\nd",': ["a", 'b,"c"\nd', ""],
        ",,": ["", "", ""],
        f'"{escaped_quotes}"': ['"' * 50_000],
        'a,"unclosed': None,
        'stray"quote,b': None,
    }
    assert_column_mapping(spark, parsing.split_record, "string", expected)


def test_great_circle_distances(spark):
    def distance_from_origin(longitude):
        return F.round(geo.haversine_km((lit(0.0), lit(0.0)), (lit(0.0), longitude)), 1)

    assert_column_mapping(
        spark,
        distance_from_origin,
        "double",
        {0.0: 0.0, 1.0: 111.2, 180.0: 20015.1, None: None},
    )


# These secrets are dummy test values.
@pytest.mark.parametrize("secret", ["ñ", "k" * 64, "k" * 65])
def test_hmac_sha256_matches_standard_library(spark, secret):
    (token,) = spark.range(1).select(hmac_sha256(lit("año 😀"), secret)).first()
    assert token == hmac.new(secret.encode(), "año 😀".encode(), "sha256").hexdigest()
