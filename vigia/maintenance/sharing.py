"""Pseudonymization of the alert table for sharing outside the fraud team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, when

from vigia.functions.tokens import hmac_sha256

_NAME_COLUMNS = ("nombre", "apellido_paterno", "apellido_materno")
_TOKEN_COLUMNS = {
    "id_transaccion": "transaction_token",
    "id_cliente": "customer_token",
    "num_cuenta": "account_token",
}
_COORDINATE_LIMITS = {"latitud": 90, "longitud": 180}


def pseudonymize(alerts: DataFrame, secret: str) -> DataFrame:
    """Drop names, replace keys with HMAC tokens and round coordinates down to 0.1 degree.

    Tokens are deterministic for a given secret, so recipients can still group and join on them.
    """
    tokens = {
        key: hmac_sha256(concat(lit(f"{key}:"), col(key).cast("string")), secret)
        for key in _TOKEN_COLUMNS
    }
    coordinates = {
        name: when(F.abs(name) <= limit, floor(col(name) * 10) / 10)
        for name, limit in _COORDINATE_LIMITS.items()
    }
    return (
        alerts.drop(*_NAME_COLUMNS)
        .withColumns(tokens | coordinates)
        .withColumnsRenamed(_TOKEN_COLUMNS)
    )
