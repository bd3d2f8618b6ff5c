"""Keyed hashing for tokenizing identifiers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, unhex

# The SHA-256 block size and the RFC 2104 ipad and opad bytes, which are XORed with the key.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(message: Column, secret: str) -> Column:
    """Return the HMAC-SHA-256 of `message` as lowercase hex, or null for null input.

    The padded secret appears in the query plan, so treat Spark's event logs as equally sensitive.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def keyed_hash(pad: int, data: Column) -> Column:
        return sha2(concat(lit(bytes(byte ^ pad for byte in key)), data), 256)

    return keyed_hash(_OUTER_PAD, unhex(keyed_hash(_INNER_PAD, message.cast("binary"))))
