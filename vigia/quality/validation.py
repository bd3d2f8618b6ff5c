"""Validation of transactions before reporting, with a quarantine for invalid rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from vigia.functions.geo import has_valid_coordinates
from vigia.operators.joins import lookup_join, with_size_statistics
from vigia.sources.scratch import materialize

_ACCOUNT_HOLDER_KEYS = ["num_cuenta", "id_cliente"]


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and quarantined row counts do not sum to the input row count."""


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows of a validated table, as written to storage."""

    accepted: DataFrame
    quarantine: DataFrame


def with_rejection_reasons(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add `reasons`, the comma-separated failed rules (empty if valid), preserving row count."""
    id_counts = (
        transactions.dropna(subset="id_transaccion").groupBy("id_transaccion").count()
    )
    duplicate_ids = (
        id_counts.filter(col("count") > 1)
        .drop("count")
        .withColumn("_repeated", lit(True))
    )
    # Join back only the invalid keys, so the rows of a mostly clean table are never shuffled.
    joined = lookup_join(
        transactions,
        with_size_statistics(duplicate_ids, "repeated-ids"),
        "id_transaccion",
    )
    mismatched_holders = materialize(
        _find_mismatched_holders(transactions, customers, accounts), "holders"
    )
    joined = lookup_join(
        joined,
        mismatched_holders,
        _ACCOUNT_HOLDER_KEYS,
        match_nulls=True,
        keys_like=transactions,
    )
    has_partial_coordinates = col("latitud").isNull() != col("longitud").isNull()
    reasons = concat_ws(
        ",",
        when(col("id_transaccion").isNull(), "no_id"),
        when(col("_repeated"), "repeated_id"),
        when(col("fecha").isNull(), "no_date"),
        when(col("monto").isNull() | (col("monto") <= 0), "bad_amount"),
        when(has_partial_coordinates | ~has_valid_coordinates(), "bad_position"),
        "_holder_reasons",
    )
    return joined.select(*transactions.columns, reasons.alias("reasons"))


def validate(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame, path: str
) -> ValidationResult:
    """Write `verdict=accepted` and `verdict=quarantine` under `path` and verify the row count."""
    validated = with_rejection_reasons(transactions, customers, accounts).withColumn(
        "verdict", when(col("reasons") == "", "accepted").otherwise("quarantine")
    )
    validated.write.mode("overwrite").partitionBy("verdict").parquet(path)

    stored = transactions.sparkSession.read.schema(validated.schema).parquet(path)
    written_count = stored.count()
    expected_count = transactions.count()
    if written_count != expected_count:
        raise RowCountMismatchError(
            f"{written_count} rows were accepted or quarantined, out of {expected_count}"
        )
    return ValidationResult(
        accepted=stored.filter(col("verdict") == "accepted").drop("verdict", "reasons"),
        quarantine=stored.filter(col("verdict") == "quarantine").drop("verdict"),
    )


def _find_mismatched_holders(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the transactions' (account, customer) pairs that fail referential integrity checks."""
    reference_keys = {
        "owner": accounts.select(*_ACCOUNT_HOLDER_KEYS),
        "account": accounts.select("num_cuenta"),
        "customer": customers.select("id_cliente"),
    }
    pairs = joined = materialize(
        transactions.select(*_ACCOUNT_HOLDER_KEYS).distinct(), "holders"
    )
    for flag_column, keys_df in reference_keys.items():
        lookup = keys_df.distinct().withColumn(flag_column, lit(True))
        joined = lookup_join(joined, lookup, keys_df.columns, keys_like=pairs)
    reasons = concat_ws(
        ",",
        when(col("customer").isNull(), "unknown_customer"),
        when(col("account").isNull(), "unknown_account"),
        when(col("customer") & col("account") & col("owner").isNull(), "not_owner"),
    )
    return joined.filter(reasons != "").select(
        *_ACCOUNT_HOLDER_KEYS, reasons.alias("_holder_reasons")
    )
