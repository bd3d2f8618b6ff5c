"""Point-in-time account state, built from a change log with duplicate and out-of-order entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from vigia.functions.dates import micros
from vigia.operators.folds import window_min
from vigia.operators.joins import with_size_statistics
from vigia.operators.latest import max_row_per_key
from vigia.operators.ordered import OrderedGroups, as_of_join
from vigia.schemas import ACCOUNT_STATE

_TRACKED_COLUMNS = ("tipo_cuenta", "estatus")


def build_status_history(change_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's type and status, without gaps or overlaps.

    Entries with the same effective time are deduplicated to the last one logged. A balance change
    alone does not create a new version.
    """

    def deduplicate_entries(entries: DataFrame) -> DataFrame:
        return max_row_per_key(
            entries, ["num_cuenta", "valid_from"], ["id_cambio", *_TRACKED_COLUMNS]
        )

    is_new_version = col("previous").isNull()
    for name in _TRACKED_COLUMNS:
        is_new_version |= ~col(name).eqNullSafe(col(f"previous.{name}"))

    return (
        OrderedGroups.of(
            change_log.withColumnRenamed("vigente_desde", "valid_from"), "num_cuenta"
        )
        .transform(deduplicate_entries)
        .with_previous(["valid_from"], *_TRACKED_COLUMNS)
        .transform(lambda df: df.filter(is_new_version).drop("previous", "id_cambio"))
        .with_position(["valid_from"], "version")
        .with_preceding([desc("valid_from")], valid_to=window_min(col("valid_from")))
        .rows()
        .select("num_cuenta", "version", *_TRACKED_COLUMNS, "valid_from", "valid_to")
        .withColumn("is_current", col("valid_to").isNull())
    )


def with_account_state_as_of(
    transactions: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Join each transaction to the account state in effect at its time, or nulls if none was."""
    passthrough_columns = ["id_transaccion", "fecha", "num_cuenta", "monto"]
    with_state = as_of_join(
        with_size_statistics(
            transactions.select(*passthrough_columns), "dated-transactions"
        ),
        change_log,
        ["num_cuenta"],
        at=micros("fecha"),
        event_at=micros("vigente_desde"),
        value=struct("id_cambio", "vigente_desde", *ACCOUNT_STATE.names),
        name="state",
    )
    return with_state.select(*passthrough_columns, "state.*").drop("id_cambio")
