"""Change data capture by diffing two full snapshots, for a source without a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from vigia.maintenance.corrections import ID_COLUMN
from vigia.operators.ordered import OrderedGroups
from vigia.schemas import TRANSACTION_RECORD


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the records whose count differs between the snapshots, ignoring posting time.

    `operacion` is `I` if the id is new, `D` if it was removed and otherwise `U`, so an update
    yields two rows. A record with a null id is `I` if its count increased and `D` if it decreased.
    """
    record_columns = TRANSACTION_RECORD.names
    is_later = col("is_later")
    count_before = col("copies_before")
    count_after = col("copies_after")
    combined = old_snapshot.select(*record_columns, lit(False).alias("is_later")).union(
        new_snapshot.select(*record_columns, lit(True))
    )
    count_aggs = (
        count_if(~is_later).alias("copies_before"),
        count_if(is_later).alias("copies_after"),
    )
    operation = (
        when(
            col(ID_COLUMN).isNull(),
            when(count_after > count_before, "I").otherwise("D"),
        )
        .when(col("id_before") == 0, "I")
        .when(col("id_after") == 0, "D")
        .otherwise("U")
    )
    return (
        OrderedGroups.of(combined, ID_COLUMN)
        .transform(lambda df: df.groupBy(*record_columns).agg(*count_aggs))
        .with_overall("id_before", F.sum(count_before))
        .with_overall("id_after", F.sum(count_after))
        .rows()
        .filter(count_before != count_after)
        .select(
            operation.alias("operacion"), *record_columns, count_before, count_after
        )
    )
