"""The CSV dialect of all staged and published files: RFC 4180 in UTF-8, with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, col, explode, get, when

from vigia.functions.parsing import CSV_FIELD_PATTERN, split_record

# Spark's defaults would escape with backslashes, trim spaces and end a record at any line break.
READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Limit the file size, because each part file is read by a single task.
    "maxRecordsPerFile": 500_000,
}


def explode_record_fields(
    record: Column, field_pattern: str = CSV_FIELD_PATTERN
) -> Column:
    """Wrap `split_record` in a generator so Spark evaluates it once per record, not per filter."""
    return explode(array(split_record(record, field_pattern)))


def with_fields(
    records_df: DataFrame, text_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Replace the CSV record in `text_col` with one column per field and a `malformed` column.

    `malformed` holds the raw record if it does not parse into exactly the expected number of
    fields, and is null otherwise.
    """
    fields = col("_fields")
    well_formed = array_size(fields).eqNullSafe(len(field_names))
    return records_df.withColumn(
        "_fields", explode_record_fields(col(text_col))
    ).select(
        *(name for name in records_df.columns if name != text_col),
        *(get(fields, index).alias(name) for index, name in enumerate(field_names)),
        when(~well_formed, col(text_col)).alias("malformed"),
    )


def is_well_formed() -> Column:
    """Return a predicate that matches records with exactly the expected fields."""
    return col("malformed").isNull()
