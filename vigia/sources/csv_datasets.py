"""Read and write the UTF-8 CSV datasets passed between pipeline stages.

A dataset is stored at `<folder>/<name>.csv`. This module writes a directory of part files, but can
also read a single file or an externally written directory with a `_SUCCESS` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from vigia.functions.parsing import LENIENT_FIELD_PATTERN, parse_as
from vigia.operators.inference import with_inferred_types
from vigia.schemas import quote_identifier
from vigia.sources import files
from vigia.sources.csv_dialect import READ_OPTIONS, WRITE_OPTIONS, explode_record_fields
from vigia.sources.csv_lines import split_records
from vigia.sources.scratch import RowCounter

_MANIFEST_FILE = "_seal.json"


class MissingInputError(FileNotFoundError):
    """Raised when an input is missing or the job that wrote it did not finish."""


def dataset_path(directory: str, name: str) -> str:
    """Return the path of dataset `name` in a staging or output directory."""
    return f"{directory}/{name}.csv"


def write_dataset(df: DataFrame, path: str, *, time_of_day: bool = True) -> int:
    """Overwrite a dataset and return its record count.

    If `time_of_day` is false, timestamps are written as `yyyy-MM-dd`. Nested values are serialized
    as JSON.
    """
    serialized_columns = {}
    for field in df.schema:
        column = col(quote_identifier(field.name))
        if isinstance(field.dataType, TimestampType | TimestampNTZType):
            serialized_columns[field.name] = column.cast(
                "string" if time_of_day else "date"
            )
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            serialized_columns[field.name] = to_json(column)
    counter = RowCounter(df.withColumns(serialized_columns))
    # Quote single-column output: an unquoted null would be an empty line, which readers skip.
    writer = counter.rows.write.options(**WRITE_OPTIONS, quoteAll=len(df.columns) == 1)
    writer.csv(path, mode="overwrite")
    files.write_record(
        df.sparkSession, f"{path}/{_MANIFEST_FILE}", _seal(df.sparkSession, path)
    )
    return counter.count


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as string columns, with the same result for any file size or input splits.

    A quote inside an unquoted field is treated as a literal, quoted line breaks are preserved, and
    missing trailing fields are null. A record with too many fields or an unclosed quote fails the
    job that reads it, with the file path and record text in the error message.
    """
    if not files.is_complete(spark, path):
        raise MissingInputError(f"{path} is missing or was not written to its end")
    native_csv_df = spark.read.options(**READ_OPTIONS).csv(path)
    if _matches_manifest(spark, path):
        return native_csv_df
    column_names = native_csv_df.columns
    fields = col("fields")
    error_message = format_string("unreadable record in %s: %.300s", "file", "text")
    return (
        split_records(spark, [path])
        .withColumn("fields", explode_record_fields(col("text"), LENIENT_FIELD_PATTERN))
        .filter(
            when(array_size(fields) <= len(column_names), True).otherwise(
                raise_error(error_message)
            )
        )
        .select(
            *(
                nullif(get(fields, i), lit("")).alias(name)
                for i, name in enumerate(column_names)
            )
        )
    )


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the columns in `schema` as their declared types and drop all other columns."""
    return raw_df.select(
        *(parse_as(col(f.name), f.dataType).alias(f.name) for f in schema)
    )


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a dataset with `schema`, or infer the types from all records if none is given."""
    raw_df = read_text(spark, path)
    return (
        with_inferred_types(raw_df)
        if schema is None
        else cast_to_schema(raw_df, schema)
    )


def _seal(spark: SparkSession, path: str) -> dict[str, dict[str, int]]:
    return {"sizes": files.get_file_sizes(spark, path)}


def _matches_manifest(spark: SparkSession, path: str) -> bool:
    """Return whether the file names and sizes match the manifest written by `write_dataset`.

    Matching files are well formed and each is small enough for one task, so Spark's faster native
    CSV reader is safe to use.
    """
    manifest_path = f"{path}/{_MANIFEST_FILE}"
    return files.exists(spark, manifest_path) and files.read_record(
        spark, manifest_path
    ) == _seal(spark, path)
