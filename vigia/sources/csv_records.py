"""Parse and validate transaction records from untrusted staged CSV files.

Records arrive either as table rows or as files in a directory. Both readers return `archivo`,
one string column per field and `malformed`, which holds the raw record if it does not have
exactly the expected fields and is null otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from vigia.functions.parsing import null_if_missing, parse_strict
from vigia.schemas import TRANSACTION_RECORD
from vigia.sources import files
from vigia.sources.csv_dialect import is_well_formed, with_fields
from vigia.sources.csv_lines import split_records

FIELD_NAMES = TRANSACTION_RECORD.names
HEADER_LINE_NUMBER = 1


def extract_records(lines_df: DataFrame) -> DataFrame:
    """Parse staged lines (`archivo`, `num_linea`, `linea`) into records, skipping headers."""
    return with_fields(
        lines_df.filter(col("num_linea") != HEADER_LINE_NUMBER), "linea", FIELD_NAMES
    )


def stream_file_paths(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the `path` of each new file in the landing directory."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .load(landing_dir, maxFilesPerTrigger=files_per_batch)
        .select("path")
    )


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the non-empty records of one or more files, skipping headers."""
    records_df = with_fields(
        split_records(spark, list(map(files.literal, paths))), "text", FIELD_NAMES
    )
    # Spark percent-encodes the path but not its plus signs, which would be decoded as spaces.
    encoded_name = replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    file_name = url_decode(encoded_name).alias("archivo")
    return records_df.select(file_name, *FIELD_NAMES, "malformed")


def parse_fields() -> dict[str, Column]:
    """Return a typed expression for each field, null if the value is missing or unparseable."""
    return {f.name: parse_strict(col(f.name), f.dataType) for f in TRANSACTION_RECORD}


def accepted(records_df: DataFrame) -> DataFrame:
    """Return well-formed records as typed rows, counting unparseable values in `bad_fields`."""
    supplied_count = sum(
        null_if_missing(col(name)).isNotNull().cast("int") for name in FIELD_NAMES
    )
    parsed_count = sum(col(name).isNotNull().cast("int") for name in FIELD_NAMES)
    return (
        records_df.filter(is_well_formed())
        .withColumns({**parse_fields(), "_supplied": supplied_count})
        .select(
            "archivo",
            *FIELD_NAMES,
            (col("_supplied") - parsed_count).alias("bad_fields"),
        )
    )


def quarantined(records_df: DataFrame) -> DataFrame:
    """Return the file name and raw text of each malformed record."""
    return records_df.filter(~is_well_formed()).select(
        "archivo", col("malformed").alias("linea")
    )
