"""Parse and stage the central bank's daily peso-dollar exchange rate feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vigia.functions.parsing import parse_day_month_year, parse_number
from vigia.sources.csv_datasets import write_dataset
from vigia.sources.preamble import (
    LATIN_1,
    decoded_lines,
    read_lines,
    records_after_preamble,
)

RATE_COLUMN = "tipo_cambio_mxn_usd"

# Layout of the downloaded file, and the source label and dataset name of the staged rates.
PREAMBLE_LINE_COUNT = 18
SOURCE_LABEL = "Banco de México — SIE CF373"
STAGED_RATES_DATASET = "tipo_cambio_banxico"


def extract_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Decode the lines of a download archived as a table of `num_linea` and raw `contenido`."""
    return decoded_lines(archive_df, col("num_linea"), col("contenido"), LATIN_1)


def parse_rates(lines_df: DataFrame) -> DataFrame:
    """Return the `position`, `fecha` and rate of each line with a valid date and a finite number.

    Duplicate dates and zero rates are kept, and dates without a rate are not filled.
    """
    return (
        records_after_preamble(lines_df, PREAMBLE_LINE_COUNT, ["fecha", RATE_COLUMN])
        .withColumn("fecha", parse_day_month_year(col("fecha")))
        .withColumn(RATE_COLUMN, parse_number(col(RATE_COLUMN)))
        .dropna()
    )


def add_source_label(df: DataFrame, label: str = SOURCE_LABEL) -> DataFrame:
    """Add a `fuente` column that identifies the source of the rates."""
    return df.withColumn("fuente", lit(label))


def stage_rates(spark: SparkSession, download_path: str, staged_path: str) -> int:
    """Clean a downloaded file, stage it in ascending date order and return the record count."""
    sorted_df = parse_rates(read_lines(spark, download_path)).orderBy(
        "fecha", "position"
    )
    return write_dataset(add_source_label(sorted_df.drop("position")), staged_path)
