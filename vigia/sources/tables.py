"""Batch and streaming readers for the bank's Parquet source tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from vigia.functions.money import nan_to_null
from vigia.schemas import DOUBLE, SOURCE_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema, replacing NaN with null."""
    return replace_nan_with_null(
        spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory, in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions fact table, the main input of most jobs."""
    return read_table(spark, data_dir, "transacciones")


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, **options: Any
) -> DataFrame:
    """Stream table `name` from the Parquet files that arrive in the landing directory.

    `options` are passed to Spark's file source, for example `maxBytesPerTrigger`.
    """
    reader = spark.readStream.schema(SOURCE_TABLES[name]).options(**options)
    return replace_nan_with_null(reader.parquet(landing_dir))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a run manifest, without starting Python workers."""
    row_structs = [struct(*map(lit, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*row_structs).cast(ArrayType(schema)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, as every job expects of its input."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: nan_to_null(col(name)) for name in double_columns})
