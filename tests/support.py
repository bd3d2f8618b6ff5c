"""Shared test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import csv
import math
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigia.schemas import DOUBLE, SOURCE_TABLES

DATA_SETS = ("sample", "hostile", "boundary", "empty")

_NAN_AS_NULL = "if(isnan({0}), NULL, {0}) AS {0}"
_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from `rows` and a DDL schema string (`name type, ...`)."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_csv_records(dataset_dir: Path) -> list[list[str]]:
    """Read the records of a CSV dataset in file order without Spark, skipping headers."""
    records = []
    for part_file in sorted(dataset_dir.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def make_arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the schema of source table `name`. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_TABLES[name]))


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SOURCE_TABLES[name])


def write_tables(data_dir: os.PathLike, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write `tables` to `data_dir` as Parquet and return its path. Other source tables are empty."""
    for name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per source table, converting NaN to null."""
    connection = duckdb.connect()
    for name, schema in SOURCE_TABLES.items():
        select_list = ", ".join(
            _NAN_AS_NULL.format(f.name) if f.dataType == DOUBLE else f.name
            for f in schema
        )
        path = f"{data_dir}/{name}.parquet"
        connection.execute(f"CREATE VIEW {name} AS SELECT {select_list} FROM '{path}'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for index, (actual_row, expected_row) in enumerate(
        zip(actual, expected, strict=False)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"row {index} of {len(actual)} and {len(expected)}: {actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == list(expected.columns), (
            result.columns,
            expected.columns,
        )
        actual_types = [
            _SQL_TYPES.get(dtype, dtype.upper()) for _, dtype in result.dtypes
        ]
        assert actual_types == [str(dtype) for dtype in expected.types], (
            actual_types,
            expected.types,
        )
        assert_same_rows(result, expected.fetchall())


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan: the initial plan, or the final one once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "double" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
