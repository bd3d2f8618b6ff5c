"""Tests comparing corpus queries with their SQL equivalents run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.support import assert_same_rows, get_sample_dir
from vigia.llm.queries import near_duplicate_groups, nearest_embeddings
from vigia.statements import load_sql


@pytest.mark.parametrize("query", [near_duplicate_groups, nearest_embeddings])
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(load_sql(query.__name__))
        result = query(spark, data_dir)
        assert result.columns == list(expected.columns)
        assert_same_rows(result, expected.fetchall())
