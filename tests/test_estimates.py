"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_query, get_sample_dir
from vigia.estimates import queries
from vigia.estimates.sketches import HEAVY_HITTER_COLUMNS, QUANTILES


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request, hostile_dir, empty_dir):
    data_dirs = {
        "sample": get_sample_dir("sf0.1"),
        "hostile": hostile_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_distinct_customer_counts_are_within_three_percent(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT id_cliente),
            count(DISTINCT id_cliente) FILTER (es_fraude_potencial)
        FROM (
            SELECT *, unnest([strftime(fecha, '%Y-%m'), strftime(fecha, '%Y'), 'all']) AS period
            FROM transacciones WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL
        )
        GROUP BY period ORDER BY period
    """
    estimates = sorted(queries.approx_customers_affected(spark, data_dir).collect())
    for estimate, expected in zip(
        estimates, run_duckdb_query(data_dir, exact_sql), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT categoria, year(fecha), list(monto ORDER BY monto)
        FROM transacciones WHERE monto IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        (category, year): amounts
        for category, year, amounts in run_duckdb_query(data_dir, exact_sql)
    }
    for row in queries.approx_amount_quantiles(spark, data_dir).collect():
        amounts = amounts_by_group.pop((row.categoria, row.anio))
        assert row.filas == len(amounts)
        assert (row.min_amount, row.max_amount) == (amounts[0], amounts[-1])
        for name, fraction in QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (fraction + 0.001) * row.filas + 1
            assert upper_rank >= (fraction - 0.001) * row.filas - 1
    assert not amounts_by_group


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    heavy_hitters = {
        row[:3]: row[3:]
        for row in queries.approx_heavy_hitters(spark, data_dir).collect()
    }
    for scope, condition in (("all", "true"), ("flagged", "es_fraude_potencial")):
        for column in HEAVY_HITTER_COLUMNS:
            exact_sql = f"SELECT {column}::VARCHAR, count(*) FROM transacciones WHERE {condition}"
            exact_sql += " GROUP BY ALL"
            counts = dict(run_duckdb_query(data_dir, exact_sql))
            total_rows = sum(counts.values())
            for value in counts.keys() - {None}:
                estimate = heavy_hitters.pop((scope, column, value), None)
                if estimate is None:
                    assert counts[value] < 0.005 * total_rows
                else:
                    assert counts[value] >= 0.004 * total_rows
                    assert estimate == (
                        total_rows,
                        pytest.approx(counts[value], abs=0.001 * total_rows),
                    )
    assert not heavy_hitters
