"""Helpers for comparing query results regardless of row order."""

import pytest

from tests.tables import connect_duckdb


def collect_sorted_rows(df, *columns):
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        expected = _sort_rows(result.fetchall())
    assert collect_sorted_rows(df) == [
        tuple(pytest.approx(v, 1e-9) if isinstance(v, float) else v for v in r)
        for r in expected
    ]


def fetch_sql_rows(sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
