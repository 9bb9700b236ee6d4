"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math

import duckdb

from crankline.queries import sql
from crankline.sources import datasets

DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def query_duckdb(data_dir, query):
    """Return the DuckDB relation for `query`, which may reference the datasets in `data_dir` and the shared CTEs."""
    connection = duckdb.connect()
    for dataset in datasets.ALL:
        connection.execute(
            f"CREATE VIEW {dataset.name} AS SELECT * FROM '{dataset.path_in(str(data_dir))}'"
        )
    return connection.sql(sql.with_ctes(query))


def _sort_key(row):
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [
        float(f"{value:.8g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` has the same schema and rows as the DuckDB result of `query`, and return the row count."""
    expected = query_duckdb(data_dir, query)
    actual_types = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_types == list(
        zip(expected.columns, map(str, expected.types))
    ), f"{actual_types} != {expected.types}"
    expected_rows = expected.fetchall()
    assert_same_rows(df, expected_rows)
    return len(expected_rows)
