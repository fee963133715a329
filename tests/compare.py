"""Helpers for comparing DataFrames with each other and with DuckDB reference results."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from starmart.crosscheck import crosscheck_sql
from tests.tables import SCHEMAS


def collect_rows(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_duckdb_query(folder, sql):
    """Run a DuckDB query over the source tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, query, folder):
    """Assert that the schema and rows match the query's reference SQL, ignoring row order."""
    assert_same_table(df.toArrow(), run_duckdb_query(folder, crosscheck_sql(query)))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and allowing a float tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        for actual_row, expected_row in zip(
            *(table.select(exact_columns).to_pylist() for table in (actual, expected))
        ):
            assert actual_row == expected_row, f"{actual_row} should be {expected_row}"
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def _column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]
