"""Helpers for comparing Spark results with expected rows and the reference SQL definitions."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from coldaisle.definitions import build_definition_sql
from coldaisle.schemas import INPUTS


def run_sql(statement, data_dir):
    """Run a DuckDB statement against an input folder and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return pa.table(connection.sql(statement))


def run_reference_sql(name, data_dir):
    return run_sql(build_definition_sql(name), data_dir)


def to_tuples(data):
    """Convert a DataFrame or Arrow table to a list of tuples, with timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within a floating-point tolerance for doubles."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_definition(df, name, data_dir, json_columns=()):
    """Assert that the schema and rows match a SQL definition, and return the row count.

    JSON columns are compared by parsed value.
    """
    actual, expected = df.toArrow(), run_reference_sql(name, data_dir)
    assert _get_normalized_types(actual) == _get_normalized_types(expected)
    for column in json_columns:
        actual, expected = (
            _canonicalize_json_column(table, column) for table in (actual, expected)
        )
    assert_same_rows(actual, expected)
    return len(actual)


def _get_normalized_types(table):
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def _canonicalize_json_column(table, name):
    values = (json.loads(text, parse_int=float) for text in table[name].to_pylist())
    canonical_json = pa.array(
        [json.dumps(value, sort_keys=True) for value in values], pa.string()
    )
    return table.set_column(table.column_names.index(name), name, canonical_json)


def _sort_key(row):
    non_numeric = [str(value) for value in row if not _is_number(value)]
    rounded_numbers = [
        float(f"{round(value, 9):.7g}") for value in row if _is_number(value)
    ]
    return [value is None for value in row], non_numeric, rounded_numbers


def _is_number(value):
    return isinstance(value, int | float)


def _is_close(got, wanted):
    if isinstance(got, float) and _is_number(wanted):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
