"""Helpers for comparing a job's output with a reference SQL query over the same tables."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.sources.tables import SCHEMAS

# Key order, whitespace and number formatting are ignored when comparing these columns.
_JSON_COLUMNS = ("resource_content", "raw_json_data")


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _sorted_rows(run_sql(query, data_dir))


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first and with timestamps in UTC."""
    return _sorted_rows(df.toArrow())


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    assert_tables_equal(df.toArrow(), run_sql(query, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    for got, wanted in zip(
        _sorted_rows(actual, as_json=True),
        _sorted_rows(expected, as_json=True),
        strict=False,
    ):
        assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table, as_json: bool = False) -> list[tuple]:
    def normalize(name: str, value):
        if as_json and name in _JSON_COLUMNS:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> list:
        return [
            (
                (0,)
                if value is None
                else (1, round(value, 6) if isinstance(value, float) else value)
            )
            for value in row
        ]

    columns = (
        [normalize(name, value) for value in values]
        for name, values in table.to_pydict().items()
    )
    return sorted(zip(*columns, strict=True), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
