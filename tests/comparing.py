"""Helpers for comparing results as multisets of rows. Only doubles are compared with a tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from spinbook.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            for pattern in (
                f"{data_dir}/{name}.parquet/*.parquet",
                f"{data_dir}/{name}.parquet",
            ):
                if connection.sql(f"FROM glob('{pattern}')").fetchall():
                    connection.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
                    break
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        exact_values = [
            "" if isinstance(value, float) else _to_canonical_string(value)
            for value in row
        ]
        return exact_values + [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _to_canonical_string(value: object) -> str:
    return (
        str(value.as_integer_ratio())
        if hasattr(value, "as_integer_ratio")
        else repr(value)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
