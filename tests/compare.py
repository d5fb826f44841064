"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, so that rounding errors do not affect the order."""
    float_mask = [pa.types.is_floating(column.type) for column in table.columns]

    def sort_key(row: tuple) -> tuple:
        cells = list(zip(row, float_mask, strict=True))
        exact_values = [repr(value) for value, is_float in cells if not is_float]
        return exact_values, [
            -math.inf if value is None else value
            for value, is_float in cells
            if is_float
        ]

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_same_rows(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order. Floats must agree to nine digits."""
    assert found.column_names == wanted.column_names
    for actual, expected in zip(found.schema, wanted.schema, strict=True):
        assert (
            pa.types.is_nested(actual.type) or actual.type == expected.type
        ), f"{actual} against {expected}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows against {wanted.num_rows}"
    for actual, expected in zip(_sorted_rows(found), _sorted_rows(wanted), strict=True):
        assert all(
            map(_values_match, actual, expected)
        ), f"{found.column_names}\n{actual}\n{expected}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))
