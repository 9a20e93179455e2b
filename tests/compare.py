"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact = [str(value) for value in row if not isinstance(value, float)]
    rounded = [
        math.inf if math.isnan(v) else round(v, 5) for v in row if isinstance(v, float)
    ]
    return exact, rounded


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match. Each side may be a DataFrame, an Arrow table or a list of rows."""
    actual, expected = _rows(actual), _rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def assert_same_table(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that the column names, column types and rows all match."""
    table = actual.toArrow()
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(table, expected, ordered)
