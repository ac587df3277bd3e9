"""Helpers for comparing results against expected rows and the jobs' reference SQL."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerspark.sources.schemas import TABLES


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is not None, value) for value in row if not isinstance(value, float)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset. Supports rows with array columns."""
    return Counter(map(repr, df.collect()))


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over all Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in {
            *TABLES,
            *(path.stem for path in Path(data_dir).glob("*.parquet")),
        }:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row}, expected {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-8)
    return actual == expected
