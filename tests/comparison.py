"""Helpers for comparing query results against reference SQL run on DuckDB."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gridmart.sources.feed import FEED_SCHEMAS

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query over a feed folder and return its (column name, Spark type) pairs and rows."""
    connection = duckdb.connect()
    for table in FEED_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    result = connection.execute(sql)
    dtypes = [(column[0], str(column[1]).lower()) for column in result.description]
    return [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
    ], result.fetchall()


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that the schema and rows match the query's, including order if it has an ORDER BY."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert result.dtypes == expected_dtypes
    is_ordered = re.search(r"^ORDER BY .*\n(LIMIT .*\n)?\)?\Z", sql, re.MULTILINE)
    assert_same_rows(result.collect(), expected_rows, in_order=bool(is_ordered))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], in_order: bool = False
) -> None:
    """Assert that the rows are equal, comparing floating-point values with a tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not in_order:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert all(map(_values_match, row, expected_row)) and len(row) == len(
            expected_row
        ), (row, expected_row)
    assert len(actual) == len(expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected
