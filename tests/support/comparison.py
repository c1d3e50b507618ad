"""Helpers for comparing results as multisets of rows, with a tolerance for floats."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps independent of the local time zone."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def find_reference_sql(query: Callable) -> str | None:
    """Return the statement named after the query from its sibling SQL module, or None."""
    module_name = query.__module__.replace("queries", "sql")
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the tables in a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that columns, value types and rows match the SQL result, ignoring row order."""
    columns, expected_rows = run_sql(data_dir, statement)
    actual_rows = collect_rows(df)
    assert df.columns == columns
    assert_same_rows(actual_rows, expected_rows)
    for name, actual_values, expected_values in zip(
        columns, zip(*actual_rows), zip(*expected_rows)
    ):
        assert set(map(type, actual_values)) == set(
            map(type, expected_values)
        ), f"{name} has another type"


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _agree(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _agree(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_agree, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        if math.isnan(ours) or math.isnan(theirs):
            return math.isnan(ours) and math.isnan(theirs)
        # Apply an absolute tolerance only when one value is exactly zero, so that tiny
        # p-values are still compared by relative tolerance.
        return math.isclose(
            ours, theirs, rel_tol=1e-8, abs_tol=0 if ours and theirs else 1e-12
        )
    return ours == theirs


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        _normalize_value(value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _normalize_value(value: Any) -> str:
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc)
    return repr(value)
