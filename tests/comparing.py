"""Helpers for running jobs concurrently and comparing their results with DuckDB's."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from leadline.sources.schemas import TRACKER_SCHEMAS

_MAX_CONCURRENT_JOBS = 6


def open_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each tracker table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TRACKER_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_concurrently(
    job_names: Iterable[str], run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Run jobs in a thread pool, since scheduling overhead dominates run time on small tables."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the session time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return exact_key, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
