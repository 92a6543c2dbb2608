"""Helpers for comparing job output with SQL or Python reference results on the same tables."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridemill.definitions import get_job_sql, with_shared_ctes
from tests.making import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with a view for each table in the data directory.

    Tables are loaded through Arrow because DuckDB can mishandle NaN when using Parquet statistics.
    """
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a query over ``trips``, ``records`` and the other shared CTEs."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_ctes(query)))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    columns = (column.to_pylist() for column in _to_arrow(table).columns)
    return _sort_rows(zip(*columns, strict=True))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            f"{value + 0.0:.7e}" if isinstance(value, float) else value for value in row
        )
        return [(value is None, value) for value in rounded]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, job: Callable, data_dir: str
) -> None:
    """Assert that a result's columns, types and rows match the job's SQL definition."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(data_dir, get_job_sql(job))
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_same_rows(actual_table, collect_sorted_rows(expected_table))


def list_parquet_files(directory: str) -> set[tuple[Path, int]]:
    """Recursively list the Parquet files in a directory with their modification times."""
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }
