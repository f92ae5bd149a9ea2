"""Helpers for comparing results with each other and with their reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotally.definitions import load_definition, expand_references
from aerotally.sources.schemas import TABLES


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``source_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(source_dir, f"{table.name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{pattern}')"
            )
    return connection


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` against the tables in ``source_dir``."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(load_definition(name)).to_arrow_table()


def run_query(source_dir: str, query: str) -> list[tuple]:
    """Query ``source_dir`` and return sorted rows. ``$name`` refers to a SQL definition."""
    with connect_duckdb(source_dir) as connection:
        return sort_rows(connection.sql(expand_references(query)).fetchall())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_matches_reference(result_df: DataFrame, name: str, source_dir: str) -> None:
    """Assert that ``result_df`` matches the SQL definition ``name`` in columns, types and rows."""
    actual = result_df.toArrow()
    expected = run_reference_sql(name, source_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
