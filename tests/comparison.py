"""Compare Spark's results with DuckDB's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodtide.plans.registry import Job
from moodtide.plans.specifications import expand_subqueries, get_reference_sql
from moodtide.sources.datasets import TABLE_SCHEMAS

# Results are rounded to nine decimal places, and the two engines may round ties differently.
TOLERANCE = 1.01e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-12, abs_tol=TOLERANCE)
    return value == expected


def run_reference_sql(job: Job, data_dir: str) -> pa.Table:
    """Run a job's reference SQL against the input tables in DuckDB."""
    return connect_duckdb(data_dir).sql(get_reference_sql(job)).to_arrow_table()


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB and return its rows. It may use the jobs' reference SQL subqueries."""
    return connect_duckdb(data_dir).sql(expand_subqueries(sql)).fetchall()
