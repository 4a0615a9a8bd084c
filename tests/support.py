"""Helpers to build small inputs and to compare results."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from quayside.jobs.expected import job_sql, shared_ctes
from quayside.sources.dataset import TABLES
from quayside.sources.frames import create_local_df


def create_df(spark, columns: str, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"name string, size int"``."""
    schema = StructType.fromDDL(columns)
    return create_local_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def records(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def evaluate_expression(spark, expression, values, data_type: str = "string") -> list:
    """Evaluate ``expression`` over ``values``, which are exposed as the column ``value``."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def to_multiset(rows) -> Counter:
    """Convert rows (a DataFrame, dicts or tuples) to a multiset in which NaNs compare equal."""
    rows = records(rows) if hasattr(rows, "toArrow") else rows
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(tuple(map(comparable, row)) for row in values)


def comparable(cell):
    """Replace NaN with a sentinel that equals itself, and return other values unchanged."""
    return "NaN" if isinstance(cell, float) and math.isnan(cell) else cell


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def run_reference_sql(folder: str, job_name: str) -> pa.Table:
    """Run the job's reference SQL in DuckDB against the input tables in ``folder``."""
    return _create_reference_database(folder).sql(job_sql(job_name)).to_arrow_table()


@cache
def _create_reference_database(folder: str):
    """Load the input tables into DuckDB and materialize each shared CTE as a table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    # Operator caching triggers an internal DuckDB assertion failure on the output of some joins.
    connection.execute("SET enable_caching_operators = false")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(name)
    for name, sql in shared_ctes().items():
        connection.execute(f"CREATE TABLE {name} AS {sql}")
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} is not {expected_columns}"
    actual_rows = to_multiset(actual.to_pylist())
    expected_rows = to_multiset(expected.to_pylist())
    extra, missing = (
        _sort_by_non_float_values(rows.elements())
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row} is not {expected_row}"


def _approx_if_float(cell):
    return pytest.approx(cell, rel=1e-10) if isinstance(cell, float) else cell


def _sort_by_non_float_values(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [str(cell) for cell in row if not isinstance(cell, float)]
    )
