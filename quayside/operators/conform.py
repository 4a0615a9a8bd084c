"""Conform string data to a table schema: add lineage, validate columns and cast types."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, isnotnull, lit, struct, when
from pyspark.sql.types import StringType, StructType

from quayside.errors import SchemaMismatchError
from quayside.functions.numbers import try_cast_cell
from quayside.functions.text import quoted, string_array
from quayside.schemas import JOB_ID_COL

LOST_CELL = "lost_cell"


def stamp_job(rows: DataFrame, job_id: str) -> DataFrame:
    """Add the job ID lineage column to ``rows``, overwriting it if it already exists."""
    return rows.withColumn(JOB_ID_COL, lit(job_id))


def check_columns(rows: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise unless each required column appears exactly once (case-sensitive, unlike Spark)."""
    actual_cols = rows.columns
    missing_cols = [name for name in required_cols if actual_cols.count(name) != 1]
    if missing_cols:
        raise SchemaMismatchError(f"Missing columns: {', '.join(missing_cols)}")


def conform(rows: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns in order, cast from strings.

    Values that cannot be cast become null. No rows are dropped.
    """
    check_columns(rows, schema.names)
    cast_cols = (
        try_cast_cell(col(quoted(field.name)), field.dataType).alias(field.name)
        for field in schema
    )
    return rows.select(*map(quoted, keep), *cast_cols)


def conform_noting_losses(
    rows: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`conform` and record each row's first cast failure in ``lost_cell``.

    A cast fails when a non-null string becomes null. ``lost_cell`` holds the ``column_name`` and
    original ``text``, or is null if every cast succeeds.
    """
    non_string_cols = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    raw_values = array(*map(quoted, non_string_cols)).cast("array<string>")
    conformed_df = conform(
        rows.withColumn("_texts", raw_values), schema, [*keep, "_texts"]
    )
    failure_exprs = (
        f"IF({quoted(name)} IS NULL AND get(_texts, {index}) IS NOT NULL, {index}, NULL)"
        for index, name in enumerate(non_string_cols)
    )
    first_failure = struct(
        get(string_array(non_string_cols), "_lost").alias("column_name"),
        get("_texts", "_lost").alias("text"),
    )
    return (
        conformed_df.withColumn(
            "_lost", expr(f"coalesce({', '.join([*failure_exprs, 'int(NULL)'])})")
        )
        .withColumn(LOST_CELL, when(isnotnull("_lost"), first_failure))
        .drop("_texts", "_lost")
    )


def check_same_columns(left: DataFrame, right: DataFrame) -> None:
    """Raise unless both DataFrames have the same column names and types, ignoring order."""
    mismatched_cols = set(left.dtypes) ^ set(right.dtypes)
    if mismatched_cols:
        details = ", ".join(
            f"{name} {data_type}" for name, data_type in sorted(mismatched_cols)
        )
        raise SchemaMismatchError(f"Columns on one side only: {details}")
