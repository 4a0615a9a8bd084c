"""Compare a table with its replica: floats within a tolerance, everything else exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from quayside.functions.numbers import FLOAT_TYPES, is_close
from quayside.functions.text import quoted
from quayside.operators.conform import check_same_columns
from quayside.operators.ordered import OrderedScan, struct_of

_SIDE_NAMES = ("stored", "replica")


class Comparison:
    """Row-level diff of ``stored`` and ``replica``, which must have the same columns.

    Rows that share ``keys`` are sorted on each side by their non-key columns and paired by
    position, so keys may be null or duplicated. Floats are compared like ``math.isclose``.
    """

    def __init__(
        self,
        stored: DataFrame,
        replica: DataFrame,
        keys: Sequence[str],
        rel_tol: float = 1e-6,
        abs_tol: float = 1e-12,
    ):
        check_same_columns(stored, replica)
        self._keys = list(keys)
        self._fields = [field for field in stored.schema if field.name not in keys]
        match_flags = array(
            *(_values_match(field, rel_tol, abs_tol) for field in self._fields)
        )
        self._pairs = (
            _pair_rows(stored, replica, keys, [field.name for field in self._fields])
            .withColumn("_agrees", match_flags.cast("array<boolean>"))
            .selectExpr(
                "*",
                """CASE
                    WHEN _replica IS NULL THEN 'only_stored'
                    WHEN _stored IS NULL THEN 'only_replica'
                    WHEN array_contains(_agrees, false) THEN 'cell'
                END AS kind""",
            )
        )

    def differences(self) -> DataFrame:
        """Return one row per unpaired row (column ``*``) and per mismatched cell of a pair."""
        cells = array(*(_format_mismatch(field.name, field) for field in self._fields))
        cell_diffs = F.filter(cells, lambda _, index: ~get("_agrees", index))
        kind = col("kind")
        row_diff = array(_format_mismatch("*", None))
        diffs = when(kind == "cell", cell_diffs).when(kind.isNotNull(), row_diff)
        value_cols = [
            f"{side}_{suffix}" for suffix in ("number", "text") for side in _SIDE_NAMES
        ]
        diffs_df = self._pairs.select("*", inline(diffs))
        return diffs_df.select(
            *self._keys, "occurrence", "column_name", "kind", *value_cols
        )

    def summary(self, by: Sequence[str]) -> DataFrame:
        """Return row counts and a ``verdict``, grouped by the key columns in ``by``."""
        counts_df = self._pairs.groupBy(*by).agg(
            count("_stored").alias("stored_rows"),
            count("_replica").alias("replica_rows"),
            expr("count_if(kind = 'only_stored') AS only_stored"),
            expr("count_if(kind = 'only_replica') AS only_replica"),
            expr("count_if(kind = 'cell') AS differing_pairs"),
        )
        return counts_df.selectExpr(
            "*",
            """CASE
                WHEN stored_rows != replica_rows THEN 'count_mismatch'
                WHEN only_stored + only_replica + differing_pairs > 0 THEN 'value_mismatch'
                ELSE 'equal'
            END AS verdict""",
        )


def _pair_rows(
    stored: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pair rows by key and position, numbering both sides in one pass to avoid a second shuffle."""

    def tag_side(df: DataFrame, is_stored: int) -> DataFrame:
        return df.select(*keys, struct_of(value_cols).alias("_row")).selectExpr(
            "*", f"{is_stored} AS _is_stored", f"{1 - is_stored} AS _is_replica"
        )

    running_counts = {"_stored_so_far": "_is_stored", "_replica_so_far": "_is_replica"}
    combined_df = tag_side(stored, 1).union(tag_side(replica, 0))
    numbered_df = OrderedScan(keys, ["_row"], totals=running_counts).over(combined_df)
    occurrence = expr(
        "IF(_is_stored = 1, _stored_so_far, _replica_so_far) AS occurrence"
    )
    return numbered_df.groupBy(*keys, occurrence).agg(
        *(
            expr(f"first(_row) FILTER (WHERE _is_{side} = 1) AS _{side}")
            for side in _SIDE_NAMES
        )
    )


def _values_match(field: StructField, rel_tol: float, abs_tol: float) -> Column:
    left, right = (col(f"_{side}.{quoted(field.name)}") for side in _SIDE_NAMES)
    if isinstance(field.dataType, FLOAT_TYPES):
        return is_close(left, right, rel_tol, abs_tol)
    return left.eqNullSafe(right)


def _format_mismatch(column_name: str, field: StructField | None) -> Column:
    """Build a struct of the column name and both sides' ``field`` values, as numbers or text."""
    cells = []
    for suffix, sql_type in (("number", "double"), ("text", "string")):
        type_matches = field and isinstance(field.dataType, NumericType) == (
            suffix == "number"
        )
        for side in _SIDE_NAMES:
            value = f"_{side}.{quoted(field.name)}" if type_matches else "NULL"
            cells.append(expr(f"CAST({value} AS {sql_type}) AS {side}_{suffix}"))
    return struct(lit(column_name).alias("column_name"), *cells)
