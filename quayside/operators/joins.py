"""Null-safe joins that tolerate key skew on the left side.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate on
its grouping keys breaks that rule. A null-safe comparison partitions by different expressions than
any aggregate does, so these joins can always be split. Null keys match each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from quayside.functions.text import quoted
from quayside.operators.sizes import broadcast_if_small


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup``, which must have at most a few rows per key."""
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return attach(rows, distinct_keys(other_df, keys), keys, "left_semi")


def bitmap_semi_join(rows: DataFrame, other_df: DataFrame, id_col: str) -> DataFrame:
    """Perform a :func:`semi_join` on a single column of non-null sequential IDs.

    The IDs are packed into a bitmap, so even tens of millions need no shuffle of ``rows``.
    """
    word = f"shiftright({quoted(id_col)}, 6) AS _word"
    bit = f"int({quoted(id_col)} & 63)"
    bitmap_df = other_df.groupBy(expr(word)).agg(
        expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    )
    joined_df = attach(
        rows.selectExpr("*", word), broadcast_if_small(bitmap_df), ["_word"], "inner"
    )
    return joined_df.where(f"bit_get(_bits, {bit}) = 1").drop("_word", "_bits")


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return attach(rows, distinct_keys(other_df, keys), keys, "left_anti")


def with_match_flag(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``other_df``."""
    flagged_df = distinct_keys(other_df, keys).withColumn(flag_col, lit(True))
    return attach(rows, flagged_df, keys).withColumn(flag_col, isnotnull(flag_col))


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``."""
    return rows.selectExpr(*map(quoted, keys)).distinct()
