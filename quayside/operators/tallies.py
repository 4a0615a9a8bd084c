"""Combine counts from multiple DataFrames by key."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, count, expr, lit

from quayside.operators.merge import build_row_hash_expr


def count_by_key(keys: Sequence[str], **counts: tuple[DataFrame, str]) -> DataFrame:
    """Return one row per key in any of the DataFrames, with a column for each ``(df, agg_expr)``.

    A count is 0 if the key is missing from its DataFrame.
    """
    count_dfs = (
        df.groupBy(*keys).agg(expr(agg_expr).alias(name))
        for name, (df, agg_expr) in counts.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return combined_df.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({c}), 0) AS {c}") for c in counts)
    )


def count_unmatched_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and number of ``copies`` of each distinct row missing from ``other_df``.

    Null equals null and NaN equals NaN. Rows are compared by a 128-bit hash to avoid shuffling
    full rows.
    """
    hash_cols = {
        f"_half_{seed}": expr(build_row_hash_expr(df.schema, seed=seed))
        for seed in (0, 1)
    }
    left_df, right_df = (
        side_df.withColumns(hash_cols).select(
            *hash_cols, *keys, lit(is_left).alias("_own")
        )
        for side_df, is_left in ((df, True), (other_df, False))
    )
    grouped = left_df.union(right_df).groupBy(*hash_cols, *keys)
    counts_df = grouped.agg(count("*").alias("copies"), bool_and("_own").alias("_own"))
    return counts_df.where("_own").select(*keys, "copies")
