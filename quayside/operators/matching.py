"""Strategies for matching source rows to target rows in a merge.

Each side is first deduplicated on the match columns, so a key repeated a million times on both
sides costs one comparison.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from quayside.functions.text import quoted
from quayside.operators.joins import attach, distinct_keys, anti_join
from quayside.operators.ordered import OrderedScan, large_group_rows, struct_of
from quayside.operators.predicates import JoinConstraints, extract_join_constraints
from quayside.operators.sizes import can_broadcast, estimate_row_bytes
from quayside.schemas import TABLE_COL
from quayside.sources.scratch import materialize

_BLOCKS_PER_LARGE_GROUP = 25


@dataclass(frozen=True)
class Matches:
    """The result of matching source and target rows, keyed by ``columns``.

    ``partners`` is a lookup for target rows with one row per key: ``_several`` is true if
    multiple source rows match; otherwise ``_source`` is the matching row. ``unmatched`` holds
    the full source rows that match no target row. ``matched`` holds the keys of the matched
    target rows, with ``_several``. ``candidates`` holds full target rows and is a superset of
    those that match.
    """

    columns: Sequence[str]
    partners: DataFrame
    unmatched: DataFrame
    matched: DataFrame
    candidates: DataFrame


@dataclass(frozen=True)
class Keys:
    """Match rows with an equi-join on ``columns``. Nulls never match unless ``null_safe`` is set.

    With ``unique_source``, the caller guarantees that source keys are unique and non-null, which
    skips grouping and checking the source. ``small_source`` means the source has been measured
    and can be broadcast, which avoids shuffling the target. ``within`` is a predicate that every
    matching target row satisfies. :meth:`measured` sets ``small_source`` and ``within``.
    """

    columns: Sequence[str]
    null_safe: bool = False
    unique_source: bool = False
    small_source: bool = False
    within: Column | None = field(default=None, compare=False)

    def __post_init__(self):
        if isinstance(self.columns, str) or not self.columns:
            raise ValueError("A list of key columns is required")

    def measured(self, source: DataFrame) -> Keys:
        """Return a copy tuned to the source's size and, for an integer first key, its range.

        The range filter is pushed down to the target scan. If keys increase over time, as in a
        log, looking up a batch then reads only the newest files.
        """
        key = col(quoted(self.columns[0]))
        is_integral = isinstance(source.select(key).schema[0].dataType, IntegralType)
        bounds = [F.min(key), F.max(key)] if is_integral else []
        size_bytes, *bounds = source.agg(
            F.sum(estimate_row_bytes(source.schema)), *bounds
        ).first()
        return replace(
            self,
            small_source=can_broadcast(source.sparkSession, size_bytes or 0),
            within=key.between(*bounds) | key.isNull() if is_integral else None,
        )

    def match(self, target: DataFrame, source: DataFrame) -> Matches:
        """Match rows by key, per table if the rows have a table label."""
        columns = [*self.columns, *_get_label_columns(target)]
        quoted_cols = [quoted(name) for name in columns]
        keyed_df = source if self.null_safe else _drop_nulls(source, columns)
        if self.within is not None:
            target = target.where(self.within)
        if self.small_source:
            target = attach(
                target, broadcast(keyed_df.select(*quoted_cols)), columns, "left_semi"
            )
        target_keys_df = distinct_keys(
            target if self.null_safe else _drop_nulls(target, columns), columns
        )

        if self.unique_source:
            # Neither side can be skewed, so these joins can reuse the partitioning from when the
            # source was grouped. Only its matching rows are then shuffled again.
            unmatched_df = keyed_df.join(target_keys_df, columns, "left_anti")
            matching_df = (
                keyed_df
                if self.small_source
                else keyed_df.join(target_keys_df, columns, "left_semi")
            )
            source_struct = struct_of(source.columns).alias("_source")
            lookup_df = matching_df.select(
                *quoted_cols, lit(False).alias("_several"), source_struct
            )
        else:
            unmatched_df = attach(source, target_keys_df, columns, "left_anti")
            lookup_df = _group_source(keyed_df, columns)

        matched_df = attach(
            lookup_df.drop("_source"), target_keys_df, columns, "left_semi"
        )
        if self.small_source:
            lookup_df = broadcast(lookup_df)
        return Matches(columns, lookup_df, unmatched_df, matched_df, target)


@dataclass(frozen=True)
class Condition:
    """Match rows on the ``sql`` predicate, using ``target`` and ``source`` as table aliases.

    The result is exact for any predicate, but the cost depends on its form:

    - A pure equi-join on same-named columns is planned as :class:`Keys`.
    - A band join on an integer column, such as ``abs(target.x - source.x) <= 0.01 * target.x``,
      compares each value with its nearest neighbours only.
    - Otherwise all distinct values that share the equi-join keys must be compared. Large groups
      are split into blocks by salting, and each pair of blocks is compared independently.
    """

    sql: str
    target: str = "target"
    source: str = "source"

    def __post_init__(self):
        required = {
            "condition": self.sql,
            "target alias": self.target,
            "source alias": self.source,
        }
        for name, value in required.items():
            if not (value or "").strip():
                raise ValueError(f"The merge's {name} must not be blank")
        if self.target.lower() == self.source.lower():
            raise ValueError("The target and the source need different aliases")

    def shape(self, df: DataFrame) -> JoinConstraints:
        """Extract the predicate's join constraints, given both sides have the schema of ``df``."""
        return extract_join_constraints(
            self.sql, (self.target, self.source), df.drop(TABLE_COL)
        )

    def match(self, target: DataFrame, source: DataFrame) -> Matches:
        """Match rows, per table if they have a table label. Matches are materialized eagerly."""
        constraints = self.shape(target)
        label_cols = _get_label_columns(target)
        columns = [*self._columns_read(target.drop(TABLE_COL).columns), *label_cols]
        join_keys = list(
            dict.fromkeys(
                [*constraints.equal, *constraints.null_safe, *label_cols, "_any"]
            )
        )
        grouped_df = _group_source(source, columns).withColumn(
            "_id", monotonically_increasing_id()
        )
        grouped_df = materialize(grouped_df, "merge-source")
        target_values_df, source_values_df = (
            df.withColumn("_any", lit(True))
            for df in (distinct_keys(target, columns), grouped_df.drop("_source"))
        )
        target_struct, source_struct = (
            struct(
                lit(side == self.target).alias("_held"),
                *_qualify_columns(side, columns),
                "_several",
                "_id",
            )
            for side in (self.target, self.source)
        )
        if constraints.band:
            pairs_df, reverse_pairs_df = self._neighbour_pairs(
                target_values_df, source_values_df, join_keys, constraints.band
            )
            matches_df = pairs_df.select(inline(array(target_struct))).union(
                reverse_pairs_df.select(inline(array(source_struct)))
            )
        else:
            pairs_df = self._join(
                *_salt_skewed_keys(
                    target_values_df, source_values_df, join_keys, columns
                )
            )
            matches_df = pairs_df.select(inline(array(target_struct, source_struct)))
        summary_df = matches_df.groupBy("_held", *map(quoted, columns)).agg(
            ((count("*") > 1) | F.max("_several")).alias("_several"),
            F.min("_id").alias("_id"),
        )
        summary_df = materialize(summary_df, "merge-matches")
        matched_df = summary_df.where("_held").drop("_held")
        lookup_df = attach(
            matched_df, grouped_df.select("_id", "_source"), ["_id"], "inner"
        ).drop("_id")
        unmatched_df = anti_join(source, summary_df.where("NOT _held"), columns)
        return Matches(columns, lookup_df, unmatched_df, matched_df.drop("_id"), target)

    def _neighbour_pairs(
        self,
        target: DataFrame,
        source: DataFrame,
        join_keys: Sequence[str],
        band_col: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Return nearest-neighbour matches for the target values and for the source values.

        Two source values on each side of a target value are enough to detect multiple matches.
        One target value on each side of a source value is enough to detect any match.
        """
        target, source = _with_interleaved_ranks(target, source, join_keys, band_col)
        exploded_target_df = _explode_neighbour_ranks(
            target, "_sources_so_far", reach=2
        )
        exploded_source_df = _explode_neighbour_ranks(
            source, "_targets_so_far", reach=1
        )
        return (
            self._join(exploded_target_df, source, [*join_keys, "_sources_so_far"]),
            self._join(target, exploded_source_df, [*join_keys, "_targets_so_far"]),
        )

    def _columns_read(self, columns: Sequence[str]) -> list[str]:
        """Return a superset of the columns the predicate references; extras only cost time."""
        referenced = [name for name in columns if _contains_word(self.sql, name)]
        return (
            referenced
            if referenced and not re.search(r"\.\s*\*", self.sql)
            else list(columns)
        )

    def _join(
        self, target: DataFrame, source: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        condition = expr(self.sql)
        for left, right in zip(
            _qualify_columns(self.target, join_keys),
            _qualify_columns(self.source, join_keys),
        ):
            condition &= left.eqNullSafe(right)
        return target.alias(self.target).join(source.alias(self.source), condition)


def build_match_rule(on: Keys | Condition | str, df: DataFrame) -> Keys | Condition:
    """Return the cheapest rule equivalent to ``on``, given both sides have the schema of ``df``."""
    if isinstance(on, Keys):
        return on
    condition = on if isinstance(on, Condition) else Condition(on)
    constraints = condition.shape(df)
    if constraints.only_equalities and not (
        constraints.equal and constraints.null_safe
    ):
        return Keys(
            constraints.equal or constraints.null_safe,
            null_safe=bool(constraints.null_safe),
        )
    return condition


def _salt_skewed_keys(
    target: DataFrame,
    source: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt skewed keys to spread them across tasks, and return both sides and their join keys.

    Each skewed key is split into a grid of blocks. A value is hashed to one block of its own side
    and replicated for every block of the other.
    """
    spark = target.sparkSession
    block_size = max(1, large_group_rows(spark) // _BLOCKS_PER_LARGE_GROUP)
    grouped = target.unionByName(source, allowMissingColumns=True).groupBy(
        *map(quoted, join_keys)
    )
    counts_df = grouped.agg(
        expr("count_if(_id IS NULL) AS _rows"), expr("count(_id) AS _columns")
    )
    skewed_keys_df = counts_df.where(
        expr("double(_rows) * _columns") > block_size**2
    ).withColumns(
        {axis: ceil(col(axis) / block_size) for axis in ("_rows", "_columns")}
    )
    skewed_keys_df = materialize(skewed_keys_df, "crowded-keys")
    if skewed_keys_df.isEmpty():
        return target, source, list(join_keys)
    salted_keys = [*join_keys, "_rows", "_columns"]
    # The blocks are small but expensive to join, so AQE must not coalesce their partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        return (
            attach(df, skewed_keys_df, join_keys)
            .withColumn(
                salt_col,
                pmod(xxhash64(*map(quoted, columns)), expr(f"nvl({salt_col}, 1)")),
            )
            .withColumn(
                explode_col, expr(f"explode(sequence(0, nvl({explode_col}, 1) - 1))")
            )
            .repartition(num_partitions, *map(quoted, salted_keys))
        )

    return (
        add_salt(target, "_rows", "_columns"),
        add_salt(source, "_columns", "_rows"),
        salted_keys,
    )


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def _contains_word(text: str, word: str) -> bool:
    return bool(re.search(rf"(?<!\w){re.escape(word)}(?!\w)", text, re.IGNORECASE))


def _get_label_columns(df: DataFrame) -> list[str]:
    return [TABLE_COL] if TABLE_COL in df.columns else []


def _qualify_columns(alias: str, columns: Sequence[str]) -> list[Column]:
    return [col(f"{quoted(alias)}.{quoted(name)}") for name in columns]


def _group_source(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    return source.groupBy(*map(quoted, columns)).agg(
        (count("*") > 1).alias("_several"),
        first(struct_of(source.columns)).alias("_source"),
    )


def _with_interleaved_ranks(
    target: DataFrame, source: DataFrame, partition_cols: Sequence[str], order_col: str
) -> tuple[DataFrame, DataFrame]:
    """Sort both sides together and add running counts of target and source rows."""
    combined_df = target.selectExpr(
        "*", "1 AS _is_target", "0 AS _is_source"
    ).unionByName(
        source.selectExpr("*", "0 AS _is_target", "1 AS _is_source"),
        allowMissingColumns=True,
    )
    counts = {"_targets_so_far": "_is_target", "_sources_so_far": "_is_source"}
    combined_df = materialize(
        OrderedScan(partition_cols, [order_col], totals=counts).over(combined_df),
        "merge-values",
    )
    target = combined_df.where("_is_target = 1")
    source = combined_df.where("_is_source = 1")
    return target.drop("_several", "_id"), source


def _explode_neighbour_ranks(df: DataFrame, rank_col: str, reach: int) -> DataFrame:
    """Explode each row over the ranks of its ``reach`` nearest neighbours below and above."""
    ranks = sequence(col(rank_col) - (reach - 1), col(rank_col) + reach)
    return df.withColumn(rank_col, explode(ranks))
