"""Order-dependent operations within groups that avoid processing a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from quayside.functions.text import quoted
from quayside.operators.joins import attach
from quayside.sources.scratch import materialize

LARGE_GROUP_ROWS = "spark.quayside.largeGroupRows"
"""Session config key for the maximum number of rows per group that a single task sorts."""

_DEFAULT_LARGE_GROUP_ROWS = 50_000


def large_group_rows(spark: SparkSession) -> int:
    """Return the configured value of :data:`LARGE_GROUP_ROWS`."""
    return int(spark.conf.get(LARGE_GROUP_ROWS, str(_DEFAULT_LARGE_GROUP_ROWS)))


def struct_of(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into a struct, which compares field by field with nulls first."""
    return expr(f"struct({', '.join(map(quoted, columns))})")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending ``order``, using map-side aggregation."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ascending ``order``, using map-side aggregation."""
    return _select_row_per_key(rows, keys, order, max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(struct_of(value_cols), struct_of(order)).alias("_picked")
    key_cols = [quoted(key) for key in keys]
    return rows.groupBy(*key_cols).agg(selected_row).select(*key_cols, "_picked.*")


@dataclass(frozen=True)
class OrderedScan:
    """Window functions over ``group`` in ascending ``order``, for groups of any size.

    Each mapping goes from an output column to its input column: ``totals`` are running sums
    that include the current row, and ``previous`` and ``following`` are lag and lead values.
    Ties in ``order`` are broken arbitrarily.

    Groups of up to :data:`LARGE_GROUP_ROWS` rows use a plain window. Larger ones are
    range-partitioned into slices; each slice is windowed separately and then corrected using one
    summary row per slice. The input is read more than once, so materialize it if it is expensive.
    """

    group: Sequence[str]
    order: Sequence[str]
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def over(self, rows: DataFrame) -> DataFrame:
        """Add the window columns to ``rows``."""
        large_groups_df = self.large_groups(rows)
        if large_groups_df.isEmpty():
            return self.over_small_groups(rows)
        remaining_df = attach(rows, large_groups_df, self.group, "left_anti")
        return self.over_small_groups(remaining_df).unionByName(
            self._in_slices(rows, large_groups_df)
        )

    def large_groups(self, rows: DataFrame) -> DataFrame:
        """Return the keys of groups that have too many rows for one task."""
        counts_df = rows.groupBy(*self.group).agg(count("*").alias("_rows"))
        large_groups_df = counts_df.where(
            col("_rows") > large_group_rows(rows.sparkSession)
        ).drop("_rows")
        return materialize(large_groups_df, "large-groups")

    def over_small_groups(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`over`, assuming no :meth:`large_groups`. Chained scans share one shuffle."""
        return self._windowed(rows, self.group, self.order)

    def _windowed(
        self, rows: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {
                name: F.sum(input_col).over(running_window)
                for name, input_col in self.totals.items()
            }
            | {
                name: lag(input_col).over(window)
                for name, input_col in self.previous.items()
            }
            | {
                name: lead(input_col).over(window)
                for name, input_col in self.following.items()
            }
        )

    def _in_slices(self, rows: DataFrame, large_groups_df: DataFrame) -> DataFrame:
        # The input partition ID breaks ties, so even identical rows are spread across slices.
        # Range bounds are sampled, so materialize the slices before anything depends on them.
        sort_key = [*self.group, *self.order, "_origin"]
        position_cols = {
            "_slice": spark_partition_id(),
            "_serial": monotonically_increasing_id(),
        }
        tagged_df = rows.withColumn("_origin", spark_partition_id())
        sliced_df = materialize(
            attach(tagged_df, large_groups_df, self.group, "left_semi")
            .repartitionByRange(*sort_key)
            .sortWithinPartitions(*sort_key)
            .withColumns(position_cols),
            "slices",
        )
        slice_keys = [*self.group, "_slice"]
        windowed_df = attach(
            self._windowed(sliced_df, slice_keys, ["_serial"]),
            self._outside(sliced_df),
            slice_keys,
        )
        templates = (
            dict.fromkeys(self.totals, "coalesce({own} + {outside}, {own}, {outside})")
            | dict.fromkeys(self.previous, "IF(_serial = _first, {outside}, {own})")
            | dict.fromkeys(self.following, "IF(_serial = _last, {outside}, {own})")
        )
        corrected_cols = (
            expr(
                template.format(own=quoted(name), outside=f"_outside.{quoted(name)}")
            ).alias(name)
            for name, template in templates.items()
        )
        return windowed_df.select(*map(quoted, rows.columns), *corrected_cols)

    def _outside(self, sliced_df: DataFrame) -> DataFrame:
        """Return each slice's first and last row IDs and the carry-over from other slices."""
        summary_df = sliced_df.groupBy(*self.group, "_slice").agg(
            F.min("_serial").alias("_first"),
            F.max("_serial").alias("_last"),
            *(F.sum(input_col).alias(name) for name, input_col in self.totals.items()),
            *(
                max_by(input_col, "_serial").alias(name)
                for name, input_col in self.previous.items()
            ),
            *(
                min_by(input_col, "_serial").alias(name)
                for name, input_col in self.following.items()
            ),
        )
        window = Window.partitionBy(*self.group).orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in self.totals),
            *(lag(name).over(window).alias(name) for name in self.previous),
            *(lead(name).over(window).alias(name) for name in self.following),
        )
        return materialize(
            summary_df.select(
                *self.group, "_slice", "_first", "_last", carry_over.alias("_outside")
            ),
            "slice-summaries",
        )
