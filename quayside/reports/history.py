"""Compute the results of sequentially upserting deliveries without replaying them.

A *cohort* is a group of keys that occur in the same files and are therefore written by the same
deliveries in the same order. History is tracked per cohort rather than per key, so redelivering
a large file adds one step per cohort instead of one per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, min_by, struct

from quayside.functions.text import quoted
from quayside.operators.cohorts import assign_cohorts
from quayside.operators.joins import attach, distinct_keys, semi_join
from quayside.operators.ordered import OrderedScan, struct_of
from quayside.plans.intake import FILE_READ_COL, ImportBatch
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL
from quayside.sources.scratch import materialize


def merge_counts(batch: ImportBatch, stored: DataFrame) -> DataFrame:
    """Count the rows each valid delivery inserts and replaces, starting from ``stored``.

    ``taken_over_rows`` counts replaced rows that did not already belong to the delivery's job.
    ``table_rows`` is the target table's row count after the delivery.
    """
    count_cols = ["inserted_rows", "replaced_rows", "taken_over_rows"]
    deliveries = materialize(
        batch.sound()
        .selectExpr(*ARRIVAL_COLS, JOB_ID_COL, TABLE_COL, "row_count AS source_rows")
        .join(_effects(batch, stored), "delivery_id", "left")
        .fillna(0, count_cols),
        "merge-counts",
    )
    insert_scan = OrderedScan(
        [TABLE_COL], ARRIVAL_COLS, totals={"added": "inserted_rows"}
    )
    return attach(
        insert_scan.over(deliveries), stored.groupBy(TABLE_COL).count(), [TABLE_COL]
    ).selectExpr(
        "delivery_id",
        JOB_ID_COL,
        TABLE_COL,
        "source_rows",
        *count_cols,
        "coalesce(count, 0) + added AS table_rows",
    )


def _effects(batch: ImportBatch, stored: DataFrame) -> DataFrame:
    key = [batch.importer.key, TABLE_COL]
    cohort_rows = _with_cohorts(batch.sound_rows().select(*key, FILE_READ_COL), key)
    # The left join yields one row for each new key, with no owning job.
    existing = stored.selectExpr(
        *key, f"{batch.importer.lineage_column} AS {JOB_ID_COL}", "true AS held"
    )
    owner_counts = (
        attach(
            cohort_rows.where("is_first").select(*key, "cohort"),
            _count_identical_rows(existing),
            key,
        )
        .groupBy("cohort", JOB_ID_COL)
        .agg(expr("count_if(held IS NULL) AS new_keys"), expr("sum(count) AS own_rows"))
    )
    owner_counts = materialize(owner_counts, "owners")
    initial_counts = owner_counts.groupBy("cohort").agg(
        expr("sum(new_keys) AS new_keys"),
        expr("coalesce(sum(own_rows), 0) AS stored_rows"),
    )
    writes = attach(_writes(batch, cohort_rows), initial_counts, ["cohort"])
    writes = attach(writes, owner_counts.drop("new_keys"), ["cohort", JOB_ID_COL])
    taken_over_expr = f"""CASE
        WHEN before IS NULL THEN stored_rows - coalesce(own_rows, 0)
        WHEN before.{JOB_ID_COL} != {JOB_ID_COL} THEN stored_rows + new_keys
        ELSE 0
    END"""
    return writes.groupBy("delivery_id").agg(
        expr("sum(IF(before IS NULL, new_keys, 0)) AS inserted_rows"),
        expr("sum(stored_rows + IF(before IS NULL, 0, new_keys)) AS replaced_rows"),
        expr(f"sum({taken_over_expr}) AS taken_over_rows"),
    )


def _count_identical_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).count()


def build_row_history(batch: ImportBatch) -> DataFrame:
    """Build the SCD Type 2 history of each key, with version numbers and validity intervals.

    A delivery creates a ``version`` only if it changes a value or the job. ``valid_to`` is the
    next version's ``valid_from``, or null for the current version.
    """
    key = [batch.importer.key, TABLE_COL]
    columns = batch.importer.table_schema.names
    value_cols = [name for name in columns if name not in key]
    writes = batch.importer.with_own_lineage(_get_deduplicated_writes(batch)).select(
        *key, *ARRIVAL_COLS, struct_of(value_cols).alias("row")
    )
    lag_scan = OrderedScan(key, ARRIVAL_COLS, previous={"old_row": "row"})
    version_scan = OrderedScan(
        key,
        ARRIVAL_COLS,
        totals={"version": "step"},
        following={"valid_to": "delivered_at"},
    )

    def filter_changes(rows: DataFrame) -> DataFrame:
        changed = rows.where("row IS DISTINCT FROM old_row")
        return changed.selectExpr(*key, *ARRIVAL_COLS, "row", "1 AS step")

    hot_keys = lag_scan.large_groups(writes)
    regular_writes = attach(writes, hot_keys, key, "left_anti")
    versions = version_scan.over_small_groups(
        filter_changes(lag_scan.over_small_groups(regular_writes))
    )
    if not hot_keys.isEmpty():
        hot_writes = materialize(attach(writes, hot_keys, key, "left_semi"), "writes")
        changed = materialize(filter_changes(lag_scan.over(hot_writes)), "versions")
        versions = versions.unionByName(version_scan.over(changed))
    return versions.select("*", "row.*").selectExpr(
        TABLE_COL,
        *map(quoted, columns),
        "version",
        "delivered_at AS valid_from",
        "valid_to",
    )


def get_rows_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows valid at ``as_of``, given the output of :func:`build_row_history`."""
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return versions.where((col("valid_from") <= as_of) & not_expired)


def _get_deduplicated_writes(batch: ImportBatch) -> DataFrame:
    """Return all rows with their delivery metadata, dropping repeats of a key's previous write.

    A file's first delivery to a table is never a duplicate, so only keys in redelivered files
    need their write history tracked.
    """
    key = [batch.importer.key, TABLE_COL]
    file_key = [FILE_READ_COL, TABLE_COL]
    first_delivery = min_by(
        struct_of([JOB_ID_COL, *ARRIVAL_COLS]), struct_of(ARRIVAL_COLS)
    ).alias("first")
    files = (
        batch.sound_readings()
        .groupBy(*file_key)
        .agg(first_delivery, expr("count(*) > 1 AS resent"))
    )
    files = materialize(
        files.select(*file_key, "first.*", "resent"), "first-deliveries"
    )
    first_deliveries = files.drop("resent")
    first_rows = batch.stamped_rows(first_deliveries)
    resent_rows = batch.stamped_rows(files.where("resent").select(*file_key))
    tracked_rows = materialize(
        semi_join(first_rows.select(*key, FILE_READ_COL), resent_rows, key), "followed"
    )
    cohort_rows = _with_cohorts(tracked_rows, key)
    changes = _writes(batch, cohort_rows).where("writer IS DISTINCT FROM before")
    changes = changes.select(
        "cohort", FILE_READ_COL, f"cohort.{TABLE_COL}", JOB_ID_COL, *ARRIVAL_COLS
    )
    redeliveries = attach(
        changes, first_deliveries, first_deliveries.columns, "left_anti"
    )
    metadata = attach(cohort_rows, redeliveries, ["cohort", *file_key], "inner").select(
        key[0], *first_deliveries.columns
    )
    later_rows = attach(metadata, resent_rows, [*key, FILE_READ_COL], "inner")
    return first_rows.unionByName(materialize(later_rows, "later-rows"))


def _with_cohorts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``cohort`` to each (key, file read) row and flag one row per key as ``is_first``."""
    cohort_rows = attach(
        rows, assign_cohorts(rows, key, FILE_READ_COL), key
    ).withColumns(
        {
            "cohort": struct("cohort.*", TABLE_COL),
            "is_first": col(FILE_READ_COL) == col("least"),
        }
    )
    return materialize(cohort_rows.drop("least", "places"), "cohorts")


def _writes(batch: ImportBatch, cohort_rows: DataFrame) -> DataFrame:
    """Return each cohort's deliveries with their ``writer`` and previous writer (``before``)."""
    deliveries = batch.sound_readings().select(
        FILE_READ_COL, TABLE_COL, JOB_ID_COL, *ARRIVAL_COLS
    )
    cohort_files = distinct_keys(cohort_rows, ["cohort", FILE_READ_COL, TABLE_COL])
    writes = attach(deliveries, cohort_files, [FILE_READ_COL, TABLE_COL], "inner").drop(
        TABLE_COL
    )
    writes = materialize(
        writes.withColumn("writer", struct_of([JOB_ID_COL, FILE_READ_COL])), "writers"
    )
    return OrderedScan(["cohort"], ARRIVAL_COLS, previous={"before": "writer"}).over(
        writes
    )
