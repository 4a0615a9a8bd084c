"""Repair stored tables by rewriting them. Removed rows are recorded before any table changes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull
from pyspark.sql.types import LongType, StructField

from quayside.functions.text import quoted
from quayside.importers import Importer
from quayside.operators.joins import attach, distinct_keys, semi_join, anti_join
from quayside.operators.matching import Keys
from quayside.operators.merge import Merge
from quayside.operators.ordered import struct_of
from quayside.plans.importing import reject_unusable_targets, deduplicate_rows
from quayside.plans.intake import screen_events
from quayside.plans.policies import ARRIVAL_ORDER, Policy
from quayside.plans.records import SURPLUS_ROWS, WITHDRAWN_ROWS, append_new_records
from quayside.schemas import (
    ARRIVAL_COLS,
    JOB_ID_COL,
    TABLE_COL,
    get_arrival_metadata_fields,
)
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.stores import FileStore
from quayside.sources.warehouse import Warehouse

COPIES = StructField("copies", LongType())
"""Metadata field added by a repair: the number of rows that had this row's key."""


@scratch_scope()
def restore_unique_keys(
    warehouse: Warehouse,
    tables: Iterable[str],
    importer: Importer,
    events: DataFrame,
    side_table: str = SURPLUS_ROWS,
) -> None:
    """Deduplicate each of the importer's ``tables`` by key and remove rows with a null key.

    Keeps the row from the most recently delivered job, breaking ties by the greatest values. Each
    distinct removed row is written to ``side_table`` with the number of ``copies`` removed.
    """
    schema = importer.table_schema
    snapshot = warehouse.snapshot(schema, tables, get_arrival_metadata_fields(schema))
    stored_df = snapshot.rows()
    keys = [importer.key, TABLE_COL]
    quoted_keys = [quoted(name) for name in keys]
    is_null_key = isnull(quoted(importer.key))
    invalid_keys_df = (
        stored_df.groupBy(*quoted_keys).count().where(is_null_key | (col("count") > 1))
    )
    invalid_keys_df = materialize(invalid_keys_df.drop("count"), "damaged-keys")

    values = struct_of([name for name in stored_df.columns if name not in keys])
    variants_df = (
        attach(stored_df, invalid_keys_df, keys, "left_semi")
        .groupBy(
            *quoted_keys,
            col(importer.lineage_column).alias(JOB_ID_COL),
            values.alias("cells"),
        )
        .agg(count("*").alias("copies"))
    )
    latest_arrivals_df = events.groupBy(JOB_ID_COL).agg(
        F.max(struct_of(ARRIVAL_COLS)).alias("delivered")
    )
    variants_df = materialize(
        attach(variants_df, latest_arrivals_df, [JOB_ID_COL]), "variants"
    )
    deduplicated_df = (
        variants_df.where(~is_null_key)
        .groupBy(*quoted_keys)
        .agg(
            expr("max(struct(delivered, cells)).cells AS kept"),
            F.sum("copies").alias("total"),
        )
    )

    columns = [*keys, *(name for name in schema.names if name not in keys)]
    removed_df = (
        attach(variants_df, deduplicated_df, keys)
        .selectExpr(*quoted_keys, "cells.*", "copies - int(cells <=> kept) AS copies")
        .groupBy(*map(quoted, columns))
        .agg(F.sum("copies").alias("copies"))
    )
    append_new_records(warehouse, side_table, removed_df.where("copies > 0"), columns)
    valid_df = attach(stored_df, invalid_keys_df, keys, "left_anti").withColumn(
        "copies", expr("1L")
    )
    repaired_df = valid_df.unionByName(
        deduplicated_df.selectExpr(*quoted_keys, "kept.*", "total AS copies")
    )
    warehouse.replace(repaired_df, snapshot.states, based_on=snapshot)


@scratch_scope()
def purge_withdrawn(
    events: DataFrame,
    specs: DataFrame,
    store: FileStore,
    importer: Importer,
    warehouse: Warehouse,
    tables: Iterable[str],
    versions: DataFrame,
    policy: Policy = ARRIVAL_ORDER,
    side_table: str = WITHDRAWN_ROWS,
) -> None:
    """Remove the rows of jobs that ran a withdrawn version, and upsert the other jobs' results.

    Updates ``tables`` and the other jobs' target tables in a single write, so a genome with a
    trusted result never appears missing to readers. Removed rows are written to ``side_table``.
    """
    withdrawn_df = semi_join(events, versions.where("withdrawn"), ["image_digest"])
    withdrawn_df = materialize(
        distinct_keys(withdrawn_df, [JOB_ID_COL]), "withdrawn-jobs"
    )
    trusted_batch = screen_events(
        anti_join(events, withdrawn_df, [JOB_ID_COL]), specs, store, importer, policy
    )
    trusted_batch = reject_unusable_targets(trusted_batch, warehouse)
    tables = {*tables, *trusted_batch.targets}
    schema = policy.table_schema(importer)
    snapshot = warehouse.snapshot(schema, tables, get_arrival_metadata_fields(schema))
    stored_df = snapshot.rows()
    withdrawn_jobs_df = importer.with_own_lineage(withdrawn_df)
    join_keys = [importer.lineage_column]

    removed_df = semi_join(stored_df, withdrawn_jobs_df, join_keys).drop(*ARRIVAL_COLS)
    append_new_records(warehouse, side_table, removed_df, removed_df.columns)
    merge = Merge(
        anti_join(stored_df, withdrawn_jobs_df, join_keys),
        deduplicate_rows(trusted_batch, trusted_batch.sound_rows()),
        Keys(policy.keys(importer), unique_source=True),
        notes=() if policy.notes_arrival else ARRIVAL_COLS,
    )
    warehouse.replace(
        merge.upserted(policy.stored_precedence(importer)), tables, based_on=snapshot
    )
