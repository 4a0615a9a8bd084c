"""Jobs that repair tables and verify that imports tolerate interruptions and replays."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from quayside.importers import QUALITY
from quayside.jobs.setup import (
    QUALITY_TABLE,
    read_all_rows,
    loaded_warehouse,
    read_rows_with_lineage,
    prepare_intake_and_warehouse,
)
from quayside.operators.tallies import count_by_key, count_unmatched_rows
from quayside.plans import repairs
from quayside.plans.importing import import_deliveries
from quayside.plans.intake import ImportBatch, screen_events
from quayside.plans.policies import ANY_IMPORT_ORDER
from quayside.plans.scheduled import import_pending, build_import_steps
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL
from quayside.sources.dataset import Dataset
from quayside.sources.scratch import scratch_scope
from quayside.sources.warehouse import Warehouse
from quayside.threads import run_concurrently

FIRST_RUN_AT = datetime(2025, 2, 15, tzinfo=UTC)


def replay_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the full event log twice and return per-table counts to verify idempotency."""
    batch, warehouse = prepare_intake_and_warehouse(Dataset(spark, data_dir))
    initial_df = read_all_rows(warehouse)
    import_deliveries(batch, warehouse)
    imported_df = read_all_rows(warehouse)
    import_deliveries(batch, warehouse)
    replayed_df = read_all_rows(warehouse)
    return count_by_key(
        [TABLE_COL],
        rows_before=(initial_df, "count(*)"),
        rows_after_import=(imported_df, "count(*)"),
        rows_after_replay=(replayed_df, "count(*)"),
        rows_replayed=(batch.sound(), "sum(row_count)"),
        jobs_after_replay=(replayed_df, f"count(DISTINCT {JOB_ID_COL})"),
        rows_changed=(
            count_unmatched_rows(replayed_df, imported_df, [TABLE_COL]),
            "sum(copies)",
        ),
    )


@scratch_scope()
def import_resume_after_stop(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Interrupt a scheduled import halfway, resume it in the next run, and return the final rows.

    The first run reads deliveries before ``first_run_at``. It completes a third of the tables,
    merges another third and stops before logging that merge. ``arrived`` indicates whether a row's
    delivery came ``before_stop`` or ``after_stop``, or the row is ``untouched``.
    """
    data = Dataset(spark, data_dir)
    is_early = col("delivered_at") < first_run_at
    batch, warehouse = run_concurrently(
        spark,
        partial(_screen_order_independent, data, data.events.where(is_early)),
        partial(loaded_warehouse, data),
    )
    steps = build_import_steps(batch, warehouse, parts=3)
    for step in steps[: len(steps) // 2]:
        step()

    reopened = Warehouse(spark, warehouse.root, warehouse.database_prefix)
    import_pending(data.events, data.specs, data.store, QUALITY, reopened)
    phase = (
        when(is_early, "before_stop")
        .when(~is_early, "after_stop")
        .otherwise("untouched")
    )
    return (
        read_rows_with_lineage(reopened)
        .withColumn("arrived", phase)
        .drop(*ARRIVAL_COLS)
    )


@scratch_scope()
def concurrent_imports(
    spark: SparkSession, data_dir: str, workers: int = 3
) -> DataFrame:
    """Hash-partition the jobs across importers that write to the same tables concurrently.

    On a write conflict, an importer retries its merge against the latest table version; bulk
    merges are serialized instead. In both cases the final rows match those of a single import.
    Each row includes the ``delivery_id`` that wrote it.
    """
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    assigned_worker = pmod(xxhash64(JOB_ID_COL), lit(workers))

    def import_shard(worker_id: int) -> None:
        shard_df = data.events.where(assigned_worker == worker_id)
        import_deliveries(_screen_order_independent(data, shard_df), warehouse)

    run_concurrently(
        spark, *(partial(import_shard, worker_id) for worker_id in range(workers))
    )
    return read_rows_with_lineage(warehouse).drop("delivered_at")


def rollback_withdrawn_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the results of withdrawn tool versions, falling back to trusted results."""
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    table_names = warehouse.catalog.table_names()
    repairs.purge_withdrawn(
        data.events,
        data.specs,
        data.store,
        QUALITY,
        warehouse,
        table_names,
        data.versions,
    )
    return read_all_rows(warehouse)


def repair_repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tables by name; ``copies`` is the original row count for each name."""
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    repairs.restore_unique_keys(
        warehouse, warehouse.catalog.table_names(), QUALITY, data.events
    )
    return warehouse.snapshot(QUALITY_TABLE, notes=[repairs.COPIES]).rows()


def _screen_order_independent(data: Dataset, events: DataFrame) -> ImportBatch:
    return screen_events(events, data.specs, data.store, QUALITY, ANY_IMPORT_ORDER)
