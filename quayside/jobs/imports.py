"""Jobs that load the output of completed jobs into the tenant tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from quayside.importers import QUALITY, TABLE_SETTING, TAXONOMY
from quayside.importers.versioned_quality import build_versioned_importer
from quayside.jobs.setup import (
    read_all_rows,
    loaded_warehouse,
    screened,
    prepare_intake_and_warehouse,
    screened_keys,
)
from quayside.operators.joins import with_match_flag
from quayside.plans import guarded, unchecked
from quayside.plans.importing import import_deliveries
from quayside.plans.intake import screen_events
from quayside.plans.policies import KEEP_HISTORY, LATEST_JOB, Policy
from quayside.plans.routing import table_setting
from quayside.plans.single_job import run_import
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL
from quayside.sources.dataset import Dataset
from quayside.sources.scratch import scratch_scope
from quayside.sources.warehouse import Warehouse


@scratch_scope()
def import_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all quality reports into the tenant tables on name; the latest delivery wins.

    Invalid deliveries are skipped and recorded in the import log. Returns the final rows of all
    tables, each with its source job ID.
    """
    batch, warehouse = prepare_intake_and_warehouse(Dataset(spark, data_dir))
    import_deliveries(batch, warehouse)
    return read_all_rows(warehouse)


@scratch_scope()
def import_into_new_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all quality tables from the event log alone, as in disaster recovery."""
    warehouse = Warehouse.private(spark)
    import_deliveries(screened(Dataset(spark, data_dir)), warehouse)
    return read_all_rows(warehouse)


def import_single_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid delivery with the most input files through the single-event entry point.

    Returns the target table with each row's ``outcome``: kept, replaced or inserted.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.private(spark)
    batch = screened_keys(data)
    largest_df = (
        batch.sound()
        .orderBy(desc_nulls_last("input_file_count"), *ARRIVAL_COLS)
        .limit(1)
    )
    if not (delivery := largest_df.select("delivery_id", TABLE_COL).first()):
        return read_all_rows(warehouse).withColumn("outcome", lit("kept"))
    existing_df = data.stored_rows.where(col(TABLE_COL) == delivery[TABLE_COL])
    warehouse.overwrite(existing_df, [delivery[TABLE_COL]])
    event = data.events.where(col("delivery_id") == delivery.delivery_id).first()
    setting = (
        data.specs.where(col("image") == event.image).select(table_setting()).first()[0]
    )
    run_import(
        lambda: spark,
        event.asDict(recursive=True),
        {TABLE_SETTING: setting},
        store=data.store,
        warehouse=warehouse,
    )
    incoming_df = batch.rows_of(batch.contents_of(largest_df))
    flagged_df = with_match_flag(
        read_all_rows(warehouse), incoming_df, ["name"], "sent"
    )
    return with_match_flag(flagged_df, existing_df, ["name"], "held").selectExpr(
        "* EXCEPT (sent, held)",
        "CASE WHEN NOT sent THEN 'kept' WHEN held THEN 'replaced' ELSE 'inserted' END AS outcome",
    )


@scratch_scope()
def import_keep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on job ID and name to keep every job's results; redelivered events add no rows."""
    batch, warehouse = prepare_intake_and_warehouse(
        Dataset(spark, data_dir), KEEP_HISTORY
    )
    import_deliveries(batch, warehouse)
    return read_all_rows(warehouse)


@scratch_scope()
def import_latest_job_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tables with the last completed job's row for each name, regardless of event order."""
    warehouse = Warehouse.private(spark)
    import_deliveries(screened(Dataset(spark, data_dir), policy=LATEST_JOB), warehouse)
    return read_all_rows(warehouse, LATEST_JOB.table_schema(QUALITY))


@scratch_scope()
def import_by_image_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tables that also accept reports from older tool versions, which lack some columns."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.private(spark)
    policy = Policy(stored=["version_label"])
    batch = screen_events(
        data.events, data.specs, data.store, QUALITY, policy, versions=data.versions
    )
    import_deliveries(batch, warehouse)
    return read_all_rows(warehouse, policy.table_schema(QUALITY))


@scratch_scope()
def import_with_own_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tables with a custom importer that normalizes reports across tool versions.

    The importer renames a column for the known versions, rescales one metric for one of them, and
    adds each row's ``version_label`` and the ``team`` from the spec.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.private(spark)
    importer = build_versioned_importer(data.versions)
    import_deliveries(screened(data, importer), warehouse)
    return read_all_rows(warehouse, importer.table_schema)


@scratch_scope()
def import_into_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quality reports into tenant-defined tables without creating new ones.

    These tables use the reports' column names and store the job ID in ``source_job``. Deliveries
    for other tables are logged as ``no_such_table``. Returns all rows with lowercase column names.
    """
    data = Dataset(spark, data_dir)
    importer = replace(QUALITY, lineage_column="source_job", creates_tables=False)
    renames = {name.lower(): name for name in QUALITY.columns.names} | {
        JOB_ID_COL: "source_job"
    }
    warehouse = Warehouse.private(spark)
    warehouse.overwrite(data.stored_rows.withColumnsRenamed(renames))
    import_deliveries(screened(data, importer), warehouse)
    return read_all_rows(warehouse, importer.table_schema)


@scratch_scope()
def import_taxonomy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the taxonomy tables from CSV files, keeping the first taxonomy call for each name."""
    warehouse = Warehouse.private(spark)
    import_deliveries(screened(Dataset(spark, data_dir), TAXONOMY), warehouse)
    return read_all_rows(warehouse, TAXONOMY.table_schema)


def import_strict_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quality reports, rejecting any delivery with a value that fails to cast."""
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    guarded.import_strictly(data.events, data.specs, data.store, QUALITY, warehouse)
    return read_all_rows(warehouse)


def import_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid quality report rows and quarantine those with invalid names or values."""
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    guarded.import_good_rows(data.events, data.specs, data.store, QUALITY, warehouse)
    return read_all_rows(warehouse)


@scratch_scope()
def import_unchecked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quality reports like a plain ``MERGE``, including null and duplicate names."""
    batch, warehouse = prepare_intake_and_warehouse(Dataset(spark, data_dir))
    unchecked.import_unchecked(batch, warehouse)
    return read_all_rows(warehouse)
