"""Jobs that route events to importers and report the outcomes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from quayside.importers import IMPORTERS, QUALITY, Importer
from quayside.jobs.setup import read_all_rows, loaded_warehouse, screened, screened_keys
from quayside.operators.tallies import count_by_key
from quayside.plans import routing
from quayside.plans.importing import import_deliveries
from quayside.plans.records import IMPORT_LOG, log_outcomes, read_records
from quayside.plans.scheduled import run_importers
from quayside.reports.events import find_failed_jobs
from quayside.schemas import JOB_ID_COL, TABLE_COL
from quayside.sources.dataset import Dataset
from quayside.sources.scratch import scratch_scope
from quayside.sources.warehouse import Warehouse
from quayside.threads import run_concurrently


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each delivery's importer by image, version by digest, and target table by tenant."""
    data = Dataset(spark, data_dir)
    labels = data.versions.select("image_digest", "version_label")
    return (
        routing.route(data.events, data.specs)
        .join(labels, "image_digest", "left")
        .selectExpr(
            "delivery_id",
            JOB_ID_COL,
            "route AS status",
            "spec_file",
            "py_module",
            TABLE_COL,
            "version_label",
        )
    )


def select_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the quality reports from each manifest, and flag deliveries that have none."""
    return routing.select_files(Dataset(spark, data_dir).events, QUALITY.suffix)


@scratch_scope()
def tenant_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each job's results into its tenant's database, and list the resulting tables.

    Returns one row per table with its number of valid ``deliveries``, and its ``row_count`` and
    number of distinct ``jobs`` after the import.
    """
    warehouse = Warehouse.private(spark)
    import_deliveries(screened(Dataset(spark, data_dir)), warehouse)
    successful_imports = read_records(warehouse, IMPORT_LOG).where("status = 'sound'")
    stored_rows = read_all_rows(warehouse)
    counts = count_by_key(
        [TABLE_COL],
        deliveries=(successful_imports, "count(*)"),
        row_count=(stored_rows, "count(*)"),
        jobs=(stored_rows, f"count(DISTINCT {JOB_ID_COL})"),
    )
    return counts.selectExpr(
        f"split_part({TABLE_COL}, '.', 1) AS database_name",
        f"split_part({TABLE_COL}, '.', 2) AS table_name",
        f"* EXCEPT ({TABLE_COL})",
    )


@scratch_scope()
def import_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import, writing each delivery's status or failure reason to an import log."""
    data = Dataset(spark, data_dir)
    dispatched = routing.dispatch_events(data.events, data.specs)
    unrouted = dispatched.where(col("fault").isin(*routing.NO_IMPORTER_FAULTS))
    warehouse = Warehouse.private(spark)
    log_outcomes(
        warehouse,
        _screen_for_all_importers(data).unionByName(unrouted, allowMissingColumns=True),
    )
    return read_records(warehouse, IMPORT_LOG).drop("delivered_at", "py_module")


def failed_job_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs with failed imports, and whether a later delivery succeeded."""
    return find_failed_jobs(_screen_for_all_importers(Dataset(spark, data_dir)))


def run_all_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every importer on the combined event log, and count deliveries and rows per table."""
    data = Dataset(spark, data_dir)
    warehouses = {
        importer: (
            loaded_warehouse(data) if importer is QUALITY else Warehouse.private(spark)
        )
        for importer in IMPORTERS
    }
    before = {
        imp: read_all_rows(warehouses[imp], imp.table_schema) for imp in IMPORTERS
    }
    run_importers(
        data.events, data.specs, data.store, warehouses, records=warehouses[QUALITY]
    )
    summaries = (
        _summarize_import(imp, before[imp], warehouses[imp]) for imp in IMPORTERS
    )
    return reduce(DataFrame.union, summaries)


def _summarize_import(
    importer: Importer, before: DataFrame, warehouse: Warehouse
) -> DataFrame:
    outcomes = read_records(warehouse, IMPORT_LOG).where(isnotnull(TABLE_COL))
    counts = count_by_key(
        [TABLE_COL],
        imported=(outcomes, "count_if(status = 'sound')"),
        failed=(outcomes, "count_if(status != 'sound')"),
        rows_read=(outcomes, "sum(row_count) FILTER (WHERE status = 'sound')"),
        rows_before=(before, "count(*)"),
        rows_after=(read_all_rows(warehouse, importer.table_schema), "count(*)"),
    )
    tables_with_deliveries = counts.where("imported + failed > 0")
    return tables_with_deliveries.select(lit(importer.module).alias("py_module"), "*")


def _screen_for_all_importers(data: Dataset) -> DataFrame:
    intakes = run_concurrently(
        data.spark, *(partial(screened_keys, data, imp) for imp in IMPORTERS)
    )
    return reduce(DataFrame.unionByName, (intake.deliveries for intake in intakes))
