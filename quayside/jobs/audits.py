"""Jobs that audit table history and lineage, including lost and overwritten rows."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.setup import screened, screened_keys
from quayside.plans.records import RESULT_HISTORY, read_records, replace_records
from quayside.reports import coverage, events, history, overlaps, stored_rows
from quayside.sources.dataset import Dataset
from quayside.sources.scratch import scratch_scope
from quayside.sources.warehouse import Warehouse


def import_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted and updated by each delivery, and the resulting table size."""
    data = Dataset(spark, data_dir)
    return history.merge_counts(screened_keys(data), data.stored_rows)


@scratch_scope()
def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every row version for each genome name to support point-in-time queries."""
    warehouse = Warehouse.private(spark)
    versions = history.build_row_history(screened(Dataset(spark, data_dir)))
    replace_records(warehouse, RESULT_HISTORY, versions, even=True)
    return read_records(warehouse, RESULT_HISTORY)


def trace_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every stored row to its source job, image version and completion time."""
    data = Dataset(spark, data_dir)
    return stored_rows.get_row_lineage(data.stored_rows, data.events, data.versions)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where a late or redelivered event from an older job overwrote a newer result."""
    return overlaps.find_stale_rows(screened_keys(Dataset(spark, data_dir)))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that jobs reused for different genomes, where an upsert keeps only one."""
    return overlaps.find_reused_names(
        screened(Dataset(spark, data_dir), columns=["genome_size"])
    )


def import_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the jobs into groups that can be imported or replayed independently."""
    return overlaps.group_overlapping_jobs(screened_keys(Dataset(spark, data_dir)))


def skipped_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose result count differs from their declared input count."""
    return coverage.compare_result_counts(screened_keys(Dataset(spark, data_dir)))


def link_results_to_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each result to its input genome file, and list the unmatched inputs."""
    data = Dataset(spark, data_dir)
    return coverage.match_results_to_inputs(screened_keys(data), data.inputs)


def redelivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise event redeliveries per tenant: frequency, delay and payload changes."""
    return events.summarize_redeliveries(Dataset(spark, data_dir).events)
