"""Jobs that validate events, importer specs and stored rows."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import records, validation
from quayside.reports import events, stored_rows
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, JOB_EVENTS
from quayside.sources.dataset import Dataset
from quayside.sources.warehouse import Warehouse


def check_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the event fields that are null, zero or empty."""
    fields = [name for name in JOB_EVENTS.names if name not in ARRIVAL_COLS]
    return events.find_missing_fields(Dataset(spark, data_dir).events, fields)


def check_zoned_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that completion times are timezone-aware, and parse the valid ones as timestamps."""
    return events.parse_completion_times(Dataset(spark, data_dir).events)


def check_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from stored names and notes, and flag blank names."""
    return stored_rows.trim_text_columns(Dataset(spark, data_dir).stored_rows)


def check_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored numeric values that are missing or below their minimum."""
    return stored_rows.find_invalid_measures(Dataset(spark, data_dir).stored_rows)


def find_control_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the first control or invisible character in stored names and notes."""
    return stored_rows.find_control_chars(Dataset(spark, data_dir).stored_rows)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events into valid and quarantine tables, and list their validation errors."""
    warehouse = Warehouse.private(spark)
    validation.validate_and_store_events(Dataset(spark, data_dir).events, warehouse)
    valid = warehouse.table(records.VALID_EVENTS).selectExpr(
        "delivery_id", JOB_ID_COL, "'' AS problems"
    )
    invalid = warehouse.table(records.QUARANTINED_EVENTS).select(
        "delivery_id", JOB_ID_COL, "problems"
    )
    return valid.union(invalid).selectExpr("*", "problems = '' AS valid")


def validate_importer_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the importer specs, and count the deliveries that each one affects."""
    data = Dataset(spark, data_dir)
    return events.validate_specs(data.specs, data.events)


def validate_quality_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored rows that fail validation, and count them by source job."""
    df = Dataset(spark, data_dir).stored_rows
    validation.quarantine_rows(df, Warehouse.private(spark))
    return stored_rows.count_violations_by_job(df)
