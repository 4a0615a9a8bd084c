"""Write events and stored rows that fail validation to quarantine tables."""

from functools import partial

from pyspark.sql import DataFrame

from quayside.plans.records import (
    QUARANTINED_EVENTS,
    QUARANTINED_ROWS,
    VALID_EVENTS,
    replace_records,
)
from quayside.reports.events import with_problems
from quayside.reports.stored_rows import find_invalid_rows
from quayside.sources.warehouse import Warehouse
from quayside.threads import run_concurrently


def validate_and_store_events(events: DataFrame, warehouse: Warehouse) -> None:
    """Store valid events unchanged and quarantine invalid events with their ``problems``."""
    checked_df = with_problems(events)
    valid_df = checked_df.where("problems = ''")
    invalid_df = checked_df.where("problems != ''")
    run_concurrently(
        events.sparkSession,
        partial(replace_records, warehouse, VALID_EVENTS, valid_df.drop("problems")),
        partial(replace_records, warehouse, QUARANTINED_EVENTS, invalid_df),
    )


def quarantine_rows(df: DataFrame, warehouse: Warehouse) -> None:
    """Copy quality rows that have ``problems`` to quarantine, leaving the source tables unchanged.

    The rows of ``df`` must be labelled with their table.
    """
    replace_records(warehouse, QUARANTINED_ROWS, find_invalid_rows(df))
