"""Read and write the operational tables, stored in the warehouse alongside tenant tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quayside.errors import ConcurrentWriteError
from quayside.operators.matching import Keys
from quayside.plans.merging import merge_into
from quayside.plans.routing import NO_IMPORTER_FAULTS
from quayside.schemas import JOB_ID_COL, TABLE_COL
from quayside.sources.warehouse import Warehouse

IMPORT_LOG = "operations.import_log"
UNCLAIMED_EVENTS = "operations.unclaimed_events"
LOST_CELLS = "operations.lost_cells"
QUARANTINED_LINES = "operations.quarantined_lines"
QUARANTINED_ROWS = "operations.quarantined_rows"
QUARANTINED_EVENTS = "operations.quarantined_events"
VALID_EVENTS = "operations.valid_events"
SURPLUS_ROWS = "operations.surplus_rows"
WITHDRAWN_ROWS = "operations.withdrawn_rows"
RESULT_HISTORY = "operations.result_history"
FIRST_DELIVERIES = "operations.first_deliveries"
SEEN_DELIVERIES = "operations.seen_deliveries"
FINISHED_JOBS = "operations.finished_jobs"
DAILY_THROUGHPUT = "operations.daily_throughput"
WRITTEN_FILES = "operations.written_files"
AWAITED_FILES = "operations.awaited_files"
SIGHTINGS = "operations.sightings"

# Records that refer to a tenant table store its name in this column, because
# ``target_table`` would be interpreted as the record's own destination.
_TENANT_TABLE_COL = "tenant_table"


def append_new_records(
    warehouse: Warehouse, table: str, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Append the ``rows`` whose ``keys`` are not yet in the table, so that reruns are idempotent.

    The table is created if it does not exist, and compacted when small files accumulate.
    """
    merge_keys = Keys(
        [_TENANT_TABLE_COL if key == TABLE_COL else key for key in keys], null_safe=True
    )
    merge_into(
        warehouse,
        table,
        rows.withColumnRenamed(TABLE_COL, _TENANT_TABLE_COL),
        merge_keys,
        create=True,
    )
    if warehouse.is_fragmented(table):
        with suppress(ConcurrentWriteError):
            warehouse.compact(table)


def replace_records(
    warehouse: Warehouse, table: str, rows: DataFrame, even: bool = False
) -> None:
    """Overwrite the table with ``rows``. For ``even``, see :meth:`Warehouse.overwrite`."""
    records = rows.withColumnRenamed(TABLE_COL, _TENANT_TABLE_COL).withColumn(
        TABLE_COL, lit(table)
    )
    warehouse.overwrite(records, [table], even)


def read_records(warehouse: Warehouse, table: str) -> DataFrame:
    """Read an operational table, restoring the original column names."""
    return warehouse.table(table).withColumnRenamed(_TENANT_TABLE_COL, TABLE_COL)


def log_outcomes(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append validated deliveries to the import log, with their fault or ``sound`` as ``status``."""
    routing_faults = (*NO_IMPORTER_FAULTS, "no_files")
    read_faults = (
        "missing_file",
        "unreadable_file",
        "mixed_headers",
        "missing_columns",
    )
    outcomes = deliveries.selectExpr(
        "delivery_id",
        "delivered_at",
        JOB_ID_COL,
        "py_module",
        "coalesce(fault, 'sound') AS status",
        f"IF(fault IN {NO_IMPORTER_FAULTS}, NULL, bigint(size(files))) AS file_count",
        f"IF(fault IN {routing_faults}, NULL, {TABLE_COL}) AS {TABLE_COL}",
        f"IF(fault IN {read_faults}, NULL, row_count) AS row_count",
    )
    append_new_records(warehouse, IMPORT_LOG, outcomes, ["delivery_id", "status"])
