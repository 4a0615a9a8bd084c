"""Shared job setup. Each job that writes uses an isolated warehouse and never modifies inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.importers import QUALITY, Importer
from quayside.plans.intake import ImportBatch, screen_events
from quayside.plans.policies import ARRIVAL_ORDER, Policy
from quayside.schemas import get_arrival_metadata_fields
from quayside.sources.dataset import Dataset
from quayside.sources.warehouse import Warehouse
from quayside.threads import run_concurrently

QUALITY_TABLE = QUALITY.table_schema


def loaded_warehouse(data: Dataset) -> Warehouse:
    """Create an isolated warehouse seeded with the dataset's stored rows."""
    warehouse = Warehouse.private(data.spark)
    warehouse.overwrite(data.stored_rows)
    return warehouse


def screened(
    data: Dataset,
    importer: Importer = QUALITY,
    policy: Policy = ARRIVAL_ORDER,
    columns: Sequence[str] | None = None,
) -> ImportBatch:
    """Validate the importer's deliveries in the full event log, projecting rows to ``columns``."""
    return screen_events(data.events, data.specs, data.store, importer, policy, columns)


def screened_keys(data: Dataset, importer: Importer = QUALITY) -> ImportBatch:
    """Return the :func:`screened` batch with only the row keys, which is enough for most audits."""
    return screened(data, importer, columns=[])


def prepare_intake_and_warehouse(
    data: Dataset, policy: Policy = ARRIVAL_ORDER
) -> tuple[ImportBatch, Warehouse]:
    """Build the quality import batch and seed the warehouse concurrently."""
    batch, warehouse = run_concurrently(
        data.spark,
        partial(screened, data, QUALITY, policy),
        partial(loaded_warehouse, data),
    )
    return batch, warehouse


def read_all_rows(
    warehouse: Warehouse, schema: StructType = QUALITY_TABLE
) -> DataFrame:
    """Read every warehouse table with this schema, labelling each row with its table name."""
    return warehouse.snapshot(schema).rows()


def read_rows_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Read the quality tables with metadata identifying the delivery that wrote each row."""
    return warehouse.snapshot(
        QUALITY_TABLE, notes=get_arrival_metadata_fields(QUALITY_TABLE)
    ).rows()
