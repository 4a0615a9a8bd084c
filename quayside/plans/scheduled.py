"""Batch imports over the full event log: scheduled runs and concurrent runs of all importers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.importers import IMPORTERS, Importer
from quayside.operators.joins import anti_join
from quayside.plans.importing import (
    TABLE_FAULTS,
    import_deliveries,
    merge_rows,
    reject_unusable_targets,
)
from quayside.plans.intake import ImportBatch, screen_events
from quayside.plans.policies import ANY_IMPORT_ORDER, ARRIVAL_ORDER, Policy
from quayside.plans.records import (
    IMPORT_LOG,
    UNCLAIMED_EVENTS,
    append_new_records,
    log_outcomes,
)
from quayside.plans.routing import NO_IMPORTER_FAULTS, dispatch_events
from quayside.schemas import TABLE_COL
from quayside.sources.scratch import scratch_scope
from quayside.sources.specs import read_specs
from quayside.sources.stores import FileStore, FolderStore
from quayside.sources.warehouse import Warehouse
from quayside.threads import run_concurrently

log = logging.getLogger(__name__)


def get_pending_events(
    events: DataFrame, warehouse: Warehouse, retry: Sequence[str] = ()
) -> DataFrame:
    """Return deliveries that are not in the import log, or only logged with faults in ``retry``.

    Deliveries that failed because of their target table's state are always retried.
    """
    if not warehouse.catalog.exists(IMPORT_LOG):
        return events
    processed_df = warehouse.table(IMPORT_LOG).where(
        ~col("status").isin(*retry, *TABLE_FAULTS)
    )
    return anti_join(events, processed_df, ["delivery_id"])


def import_pending(
    events: DataFrame,
    specs: DataFrame,
    store: FileStore,
    importer: Importer,
    warehouse: Warehouse,
    parts: int = 1,
    retry: Sequence[str] = (),
) -> None:
    """Import the events from :func:`get_pending_events` using the ``ANY_IMPORT_ORDER`` policy.

    The import log and the tables are the only state, so the next run completes an interrupted one.
    With multiple ``parts``, an interruption loses only the work on one group of tables.
    """
    pending_df = get_pending_events(events, warehouse, retry)
    with scratch_scope():
        batch = screen_events(pending_df, specs, store, importer, ANY_IMPORT_ORDER)
        for step in build_import_steps(batch, warehouse, parts):
            step()


def build_import_steps(
    batch: ImportBatch, warehouse: Warehouse, parts: int
) -> list[Callable[[], object]]:
    """Build the ordered write steps of a scheduled import: merge, then log, for each sub-batch.

    An interruption between the two leaves deliveries merged but not logged. The merge is
    idempotent: each row records the delivery that wrote it, and no earlier delivery overwrites it.
    """

    def merge_sub_batch(sub_batch: ImportBatch) -> None:
        merge_rows(sub_batch, sub_batch.rows_to_merge(), warehouse)

    sub_batches = []
    remaining_batch = reject_unusable_targets(batch, warehouse)
    targets = remaining_batch.targets
    for index in range(1, min(parts, len(targets))):
        in_sub_batch = col(TABLE_COL).isin(targets[index::parts]).eqNullSafe(True)
        sub_batches.append(remaining_batch.for_tables(in_sub_batch))
        remaining_batch = remaining_batch.for_tables(~in_sub_batch)
    steps = []
    for sub_batch in (*sub_batches, remaining_batch):
        steps += [
            partial(merge_sub_batch, sub_batch),
            partial(log_outcomes, warehouse, sub_batch.deliveries),
        ]
    return steps


def run_importers(
    events: DataFrame,
    specs: DataFrame,
    store: FileStore,
    warehouses: Mapping[Importer, Warehouse],
    records: Warehouse,
    policy: Policy = ARRIVAL_ORDER,
) -> None:
    """Run the importers concurrently, each on the events that the specs route to it.

    Events that no importer can handle are written to ``records``. If an importer fails, the
    others still finish, and the errors are then raised together as an ``ExceptionGroup``.
    """

    def run_importer(importer: Importer) -> Exception | None:
        try:
            with scratch_scope():
                batch = screen_events(events, specs, store, importer, policy)
                import_deliveries(batch, warehouses[importer])
        except Exception as error:
            log.exception("The importer %s failed", importer.module)
            return error
        return None

    def record_unclaimed_events() -> None:
        dispatched_df = dispatch_events(events, specs, list(warehouses))
        unclaimed_df = dispatched_df.where(col("fault").isin(*NO_IMPORTER_FAULTS))
        append_new_records(
            records,
            UNCLAIMED_EVENTS,
            unclaimed_df.select(*events.columns, "fault"),
            ["delivery_id"],
        )

    tasks = [partial(run_importer, importer) for importer in warehouses]
    errors = [
        error
        for error in run_concurrently(
            events.sparkSession, record_unclaimed_events, *tasks
        )
        if error
    ]
    if errors:
        raise ExceptionGroup("Some importers failed; the others finished", errors)


def import_from_folders(
    events: DataFrame,
    specs_uri: str,
    base_uri: str,
    warehouse: Warehouse,
    importers: Sequence[Importer] = IMPORTERS,
) -> None:
    """Call :func:`run_importers` with the production setup: YAML specs and files under ``base_uri``.

    Events may be imported in any order. If importers share a ``module``, the last one is used.
    """
    importers_by_module = {importer.module: importer for importer in importers}
    warehouses = dict.fromkeys(importers_by_module.values(), warehouse)
    specs = read_specs(warehouse.spark, specs_uri)
    run_importers(
        events, specs, FolderStore(base_uri), warehouses, warehouse, ANY_IMPORT_ORDER
    )
