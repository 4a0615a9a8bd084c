"""Import and dispatch events as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.importers import IMPORTERS, Importer
from quayside.plans.importing import import_deliveries
from quayside.plans.intake import screen_events
from quayside.plans.policies import ANY_IMPORT_ORDER, Policy
from quayside.plans.routing import dispatch_events
from quayside.schemas import TABLE_COL
from quayside.sources.stores import FileStore
from quayside.sources.warehouse import Warehouse
from quayside.streaming.running import Schedule

DEAD_LETTER_QUEUE = "dead_letter"


def start_imports(
    events: DataFrame,
    specs: DataFrame,
    store: FileStore,
    importer: Importer,
    warehouse: Warehouse,
    schedule: Schedule,
    policy: Policy = ANY_IMPORT_ORDER,
) -> StreamingQuery:
    """Import each micro-batch of ``events``. The tables and the import log are the only state."""

    def import_batch(batch_df: DataFrame) -> None:
        import_deliveries(
            screen_events(batch_df, specs, store, importer, policy), warehouse
        )

    return schedule.for_each_batch(events, import_batch)


def with_queues(
    events: DataFrame, specs: DataFrame, importers: Sequence[Importer] = IMPORTERS
) -> DataFrame:
    """Add each event's ``queue``: its importer's, or the dead-letter queue with a ``reason``."""
    return dispatch_events(events, specs, importers).selectExpr(
        *events.columns,
        "fault AS reason",
        f"IF(fault IS NULL, {TABLE_COL}, NULL) AS {TABLE_COL}",
        f"IF(fault IS NULL, py_module, '{DEAD_LETTER_QUEUE}') AS queue",
    )


def start_queues(
    routed_df: DataFrame, output_dir: str, schedule: Schedule
) -> StreamingQuery:
    """Stream the output of :func:`with_queues` to Parquet exactly once, partitioned by queue."""
    writer = (
        routed_df.writeStream.format("parquet")
        .option("path", output_dir)
        .partitionBy("queue")
    )
    return schedule.start(writer)
