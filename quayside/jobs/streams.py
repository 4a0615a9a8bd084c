"""Jobs that replay the stored event log through the streaming queries.

The log is split into two batches. Each query processes the first batch, stops, and restarts from
its checkpoint to process the second, simulating scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quayside.importers import QUALITY
from quayside.jobs.setup import loaded_warehouse, read_rows_with_lineage
from quayside.plans.records import DAILY_THROUGHPUT
from quayside.schemas import JOB_ID_COL, TABLE_COL
from quayside.sources.dataset import Dataset
from quayside.sources.scratch import new_folder
from quayside.sources.warehouse import Warehouse
from quayside.streaming import imports, job_tables, readiness
from quayside.streaming.running import Inbox, Schedule


def stream_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import quality reports as events arrive, returning each row with its source delivery ID."""
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    replay = _StreamReplay(data)
    replay.run(
        lambda schedule: imports.start_imports(
            replay.events, data.specs, data.store, QUALITY, warehouse, schedule
        )
    )
    return read_rows_with_lineage(warehouse).drop("delivered_at")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events to per-importer queues, sending unroutable ones to a dead-letter queue."""
    data = Dataset(spark, data_dir)
    replay = _StreamReplay(data)
    queue_dir = new_folder(spark, "queues").uri
    routed_df = imports.with_queues(replay.events, data.specs)
    replay.run(lambda schedule: imports.start_queues(routed_df, queue_dir, schedule))
    queues_df = spark.read.schema(routed_df.schema).parquet(queue_dir)
    return queues_df.select("delivery_id", JOB_ID_COL, "queue", "reason", TABLE_COL)


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table with one event per job."""
    warehouse = Warehouse.private(spark)
    replay = _StreamReplay(Dataset(spark, data_dir))
    replay.run(
        lambda schedule: job_tables.start_first_deliveries(
            replay.events, warehouse, schedule
        )
    )
    return job_tables.first_deliveries(warehouse)


def stream_job_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of completed jobs, their inputs and their late events per image."""
    warehouse = Warehouse.private(spark)
    replay = _StreamReplay(Dataset(spark, data_dir))
    replay.run(
        lambda schedule: job_tables.start_throughput(replay.events, warehouse, schedule)
    )
    return warehouse.table(DAILY_THROUGHPUT)


def stream_reports_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to the stream of written files to detect when all their reports are ready."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.private(spark)
    replay = _StreamReplay(data)
    files_df = replay.stream_of(data.listing, "modified_at")
    replay.run(
        partial(
            readiness.start_watching, replay.events, files_df, QUALITY.suffix, warehouse
        )
    )
    return readiness.get_delivery_readiness(warehouse)


class _StreamReplay:
    """Replays static logs as streams, split into two batches at the median delivery time."""

    def __init__(self, data: Dataset):
        self._spark = data.spark
        median = data.events.agg(
            percentile_approx(unix_micros("delivered_at"), 0.5)
        ).first()[0]
        self._half_time = median or 0
        self._halves: tuple[list, list] = ([], [])
        self.events = self.stream_of(data.events, "delivered_at")

    def stream_of(self, log_df: DataFrame, timestamp_col: str) -> DataFrame:
        """Register ``log_df`` for replay and return the stream that will receive its rows."""
        inbox = Inbox(
            self._spark, new_folder(self._spark, "inbox").uri, log_df.schema
        ).created()
        in_first_half = unix_micros(timestamp_col) <= self._half_time
        for batch, predicate in zip(self._halves, (in_first_half, ~in_first_half)):
            batch.append((inbox, log_df.where(predicate)))
        return inbox.stream()

    def run(self, start_query: Callable[[Schedule], StreamingQuery]) -> None:
        """For each batch, write its rows, start the query and wait for it to finish."""
        schedule = Schedule(new_folder(self._spark, "checkpoint").uri)
        for batch in self._halves:
            for inbox, batch_df in batch:
                inbox.put(batch_df)
            start_query(schedule).awaitTermination()
