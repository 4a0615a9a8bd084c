"""Track when all of a delivery's files are in storage, using the event and file streams.

A stream-stream join could never evict its state, because an event may arrive months late. The query
keeps its state in two tables instead: deduplicated written files, and paths that are still pending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.manifests import listed_files
from quayside.functions.times import MICROS_PER_SECOND, micros_between
from quayside.operators.joins import attach
from quayside.operators.sizes import broadcast_if_small
from quayside.plans.records import (
    AWAITED_FILES,
    SIGHTINGS,
    WRITTEN_FILES,
    append_new_records,
    replace_records,
)
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import Warehouse
from quayside.streaming.running import Schedule

FILE_TIMEOUT_SECONDS = 3600

_DELIVERY_COLS = (*ARRIVAL_COLS, JOB_ID_COL, "reports")


def start_watching(
    events: DataFrame,
    files: DataFrame,
    suffix: str,
    warehouse: Warehouse,
    schedule: Schedule,
) -> StreamingQuery:
    """Record the write time of each manifest file ending in ``suffix``, or mark it as pending.

    The two streams may interleave in any order, and reprocessing a batch is safe.
    """
    expected_files = events.withColumn("files", listed_files(suffix)).selectExpr(
        *ARRIVAL_COLS,
        JOB_ID_COL,
        "bigint(size(files)) AS reports",
        "explode(files) AS file"
    )
    written_files = files.where(col("file").endswith(suffix)).select(
        "file", "modified_at"
    )
    combined_stream = expected_files.unionByName(
        written_files, allowMissingColumns=True
    )

    def process_batch(batch: DataFrame) -> None:
        append_new_records(
            warehouse,
            WRITTEN_FILES,
            batch.where("reports IS NULL")[written_files.columns],
            ["file"],
        )
        new_expected = batch.where("reports IS NOT NULL")[expected_files.columns]
        pending_files = warehouse.table(AWAITED_FILES).union(new_expected).distinct()
        pending_paths = broadcast_if_small(pending_files.select("file").distinct())
        matched_files = warehouse.table(WRITTEN_FILES).join(
            pending_paths, "file", "left_semi"
        )
        joined = materialize(attach(pending_files, matched_files, ["file"]), "awaited")
        is_written = isnotnull("modified_at")
        append_new_records(
            warehouse, SIGHTINGS, joined.where(is_written), ["delivery_id", "file"]
        )
        replace_records(
            warehouse, AWAITED_FILES, joined.where(~is_written)[expected_files.columns]
        )

    warehouse.ensure([AWAITED_FILES], expected_files.schema)
    warehouse.ensure([SIGHTINGS], combined_stream.schema)
    return schedule.for_each_batch(combined_stream, process_batch)


def get_delivery_readiness(warehouse: Warehouse) -> DataFrame:
    """Return each delivery's status: ``ready`` on arrival, ``waited`` for files, or ``timed_out``.

    A file is on time if it is written before the event or within an hour after it. A delivery with
    pending files is reported as ``timed_out`` even if that hour has not yet elapsed.
    """
    expected_files = warehouse.table(SIGHTINGS).unionByName(
        warehouse.table(AWAITED_FILES), allowMissingColumns=True
    )
    is_on_time = (
        micros_between("delivered_at", "modified_at")
        <= FILE_TIMEOUT_SECONDS * MICROS_PER_SECOND
    )
    deliveries = expected_files.groupBy(*_DELIVERY_COLS).agg(
        count_if(is_on_time).alias("in_time"),
        F.max("modified_at").alias("last_written"),
    )
    return deliveries.selectExpr(
        "delivery_id",
        JOB_ID_COL,
        "reports",
        "in_time",
        """CASE
            WHEN in_time < reports THEN 'timed_out'
            WHEN last_written > delivered_at THEN 'waited'
            ELSE 'ready'
        END AS status""",
        "IF(in_time = reports, greatest(delivered_at, last_written), NULL) AS ready_at",
    )
