"""Incrementally maintain per-job tables and daily aggregates from the event stream.

The tables are the only state. New jobs are appended and redeliveries leave existing rows unchanged,
so a per-job table is only rewritten when an earlier delivery arrives out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import (
    MICROS_PER_SECOND,
    parse_instant,
    micros_between,
    utc_date,
)
from quayside.operators.joins import attach, anti_join
from quayside.operators.matching import Keys
from quayside.operators.ordered import first_per_key, struct_of
from quayside.operators.sizes import broadcast_if_small
from quayside.plans.merging import merge_into
from quayside.plans.records import (
    DAILY_THROUGHPUT,
    FINISHED_JOBS,
    FIRST_DELIVERIES,
    SEEN_DELIVERIES,
    append_new_records,
    replace_records,
)
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import Warehouse
from quayside.streaming.running import Schedule

LATE_AFTER_SECONDS = 3600

_JOB_MERGE_KEYS = Keys([JOB_ID_COL], unique_source=True)
_DELIVERY_COLS = (
    "delivery_id",
    "delivered_at",
    "namespace_prefix",
    "image",
    "completion_time",
)


def start_first_deliveries(
    events: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Upsert each job's earliest delivery into one table and record all delivery IDs in another."""
    deliveries = events.select(JOB_ID_COL, *_DELIVERY_COLS)

    def process_batch(batch: DataFrame) -> None:
        append_new_records(
            warehouse,
            SEEN_DELIVERIES,
            batch.select("delivery_id", JOB_ID_COL),
            ["delivery_id"],
        )
        changes = _find_new_first_deliveries(batch, warehouse.table(FIRST_DELIVERIES))
        merge_into(
            warehouse,
            FIRST_DELIVERIES,
            changes.drop("displaced"),
            _JOB_MERGE_KEYS,
            update=True,
        )

    warehouse.ensure([FIRST_DELIVERIES], deliveries.schema)
    warehouse.ensure(
        [SEEN_DELIVERIES], deliveries.select("delivery_id", JOB_ID_COL).schema
    )
    return schedule.for_each_batch(deliveries, process_batch)


def first_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return each job's earliest delivery so far, with its redelivery count in ``repeats``."""
    repeat_counts = (
        warehouse.table(SEEN_DELIVERIES)
        .groupBy(JOB_ID_COL)
        .agg(expr("count(*) - 1 AS repeats"))
    )
    return warehouse.table(FIRST_DELIVERIES).join(repeat_counts, JOB_ID_COL)


def start_throughput(
    events: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Start a query that maintains :func:`daily_throughput` in a table.

    Each job is counted by its earliest delivery with a valid completion time. An out-of-order
    delivery can move a job to another day or image, so the days affected by a batch are
    recomputed and all other days are left unchanged.
    """
    completed_at = parse_instant(col("completion_time")).alias("completed_at")
    completion_events = (
        events.select(
            JOB_ID_COL, *ARRIVAL_COLS, completed_at, "image", "input_file_count"
        )
        .where("completed_at IS NOT NULL")
        .withColumn("completion_day", utc_date("completed_at"))
    )

    def process_batch(batch: DataFrame) -> None:
        jobs = warehouse.table(FINISHED_JOBS)
        changes = _find_new_first_deliveries(batch, jobs)
        upserts = changes.drop("displaced")
        affected_days = changes.selectExpr(
            "explode(array(completion_day, displaced.completion_day))"
        )
        if (
            epoch_days := affected_days.dropna()
            .distinct()
            .select(unix_date("col"))
            .collect()
        ):
            dates_sql = ", ".join(
                f"date_from_unix_date({row[0]})" for row in epoch_days
            )
            is_affected_day = expr(f"completion_day IN ({dates_sql})")
            unchanged_jobs = anti_join(
                jobs.where(is_affected_day), upserts, [JOB_ID_COL]
            )
            recomputed_totals = daily_throughput(unchanged_jobs.unionByName(upserts))
            # Write the totals first: once the jobs are merged, a retry finds no affected days.
            unchanged_totals = warehouse.table(DAILY_THROUGHPUT).where(~is_affected_day)
            replace_records(
                warehouse, DAILY_THROUGHPUT, unchanged_totals.union(recomputed_totals)
            )
            merge_into(warehouse, FINISHED_JOBS, upserts, _JOB_MERGE_KEYS, update=True)

    warehouse.ensure([FINISHED_JOBS], completion_events.schema)
    warehouse.ensure([DAILY_THROUGHPUT], daily_throughput(completion_events).schema)
    return schedule.for_each_batch(completion_events, process_batch)


def daily_throughput(jobs: DataFrame) -> DataFrame:
    """Count jobs, input files and late-delivered jobs by UTC completion day and image."""
    delay_micros = micros_between("completed_at", "delivered_at")
    return jobs.groupBy("completion_day", "image").agg(
        count("*").alias("jobs"),
        expr("sum(greatest(input_file_count, 0)) AS input_files"),
        count_if(delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias(
            "late_jobs"
        ),
    )


def _find_new_first_deliveries(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each job's new earliest delivery, with any row it replaces in ``displaced``."""
    candidates = materialize(
        first_per_key(deliveries, [JOB_ID_COL], ARRIVAL_COLS), "firsts"
    )
    existing = stored.join(
        broadcast_if_small(candidates.select(JOB_ID_COL)), JOB_ID_COL, "left_semi"
    )
    joined = attach(
        candidates,
        existing.select(JOB_ID_COL, struct("*").alias("displaced")),
        [JOB_ID_COL],
    )
    is_earlier = struct_of(ARRIVAL_COLS) < struct(
        *(f"displaced.{name}" for name in ARRIVAL_COLS)
    )
    return materialize(joined.where(isnull("displaced") | is_earlier), "new-firsts")
