"""Checks and audits of the event log and of the importer specs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    when,
)

from quayside.functions import checks
from quayside.functions.text import (
    hash_columns,
    has_control_char,
    is_blank,
    is_table_name,
)
from quayside.functions.times import (
    MICROS_PER_SECOND,
    parse_instant,
    micros_between,
    offset_minutes,
)
from quayside.operators.ordered import struct_of
from quayside.plans.routing import table_setting
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL


def find_missing_fields(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per delivery and field that is null, zero or empty, with a ``message``."""
    messages = [
        checks.require_present(events.schema[name]).alias(name) for name in fields
    ]
    return events.unpivot("delivery_id", messages, "field", "message").where(
        "message IS NOT NULL"
    )


def parse_completion_times(events: DataFrame) -> DataFrame:
    """Whether each delivery's completion time has a zone and, if so, its instant and offset."""
    text = col("completion_time")
    return events.select(
        "delivery_id",
        checks.timezone_status(events.schema["completion_time"]).alias("status"),
        parse_instant(text).alias("completed_at"),
        offset_minutes(text).alias("offset_minutes"),
    )


def with_problems(events: DataFrame) -> DataFrame:
    """Add ``problems``: the names of the rules that an event breaks, or empty text."""
    job = col(JOB_ID_COL)
    prefix = col("namespace_prefix")
    image = col("image")
    entries = coalesce(array_size("outputs"), lit(0))
    rules = {
        "blank_job": is_blank(job),
        "blank_prefix": is_blank(prefix),
        "blank_image": is_blank(image),
        "control_char": has_control_char(concat_ws("", job, prefix, image)),
        "no_outputs": entries == 0,
        "input_count": checks.require_at_least("input_file_count").isNotNull(),
        "output_count": ~col("output_file_count").eqNullSafe(entries),
        "no_instant": parse_instant(col("completion_time")).isNull(),
    }
    return events.withColumn("problems", checks.failed_rules(rules))


def validate_specs(specs: DataFrame, events: DataFrame) -> DataFrame:
    """The rules that each spec breaks, and the ``deliveries`` and ``jobs`` that have its image."""
    sharing = specs.groupBy("image").agg(count("*").alias("specs"))
    traffic = events.groupBy("image").agg(
        count("*").alias("deliveries"), count_distinct(JOB_ID_COL).alias("jobs")
    )
    setting = coalesce(table_setting(), lit(""))
    rules = {
        "blank_module": is_blank(col("py_module")),
        "blank_image": is_blank(col("image")),
        "shared_image": col("specs") > 1,
        "no_table": setting == "",
        "bad_table": (setting != "") & ~is_table_name(setting),
    }
    return (
        specs.join(sharing, "image", "left")
        .join(traffic, "image", "left")
        .withColumn("problems", checks.failed_rules(rules))
        .select("spec_file", "image", "problems", "deliveries", "jobs")
        .fillna(0)
    )


def summarize_redeliveries(events: DataFrame) -> DataFrame:
    """By tenant, how often and how late events are resent, and how many change on the way.

    A job belongs to the tenant of its first delivery.
    """
    content = hash_columns(
        [name for name in events.columns if name not in (*ARRIVAL_COLS, JOB_ID_COL)]
    )
    deliveries = events.withColumn("content", content)
    jobs = deliveries.groupBy(JOB_ID_COL).agg(
        min_by("namespace_prefix", struct_of(ARRIVAL_COLS)).alias("namespace_prefix"),
        count("*").alias("sent"),
        (F.min("content") != F.max("content")).alias("changed"),
        F.min("delivered_at").alias("first_at"),
        F.max("delivered_at").alias("last_at"),
    )
    return (
        jobs.withColumn("span", micros_between("first_at", "last_at"))
        .groupBy("namespace_prefix")
        .agg(
            count("*").alias("jobs"),
            F.sum("sent").alias("deliveries"),
            count_if(col("sent") > 1).alias("resent_jobs"),
            F.max("sent").alias("most_deliveries"),
            count_if("changed").alias("changed_jobs"),
            expr(f"max(span) div {MICROS_PER_SECOND}").alias("longest_span_seconds"),
        )
    )


def find_failed_jobs(deliveries: DataFrame) -> DataFrame:
    """Each job with a failed delivery: its last failure, and whether a sound one came after."""
    delivery = struct_of([*ARRIVAL_COLS, "namespace_prefix", "fault"])
    failed = isnotnull("fault")
    jobs = deliveries.groupBy(JOB_ID_COL).agg(
        count("fault").alias("failed_deliveries"),
        F.max(when(failed, delivery)).alias("failure"),
        max_by(~failed, struct_of(ARRIVAL_COLS)).alias("recovered"),
    )
    return jobs.where("failed_deliveries > 0").selectExpr(
        JOB_ID_COL,
        "failed_deliveries",
        "failure.delivery_id AS last_delivery_id",
        "failure.delivered_at AS last_failed_at",
        "failure.namespace_prefix",
        "failure.fault AS last_fault",
        "recovered",
    )
