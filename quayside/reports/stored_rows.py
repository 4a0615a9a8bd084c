"""Data quality checks and profiling for the tenants' genome quality tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from quayside.functions import checks
from quayside.functions.numbers import is_finite
from quayside.functions.text import (
    control_char_position,
    has_control_char,
    is_blank,
    strip_to_null,
)
from quayside.functions.times import parse_instant
from quayside.importers import QUALITY
from quayside.operators.joins import attach
from quayside.operators.ordered import OrderedScan, first_per_key
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL
from quayside.sources.scratch import materialize

ROW_ID_COLS = (TABLE_COL, "name", JOB_ID_COL)

MINIMUMS = {
    f.name: 1 if isinstance(f.dataType, IntegralType) else 0 for f in QUALITY.measures
}
"""Minimum valid values: 1 for counts and lengths, 0 for percentages, ratios and means."""

_ALLOWED_NOTES_CONTROL_CHARS = "\t\n"


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Trim whitespace from each row's name and notes, with an error ``message`` for blank names."""
    return df.select(
        *ROW_ID_COLS,
        strip_to_null(col("name")).alias("stripped_name"),
        strip_to_null(col("additional_notes")).alias("stripped_notes"),
        checks.require_nonblank("name").alias("message"),
    )


def find_control_chars(df: DataFrame) -> DataFrame:
    """Locate the first control character in each row's name and notes. Notes allow tabs and LF."""
    return df.select(
        *ROW_ID_COLS,
        control_char_position(col("name")).alias("name_position"),
        control_char_position(
            col("additional_notes"), _ALLOWED_NOTES_CONTROL_CHARS
        ).alias("notes_position"),
    )


def find_invalid_measures(df: DataFrame) -> DataFrame:
    """Return one row per measure value that is null or below its minimum."""
    check_results = (
        struct(
            lit(name).alias("field"),
            col(name).cast("double").alias("found"),
            checks.require_at_least(name, minimum).alias("message"),
        )
        for name, minimum in MINIMUMS.items()
    )
    invalid_rows = df.where(reduce(or_, _build_measure_rules().values()))
    return invalid_rows.select(*ROW_ID_COLS, inline(array(*check_results))).where(
        "message IS NOT NULL"
    )


def find_invalid_rows(df: DataFrame) -> DataFrame:
    """Return rows that violate a text or numeric rule, listing the failed rules in ``problems``."""
    return df.withColumn("problems", checks.failed_rules(_build_rules())).where(
        "problems != ''"
    )


def count_violations_by_job(df: DataFrame) -> DataFrame:
    """Count violations of each rule and rows with no violations, by table and job."""
    rules = _build_rules()
    flags = df.select(
        TABLE_COL, JOB_ID_COL, *(rule.alias(name) for name, rule in rules.items())
    )
    return flags.groupBy(TABLE_COL, JOB_ID_COL).agg(
        count("*").alias("total_rows"),
        *(count_if(name).alias(name) for name in rules),
        expr(f"count_if(({' OR '.join(rules)}) IS NOT TRUE) AS clean_rows"),
    )


def _build_rules() -> dict[str, Column]:
    name = col("name")
    notes = col("additional_notes")
    return {
        "blank_name": is_blank(name),
        "control_char": has_control_char(name)
        | has_control_char(notes, _ALLOWED_NOTES_CONTROL_CHARS),
        **_build_measure_rules(),
    }


def _build_measure_rules() -> dict[str, Column]:
    return {
        "missing_measure": expr(" OR ".join(f"{name} IS NULL" for name in MINIMUMS)),
        "below_minimum": expr(
            " OR ".join(f"{name} < {minimum}" for name, minimum in MINIMUMS.items())
        ),
    }


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, non-finite and finite values per table and column; summarize the finite ones."""
    numeric_cols = [col(name).cast("double").alias(name) for name in columns]
    unpivoted = df.unpivot(TABLE_COL, numeric_cols, "column_name", "value")
    value_counts = unpivoted.groupBy(TABLE_COL, "column_name", "value").count()
    value, frequency = col("value"), col("count")
    finite_value = when(is_finite(value), value)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    return value_counts.groupBy(TABLE_COL, "column_name").agg(
        count_where(value.isNull()).alias("null_count"),
        count_where(value.isNotNull() & finite_value.isNull()).alias("nonfinite_count"),
        count_where(finite_value.isNotNull()).alias("finite_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        try_divide(
            F.sum(finite_value * frequency), count_where(finite_value.isNotNull())
        ).alias("mean_value"),
    )


def get_row_lineage(
    df: DataFrame, events: DataFrame, image_versions: DataFrame
) -> DataFrame:
    """Join each row to the image version and completion time of its job's first delivery."""
    completed_at = parse_instant(col("completion_time")).alias("completed_at")
    deliveries = events.select(JOB_ID_COL, *ARRIVAL_COLS, "image_digest", completed_at)
    jobs = first_per_key(deliveries, [JOB_ID_COL], ARRIVAL_COLS).join(
        image_versions.select("image_digest", "version_label", "withdrawn"),
        "image_digest",
        "left",
    )
    return attach(df, jobs, [JOB_ID_COL]).selectExpr(
        *ROW_ID_COLS,
        f"""CASE
            WHEN {JOB_ID_COL} IS NULL THEN 'no_job'
            WHEN delivery_id IS NULL THEN 'unknown_job'
            ELSE 'traced'
        END AS status""",
        "image_digest",
        "completed_at",
        "version_label",
        "withdrawn",
    )


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort rows by table and ``key``, adding the rank within each table as ``position``."""
    key_counts = df.groupBy(key, TABLE_COL).agg(count("*").alias("copies"))
    count_scan = OrderedScan([TABLE_COL], [key], totals={"so_far": "copies"})
    cumulative_counts = count_scan.over(materialize(key_counts, "keys"))
    ranks = cumulative_counts.select(
        key, TABLE_COL, expr("so_far - copies + 1 AS position")
    )
    # The last sort column acts as a salt, letting a hot key span multiple partitions.
    return (
        attach(df.withColumn("_origin", spark_partition_id()), ranks, [key, TABLE_COL])
        .orderBy(TABLE_COL, "position", "_origin")
        .drop("_origin")
    )


def find_key_conflicts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Find source keys that are null, would make an upsert fail, or would insert duplicates."""
    invalid_keys = (
        source.groupBy(TABLE_COL, key)
        .agg(
            count("*").alias("source_rows"),
            count_distinct(JOB_ID_COL).alias("source_jobs"),
        )
        .where(isnull(key) | (col("source_rows") > 1))
    )
    target_counts = target.groupBy(TABLE_COL, key).agg(count("*").alias("target_rows"))
    conflict_type = (
        when(isnull(key), "null_name")
        .when(col("target_rows") > 0, "blocks_merge")
        .otherwise("inserts_duplicates")
    )
    conflicts = invalid_keys.join(target_counts, [TABLE_COL, key], "left").fillna(
        0, ["target_rows"]
    )
    return conflicts.withColumn("problem", conflict_type)
