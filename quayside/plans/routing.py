"""Route each event to an importer and target table without opening any files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    first,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from quayside.functions.manifests import listed_files, listed_paths
from quayside.functions.text import is_table_name
from quayside.importers import IMPORTERS, TABLE_SETTING, Importer, metadata_value
from quayside.schemas import JOB_ID_COL, TABLE_COL

NO_IMPORTER_FAULTS = ("unrouted", "ambiguous", "unknown_module")
"""Fault codes for deliveries that are not dispatched to any importer."""


def table_setting() -> Column:
    """Return a spec's table setting, taken from the first metadata entry with that key."""
    return metadata_value(TABLE_SETTING)


def route(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Add each event's ``route`` (routed, ambiguous or unrouted) and the fields of its spec.

    ``spec_file``, ``py_module`` and ``table_setting`` are populated only if the image has exactly
    one spec. ``target_table`` also requires the prefix and setting to form a valid table name.
    """
    spec = struct("spec_file", "py_module", table_setting().alias("table_setting"))
    routes_df = specs.groupBy("image").agg(
        expr("IF(count(*) = 1, 'routed', 'ambiguous') AS route"),
        when(count("*") == 1, first(spec)).alias("spec"),
    )
    target_table = expr("nullif(namespace_prefix, '') || nullif(table_setting, '')")
    return (
        events.join(routes_df, "image", "left")
        .selectExpr(*events.columns, "coalesce(route, 'unrouted') AS route", "spec.*")
        .withColumn(TABLE_COL, when(is_table_name(target_table), target_table))
    )


def dispatch_events(
    events: DataFrame, specs: DataFrame, importers: Sequence[Importer] = IMPORTERS
) -> DataFrame:
    """Route events, adding the ``files`` their importer reads and any ``fault`` detected so far.

    The fault is the first that applies of :data:`NO_IMPORTER_FAULTS`, ``no_files``, ``no_table``
    and ``bad_target``, or null if none does. ``events`` may be a streaming DataFrame.
    """
    suffix_by_module = map_from_arrays(
        lit([importer.module for importer in importers]),
        lit([importer.suffix for importer in importers]),
    )
    fault_sql = f"""CASE
        WHEN route != 'routed' THEN route
        WHEN suffix IS NULL THEN 'unknown_module'
        WHEN size(files) = 0 THEN 'no_files'
        WHEN nullif(table_setting, '') IS NULL THEN 'no_table'
        WHEN {TABLE_COL} IS NULL THEN 'bad_target'
    END"""
    return (
        route(events, specs)
        .withColumn("suffix", try_element_at(suffix_by_module, "py_module"))
        .withColumn("files", listed_files(col("suffix")))
        .withColumn("fault", expr(fault_sql))
        .drop("route", "spec_file", "table_setting", "suffix")
    )


def select_files(events: DataFrame, suffix: str) -> DataFrame:
    """Return one row per delivery and distinct path ending in ``suffix``.

    A delivery with no matching path gets a single ``no_files`` row.
    """
    paths_df = events.select(
        "delivery_id", JOB_ID_COL, explode_outer(listed_paths(suffix)).alias("file")
    )
    return paths_df.groupBy("delivery_id", JOB_ID_COL, "file").agg(
        count("file").alias("times_listed"),
        expr("IF(file IS NULL, 'no_files', 'selected') AS status"),
    )


def get_job_files(events: DataFrame, suffix: str) -> DataFrame:
    """Return the distinct ``job_id`` and ``file`` pairs for listed paths ending in ``suffix``."""
    return events.select(
        JOB_ID_COL, explode(listed_paths(suffix)).alias("file")
    ).distinct()
