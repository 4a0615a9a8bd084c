"""Import modes that prevent failed casts from silently turning values into nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quayside.functions.text import quoted
from quayside.importers import Importer
from quayside.operators.conform import LOST_CELL
from quayside.operators.joins import attach, distinct_keys
from quayside.operators.ordered import first_per_key
from quayside.plans.importing import (
    import_deliveries,
    merge_rows,
    reject_unusable_targets,
)
from quayside.plans.intake import FILE_READ_COL, FILE_SET_COL, screen_events
from quayside.plans.merging import MergeResult
from quayside.plans.policies import ARRIVAL_ORDER, Policy
from quayside.plans.records import (
    LOST_CELLS,
    QUARANTINED_LINES,
    append_new_records,
    log_outcomes,
)
from quayside.schemas import JOB_ID_COL, TABLE_COL
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.stores import FileStore
from quayside.sources.warehouse import Warehouse

_LINE_KEY = ("file", "line_no")


@scratch_scope()
def import_strictly(
    events: DataFrame,
    specs: DataFrame,
    store: FileStore,
    importer: Importer,
    warehouse: Warehouse,
    policy: Policy = ARRIVAL_ORDER,
) -> MergeResult:
    """Import deliveries, rejecting a whole delivery if any value cannot be cast to its type.

    A rejected delivery is logged as ``lost_cell``, and its first cast failure is recorded in the
    ``LOST_CELLS`` table with the file, line, column and raw text.
    """
    columns = [*importer.row_schema.names, *_LINE_KEY, LOST_CELL]
    intake = screen_events(events, specs, store, importer, policy, columns)
    cast_errors_df = intake.file_rows.where("lost_cell IS NOT NULL").select(
        FILE_READ_COL, *_LINE_KEY, "lost_cell.*"
    )
    file_reads_df = intake.sound_readings().select(
        "delivery_id", JOB_ID_COL, FILE_READ_COL
    )
    file_errors_df = attach(
        file_reads_df,
        first_per_key(cast_errors_df, [FILE_READ_COL], _LINE_KEY),
        [FILE_READ_COL],
        "inner",
    )
    rejected_df = first_per_key(
        file_errors_df.drop(FILE_READ_COL), ["delivery_id"], _LINE_KEY
    )
    rejected_df = materialize(rejected_df, "refusals")
    append_new_records(warehouse, LOST_CELLS, rejected_df, ["delivery_id"])
    return import_deliveries(intake.failing(rejected_df, "lost_cell"), warehouse)


@scratch_scope()
def import_good_rows(
    events: DataFrame,
    specs: DataFrame,
    store: FileStore,
    importer: Importer,
    warehouse: Warehouse,
    policy: Policy = ARRIVAL_ORDER,
) -> MergeResult:
    """Import valid rows, even from partially invalid files, and quarantine the other lines.

    A line is quarantined once per job as ``null_name``, ``repeated_name`` (every occurrence) or
    ``lost_cell``. Existing results for its name are left unchanged.
    """
    columns = [*importer.row_schema.names, *_LINE_KEY, "line", LOST_CELL]
    intake = screen_events(events, specs, store, importer, policy, columns)
    lenient_intake = reject_unusable_targets(intake.excusing("bad_names"), warehouse)
    intake = intake.for_tables(col(TABLE_COL).isin(lenient_intake.targets))
    reason_expr = f"""CASE
        WHEN {quoted(importer.key)} IS NULL THEN 'null_name'
        WHEN repeated THEN 'repeated_name'
        WHEN lost_cell IS NOT NULL THEN 'lost_cell'
    END"""
    classified_df = (
        intake.badly_named_rows()
        .withColumn("reason", expr(reason_expr))
        .drop("repeated")
    )
    cast_errors_df = intake.file_rows.where("lost_cell IS NOT NULL").withColumn(
        "reason", lit("lost_cell")
    )
    invalid_df = _expand_per_job(
        cast_errors_df, intake.sound_readings(), FILE_READ_COL
    ).union(
        _expand_per_job(
            classified_df.where("reason IS NOT NULL"),
            lenient_intake.sound(),
            FILE_SET_COL,
        )
    )
    quarantined_df = first_per_key(invalid_df, [JOB_ID_COL, *_LINE_KEY], ["reason"])
    append_new_records(
        warehouse, QUARANTINED_LINES, quarantined_df, [*_LINE_KEY, JOB_ID_COL]
    )

    valid_df = intake.sound_rows().where("lost_cell IS NULL")
    valid_df = valid_df.unionByName(
        classified_df.where("reason IS NULL").drop("reason")
    )
    result = merge_rows(lenient_intake, valid_df, warehouse)
    log_outcomes(warehouse, lenient_intake.deliveries)
    return result


def _expand_per_job(
    invalid_df: DataFrame, deliveries_df: DataFrame, join_key: str
) -> DataFrame:
    lines_df = invalid_df.select(join_key, *_LINE_KEY, "line", "reason")
    return attach(
        lines_df,
        distinct_keys(deliveries_df, [join_key, JOB_ID_COL]),
        [join_key],
        "inner",
    ).drop(join_key)
