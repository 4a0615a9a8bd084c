"""Import any number of deliveries with a single merge.

Applying deliveries sequentially would rewrite a table once per delivery. Deduplicating across
deliveries by key and merging only the remaining rows gives the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.functions.text import quoted
from quayside.importers import Importer
from quayside.operators.matching import Keys
from quayside.operators.ordered import struct_of
from quayside.operators.places import ROW_POSITION_COLS
from quayside.plans.intake import ImportBatch
from quayside.plans.merging import (
    MergeResult,
    RowSelection,
    merge_into_each,
    to_row_digests,
)
from quayside.plans.policies import Policy
from quayside.plans.records import IMPORT_LOG, log_outcomes
from quayside.schemas import JOB_ID_COL, TABLE_COL
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_FAULTS = ("no_such_table", "unfit_table")
"""Faults that must be fixed in the target table rather than in the delivery."""


def import_deliveries(intake: ImportBatch, warehouse: Warehouse) -> MergeResult:
    """Merge valid deliveries into their target tables, then log every delivery's outcome.

    Missing databases and tables are created if the importer allows it. Invalid deliveries are
    skipped without failing the batch. Re-importing the same deliveries writes no files.
    """
    intake = reject_unusable_targets(intake, warehouse)
    result = merge_rows(intake, intake.rows_to_merge(), warehouse)
    log_outcomes(warehouse, intake.deliveries)
    log.info(
        "Imported into %d tables; see %s for faults", len(result.merged), IMPORT_LOG
    )
    return result


def find_target_faults(
    tables: Collection[str], importer: Importer, policy: Policy, warehouse: Warehouse
) -> dict[str, str]:
    """Map each table that cannot be imported into to its fault.

    The fault is ``unusable_target`` if the store or catalog does not support the name,
    ``no_such_table`` if the table is missing and the importer may not create it, and
    ``unfit_table`` if it exists with a different schema.
    """
    faults = {
        name: "unusable_target" for name in tables if not warehouse.can_hold(name)
    }
    valid_names = [name for name in tables if name not in faults]
    states = warehouse.catalog.describe(valid_names)
    schema = policy.table_schema(importer)
    if not importer.creates_tables:
        faults |= {name: "no_such_table" for name in valid_names if name not in states}
    return faults | {
        name: "unfit_table" for name in states if not states[name].holds(schema)
    }


def reject_unusable_targets(intake: ImportBatch, warehouse: Warehouse) -> ImportBatch:
    """Reject deliveries whose target table is reported by :func:`find_target_faults`.

    This prevents one tenant from blocking the others.
    """
    faults = find_target_faults(
        intake.targets, intake.importer, intake.policy, warehouse
    )
    for fault in sorted(set(faults.values())):
        tables = [name for name in faults if faults[name] == fault]
        log.error("Not importing into %s: %s", ", ".join(tables), fault)
        intake = intake.failing(
            intake.sound().where(col(TABLE_COL).isin(tables)), fault
        )
    return intake


def merge_rows(
    intake: ImportBatch, rows: DataFrame, warehouse: Warehouse
) -> MergeResult:
    """Deduplicate ``rows`` and merge them into the targets of the batch's valid deliveries."""
    importer, policy = intake.importer, intake.policy
    deduplicated = deduplicate_rows(intake, rows)
    return merge_into_each(
        warehouse,
        deduplicated if intake.is_bulk else materialize(deduplicated, "winners"),
        Keys(policy.keys(importer), unique_source=True),
        update=importer.update,
        create=importer.creates_tables,
        precedence=policy.stored_precedence(importer),
        notes=policy.notes,
        tables=intake.targets,
        outline=(
            _get_deduplicated_digests(intake, rows, deduplicated.schema)
            if intake.is_bulk
            else None
        ),
        picks=(
            _get_deduplicated_selection(intake, rows, deduplicated.columns)
            if ROW_POSITION_COLS[0] in rows.columns
            else None
        ),
    )


def deduplicate_rows(intake: ImportBatch, rows: DataFrame) -> DataFrame:
    """Return the best-ranked row for each table and key, projected to the output columns."""
    importer, policy = intake.importer, intake.policy
    output_cols = [TABLE_COL, *policy.table_schema(importer).names, *policy.notes]
    input_cols = (
        JOB_ID_COL if name == importer.lineage_column else name for name in output_cols
    )
    candidates = rows.selectExpr(
        *map(quoted, dict.fromkeys([*input_cols, *policy.precedence]))
    )
    deduplicated = policy.best(
        candidates, [importer.key, *policy.apart, TABLE_COL], importer
    )
    return importer.with_own_lineage(deduplicated).selectExpr(*map(quoted, output_cols))


def _get_deduplicated_digests(
    intake: ImportBatch, rows: DataFrame, schema: StructType
) -> DataFrame:
    """Return digests of the rows :func:`deduplicate_rows` keeps, without shuffling full rows."""
    importer, policy = intake.importer, intake.policy
    keys = policy.keys(importer)
    rank_cols = [
        importer.lineage_column if name == JOB_ID_COL else name
        for name in policy.precedence
    ]
    candidates = to_row_digests(
        importer.with_own_lineage(rows), schema, [*keys, *rank_cols]
    )
    deduplicated = replace(policy, precedence=rank_cols).best(
        candidates, [*keys, TABLE_COL], importer
    )
    return deduplicated.drop(*(name for name in rank_cols if name not in schema.names))


def _get_deduplicated_selection(
    intake: ImportBatch, rows: DataFrame, columns: Sequence[str]
) -> RowSelection:
    """Locate the rows :func:`deduplicate_rows` keeps. ``rows`` must have row position columns."""
    importer, policy = intake.importer, intake.policy
    keys = [*policy.keys(importer), TABLE_COL]
    rank_cols = [
        importer.lineage_column if name == JOB_ID_COL else name
        for name in policy.precedence
    ]
    sort_key = struct_of(
        [name for name in (*rank_cols, *ROW_POSITION_COLS) if name not in keys]
    )
    candidates = importer.with_own_lineage(rows)
    agg_fn = F.max if importer.update else F.min
    positions = candidates.groupBy(*map(quoted, keys)).agg(
        agg_fn(sort_key).alias("_best")
    )
    return RowSelection(
        candidates.select(*map(quoted, columns), *ROW_POSITION_COLS),
        positions.select(*map(quoted, keys), "_best.*"),
    )
