"""Merge source rows into warehouse tables.

What is written depends only on the matches. A table with updated rows is rewritten, a table with
only inserts is appended to, and any other is left unchanged. The size of the source determines only
whether it is joined to the target with a broadcast or a shuffle.

A *bulk* source is large and expensive to compute. The caller also provides its *row digests*, which
replace the data columns with a hash. Changes are detected from the digests, so full source rows are
computed and shuffled only once, and only for the tables that need them. If the source is a
selection of materialized rows, only keys and row positions are shuffled, and full rows go directly
from the scan to the output files.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from quayside.errors import (
    AmbiguousMergeError,
    ConcurrentWriteError,
    NoSuchTableError,
    SchemaMismatchError,
)
from quayside.functions.text import check_table_name, quoted
from quayside.operators.joins import attach
from quayside.operators.matching import Condition, Keys, build_match_rule
from quayside.operators.merge import OUTCOME, Merge, build_row_hash_expr
from quayside.operators.ordered import struct_of
from quayside.operators.places import (
    ROW_POSITION_COLS,
    filter_by_positions,
    exclude_by_positions,
)
from quayside.operators.sizes import broadcast_if_small
from quayside.schemas import TABLE_COL, get_arrival_metadata_fields
from quayside.sources.scratch import materialize, scratch_scope
from quayside.sources.warehouse import Snapshot, Warehouse, read_folders

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 25

_MERGE_ID = StructField("_merge_id", StringType())
_CONTENT_HASH_COL = "_content"
_INITIAL_SAMPLE_MODULUS = 32


@dataclass(frozen=True)
class MergeResult:
    """The merged tables, the tables rejected as ambiguous, and the number of attempts.

    ``outcomes()`` returns the rows of the merged tables as of this merge, each with its target
    table and its merge action in ``_outcome``. Calling it may re-read the source.
    """

    merged: list[str]
    refused: list[str]
    attempts: int
    outcomes: Callable[[], DataFrame] = field(repr=False, compare=False)


@dataclass(frozen=True)
class RowSelection:
    """A merge source with unique keys, expressed as a selection of materialized rows.

    Attributes:
        candidates: Rows with the source's columns, each with a unique row position.
        places: The target table, keys, precedence columns and position of each selected row.
    """

    candidates: DataFrame
    places: DataFrame


def merge_into(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    on: Keys | Condition | str,
    update: bool = False,
    *,
    create: bool = False,
) -> MergeResult:
    """Merge ``source`` into a single table.

    Unmatched source rows are inserted. Matched source rows are dropped or, if ``update`` is set,
    replace the entire target row (upsert).

    Raises:
        NoSuchTableError: The table does not exist and ``create`` is false.
        SchemaMismatchError: The source and table columns differ, ignoring order and case.
        AmbiguousMergeError: ``update`` is set and multiple source rows match one target row.
    """
    if TABLE_COL in source.columns:
        raise SchemaMismatchError(
            f"The column {TABLE_COL} is reserved for the name of a row's table"
        )
    rows = source.select(lit(check_table_name(table)).alias(TABLE_COL), "*")
    result = merge_into_each(warehouse, rows, on, update, create=create, tables=[table])
    if result.refused:
        raise AmbiguousMergeError(table)
    return result


def merge_into_each(
    warehouse: Warehouse,
    source: DataFrame,
    on: Keys | Condition | str,
    update: bool = False,
    *,
    create: bool = False,
    precedence: Sequence[str] = (),
    notes: Sequence[str] = (),
    tables: Collection[str] | None = None,
    outline: DataFrame | None = None,
    picks: RowSelection | None = None,
) -> MergeResult:
    """Apply :func:`merge_into` to every ``target_table`` in ``source`` in a single pass.

    A table with an ambiguous match is left unchanged and logged as an error; the others proceed.
    After a concurrent write conflict, the affected tables are retried against a new snapshot.
    Bulk merges run one at a time because they are too expensive to retry.

    Args:
        precedence: Ranking columns. A target row that outranks its source row is not replaced.
        notes: Arrival columns of the source to store as row metadata rather than table columns.
        tables: The source's target tables, if known. May include tables that receive no rows.
        outline: The output of :func:`to_row_digests`, for a bulk source that is merged on keys.
        picks: The source's row positions, for a source with row digests and unique keys.
    """
    schema = source.drop(TABLE_COL, *notes).schema
    tables = set(_collect_table_names(source) if tables is None else tables)
    match_rule = build_match_rule(on, source)
    create_attempt = (
        _MergeAttempt.measuring
        if outline is None
        else partial(_BulkMergeAttempt, outline)
    )
    if outline is not None and picks is not None:
        create_attempt = partial(_PositionalMergeAttempt, picks, outline)
    pending_tables, attempts = set(tables), []
    with nullcontext() if outline is None else warehouse.turn(schema):
        while True:
            snapshot = warehouse.snapshot(
                schema, pending_tables, get_arrival_metadata_fields(schema)
            )
            if not create and (
                missing_tables := pending_tables - snapshot.states.keys()
            ):
                raise NoSuchTableError(missing_tables)
            attempts.append(
                create_attempt(
                    snapshot,
                    _filter_by_tables(source, pending_tables),
                    match_rule,
                    pending_tables,
                )
            )
            try:
                attempts[-1].write(warehouse, update, precedence)
                break
            except ConcurrentWriteError as conflict:
                if len(attempts) == MAX_ATTEMPTS:
                    raise
                log.info("%s; merging again", conflict)
                pending_tables = set(conflict.tables)
    rejected_tables = set().union(*(attempt.refused for attempt in attempts))
    for table in sorted(rejected_tables):
        log.error("%s", AmbiguousMergeError(table))
    outcomes = partial(_union_outcomes, attempts, update, precedence)
    return MergeResult(
        sorted(tables - rejected_tables),
        sorted(rejected_tables),
        len(attempts),
        outcomes,
    )


def to_row_digests(
    df: DataFrame, schema: StructType, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select the target table, the given key and precedence columns, and a content hash.

    The hash covers all columns in ``schema``.
    """
    quoted_cols = map(quoted, dict.fromkeys([TABLE_COL, *passthrough_cols]))
    return df.selectExpr(
        *quoted_cols, f"{build_row_hash_expr(schema)} AS {_CONTENT_HASH_COL}"
    )


class _MergeAttempt:
    """A single attempt to merge a source into a snapshot of ``tables``."""

    def __init__(
        self,
        snapshot: Snapshot,
        source: DataFrame,
        match_rule: Keys | Condition,
        tables: set[str],
    ):
        self._notes = [
            meta_field.name
            for meta_field in snapshot.notes
            if meta_field.name not in source.columns
        ]
        self._id = uuid.uuid4().hex
        self._snapshot = snapshot
        self._merge = Merge(snapshot.rows(), source, match_rule, self._notes)
        self._tables = set(tables)
        self._rewritten: set[str] = set()
        self._written: Mapping[str, str] = {}
        self.refused: set[str] = set()

    @classmethod
    def measuring(
        cls,
        snapshot: Snapshot,
        source: DataFrame,
        match_rule: Keys | Condition,
        tables: set[str],
    ) -> _MergeAttempt:
        """Create an attempt that broadcasts the source if its measured size is small enough."""
        if isinstance(match_rule, Keys) and snapshot.states:
            match_rule = match_rule.measured(source)
        return cls(snapshot, source, match_rule, tables)

    def write(
        self, warehouse: Warehouse, update: bool, precedence: Sequence[str]
    ) -> None:
        """Rewrite, append to or skip each table, depending on how the merge affects it."""
        existing_tables = self._snapshot.states.keys()
        insert_tables = set(self._tables)
        if update and existing_tables:
            effects = self._effects(precedence)
            self.refused = {row[TABLE_COL] for row in effects if row.ambiguous}
            self._tables -= self.refused
            self._rewritten = {
                row[TABLE_COL] for row in effects if row.changes
            } & self._tables
            insert_tables = {
                row[TABLE_COL] for row in effects if row.inserts
            } & self._tables
        overwrite_tables = self._rewritten | (self._tables - existing_tables)
        if not overwrite_tables and not insert_tables:
            return
        rows = self._new_rows(warehouse, insert_tables, precedence)
        rows = rows.withColumn(_MERGE_ID.name, lit(self._id))
        try:
            self._written = warehouse.publish(
                rows, overwrite_tables, self._snapshot, replace_only=overwrite_tables
            )
        except ConcurrentWriteError as conflict:
            self._written = conflict.written
            self._tables -= set(conflict.tables)
            raise

    def outcomes(self, update: bool, precedence: Sequence[str]) -> DataFrame:
        """Read back the written rows and union them with the rows that needed no write."""
        snapshot = self._snapshot
        existing_rows = snapshot.rows().withColumn(OUTCOME.name, lit("kept"))
        target_outcomes = self._merge.updated(precedence) if update else existing_rows
        dfs = [_filter_by_tables(target_outcomes, self._tables - self._rewritten)]
        if self._written:
            metadata_fields = [OUTCOME, _MERGE_ID]
            written = read_folders(
                snapshot.spark, self._written, snapshot.schema, metadata_fields
            )
            dfs.append(written.where(col(_MERGE_ID.name) == self._id))
        columns = [
            quoted(name) for name in (TABLE_COL, *snapshot.schema.names, OUTCOME.name)
        ]
        return reduce(DataFrame.union, (df.select(*columns) for df in dfs))

    def _effects(self, precedence: Sequence[str]) -> list[Row]:
        return self._merge.effects_by_table(precedence).collect()

    def _new_rows(
        self, warehouse: Warehouse, insert_tables: set[str], precedence: Sequence[str]
    ) -> DataFrame:
        """Return all rows of the rewritten tables, plus the rows inserted into ``insert_tables``."""
        rows = warehouse.in_even_files(
            _filter_by_tables(self._merge.inserted(), insert_tables), insert_tables
        )
        if self._rewritten:
            updated = _filter_by_tables(
                self._merge.updated(precedence), self._rewritten
            )
            if self._merge.shuffles_target and len(self._rewritten) > 1:
                # Repartition after the shuffle join, or every task would write a file per table.
                updated = warehouse.in_even_files(updated, self._rewritten)
            rows = updated.unionByName(rows)
        return rows


class _BulkMergeAttempt(_MergeAttempt):
    """A merge attempt that detects changes from row digests and writes from the join's partitions."""

    def __init__(
        self,
        outline: DataFrame,
        snapshot: Snapshot,
        source: DataFrame,
        match_rule: Keys,
        tables: set[str],
    ):
        super().__init__(snapshot, source, match_rule, tables)
        self._outline = outline
        self._source = source
        self._rule = match_rule

    def _effects(self, precedence: Sequence[str]) -> list[Row]:
        """Compute the merge's effects on each table by comparing row digests.

        With unique source keys, one changed row is enough to know that a table must be rewritten.
        A sample of keys is therefore compared first, then all keys of tables that showed no change.
        """
        passthrough_cols = self._outline.drop(_CONTENT_HASH_COL).columns
        target_digests = to_row_digests(
            self._snapshot.rows(), self._source.schema, passthrough_cols
        )

        def collect_effects(predicate: Column) -> list[Row]:
            merge = Merge(
                target_digests.where(predicate),
                self._outline.where(predicate),
                self._rule,
            )
            return merge.effects_by_table(precedence).collect()

        sampled_changes = []
        if self._rule.unique_source:
            in_sample = (
                xxhash64(*map(quoted, self._rule.columns)) % _INITIAL_SAMPLE_MODULUS
                == 0
            )
            sampled_changes = [
                row
                for row in collect_effects(_is_in_tables(self._tables) & in_sample)
                if row.changes
            ]
        remaining_tables = self._tables - {row[TABLE_COL] for row in sampled_changes}
        return sampled_changes + (
            collect_effects(_is_in_tables(remaining_tables)) if remaining_tables else []
        )

    def _new_rows(
        self, warehouse: Warehouse, insert_tables: set[str], precedence: Sequence[str]
    ) -> DataFrame:
        def build_merge(tables: set[str]) -> Merge:
            inputs = (
                _filter_by_tables(df, tables)
                for df in (self._snapshot.rows(), self._source)
            )
            return Merge(*inputs, self._rule, self._notes)

        append_tables = insert_tables - self._rewritten
        upserted = build_merge(self._rewritten).upserted(precedence)
        return warehouse.in_few_files(upserted, self._rewritten).unionByName(
            warehouse.in_few_files(build_merge(append_tables).inserted(), append_tables)
        )


class _PositionalMergeAttempt(_BulkMergeAttempt):
    """A bulk merge attempt that decides what to write from the keys, then selects rows by position.

    A source row can directly replace its target row unless the target has duplicates of the key or
    metadata to carry over. Only those keys, marked ``entangled``, require a join of full rows.
    """

    def __init__(self, picks: RowSelection, *args):
        super().__init__(*args)
        self._picks = picks
        self._keys = [*self._rule.columns, TABLE_COL]

    def write(
        self, warehouse: Warehouse, update: bool, precedence: Sequence[str]
    ) -> None:
        with scratch_scope():
            super().write(warehouse, update, precedence)

    def _new_rows(
        self, warehouse: Warehouse, insert_tables: set[str], precedence: Sequence[str]
    ) -> DataFrame:
        tables = insert_tables | self._rewritten
        actions = materialize(self._verdicts(tables, precedence), "verdicts")
        candidates = _filter_by_tables(self._picks.candidates, tables)
        target_rows = _filter_by_tables(self._snapshot.placed_rows(), self._rewritten)

        def filter_actions(outcome: str) -> DataFrame:
            return actions.where(col(OUTCOME.name) == outcome)

        retained = exclude_by_positions(
            target_rows, filter_actions("replaced").select("_old.*")
        )
        dfs = [
            filter_by_positions(candidates, filter_actions(outcome)).withColumn(
                OUTCOME.name, lit(outcome)
            )
            for outcome in ("replaced", "inserted")
        ]
        if not filter_actions("entangled").isEmpty():
            fallback_keys = broadcast_if_small(
                filter_actions("entangled").select("_key.*")
            )
            fallback_target = attach(retained, fallback_keys, self._keys, "left_semi")
            fallback_source = filter_by_positions(
                candidates, filter_actions("entangled")
            )
            dfs.append(
                Merge(
                    fallback_target, fallback_source, self._rule, self._notes
                ).updated(precedence)
            )
            retained = attach(retained, fallback_keys, self._keys, "left_anti")
        rows = retained.withColumn(OUTCOME.name, lit("kept"))
        for df in dfs:
            rows = rows.unionByName(df, allowMissingColumns=True)
        # Repartition fragmented tables; without a shuffle, the file count grows with every merge.
        fragmented_tables = {
            name for name in self._rewritten if warehouse.is_fragmented(name)
        }
        remaining_tables = tables - fragmented_tables
        return warehouse.in_few_files(
            _filter_by_tables(rows, remaining_tables), remaining_tables
        ).unionByName(
            warehouse.in_even_files(
                _filter_by_tables(rows, fragmented_tables), fragmented_tables
            )
        )

    def _verdicts(self, tables: set[str], precedence: Sequence[str]) -> DataFrame:
        """Return the position and merge action of each source row that may be written.

        ``_old`` is the position of the target row it replaces. ``_key`` is set if the key requires
        a join of full rows.
        """
        key_cols = [quoted(name) for name in self._keys]
        rank = struct_of(precedence) if precedence else lit(0)
        target_by_key = _filter_by_tables(self._snapshot.placed_rows(), tables).groupBy(
            *key_cols
        )

        def aggregate_single_row(columns: Sequence[str]) -> Column:
            return struct(*(F.max(quoted(name)).alias(name) for name in columns))

        target_by_key = target_by_key.agg(
            (sum(map(count, self._notes), count("*")) > 1).alias("_entangled"),
            (aggregate_single_row(precedence) if precedence else rank).alias("_rank"),
            aggregate_single_row(ROW_POSITION_COLS).alias("_old"),
        )
        source_positions = _filter_by_tables(self._picks.places, tables).dropna(
            subset=key_cols
        )
        in_rewritten_table = _is_in_tables(self._rewritten)
        outcome = (
            when(isnull("_entangled"), "inserted")
            .when(in_rewritten_table & col("_entangled"), "entangled")
            .when(in_rewritten_table & (rank >= col("_rank")), "replaced")
        )
        fallback_key = when(col("_entangled"), struct_of(self._keys)).alias("_key")
        actions = source_positions.join(target_by_key, self._keys, "left").withColumn(
            OUTCOME.name, outcome
        )
        return actions.where(isnotnull(OUTCOME.name)).select(
            *ROW_POSITION_COLS, OUTCOME.name, "_old", fallback_key
        )


def _union_outcomes(
    attempts: Sequence[_MergeAttempt], update: bool, precedence: Sequence[str]
) -> DataFrame:
    return reduce(
        DataFrame.union, (attempt.outcomes(update, precedence) for attempt in attempts)
    )


def _collect_table_names(df: DataFrame) -> list[str]:
    return [row[0] for row in df.select(TABLE_COL).distinct().collect()]


def _filter_by_tables(df: DataFrame, tables: set[str]) -> DataFrame:
    return df.where(_is_in_tables(tables))


def _is_in_tables(tables: set[str]) -> Column:
    return col(TABLE_COL).isin(*sorted(tables))
