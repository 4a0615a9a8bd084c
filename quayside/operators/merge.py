"""SQL ``MERGE`` implemented with joins, for table formats without native merge support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.text import quoted
from quayside.operators.conform import check_same_columns
from quayside.operators.joins import attach
from quayside.operators.matching import Condition, Keys, build_match_rule
from quayside.schemas import JOB_ID_COL, TABLE_COL

OUTCOME = StructField("_outcome", StringType())
"""The merge outcome of a row: ``kept``, ``replaced`` or ``inserted``."""

_TIMESTAMP_FORMAT = "'yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]'"
_LOSSLESS_JSON_OPTIONS = f"map('timestampFormat', {_TIMESTAMP_FORMAT}, 'timestampNTZFormat', {_TIMESTAMP_FORMAT})"


class Merge:
    """Compute the result of merging ``source`` into ``target`` without writing to the target.

    If the rows have a ``target_table`` label, each table is merged independently, but all tables
    share the same few joins. A string passed as ``on`` is treated as a :class:`Condition`.

    Both sides are read more than once, so they must be deterministic. ``notes`` lists target-only
    columns, which are preserved in existing rows and null in inserted rows.
    """

    def __init__(
        self,
        target: DataFrame,
        source: DataFrame,
        on: Keys | Condition | str,
        notes: Sequence[str] = (),
    ):
        check_same_columns(target.drop(*notes), source)
        rule = build_match_rule(on, source)
        self._target = target
        self._notes = notes
        self._shared = target.drop(*notes).schema
        self._matches = rule.match(
            target, source.selectExpr(*map(quoted, self._shared.names))
        )
        self.shuffles_target = not (isinstance(rule, Keys) and rule.small_source)

    def matched(self) -> DataFrame:
        """Return the keys of matched target rows, with ``_several`` flagging multiple matches."""
        return self._matches.matched

    def ambiguous(self) -> DataFrame:
        """Return the keys of target rows that match multiple source rows."""
        return self.matched().where("_several").drop("_several")

    def inserted(self) -> DataFrame:
        """Return the unmatched source rows, including duplicates, with their outcome."""
        null_cols = {
            name: lit(None).cast(self._target.schema[name].dataType)
            for name in self._notes
        }
        return self._matches.unmatched.withColumns(
            null_cols | {OUTCOME.name: lit("inserted")}
        )

    def effects_by_table(self, precedence: Sequence[str] = ()) -> DataFrame:
        """Return, for each table affected by an upsert, whether it has ``ambiguous`` matches,
        whether the upsert ``changes`` an existing row, and whether it ``inserts`` any.

        Rows are compared by a 64-bit hash, so only keys and hashes are shuffled.
        """
        columns = self._matches.columns
        keys = [quoted(name) for name in columns]

        def build_fingerprint_expr(prefix: str) -> str:
            rank = _fields(precedence, prefix) if precedence else "0"
            return f"named_struct('rank', {rank}, 'content', {build_row_hash_expr(self._shared, prefix)})"

        existing_df = self._matches.candidates.selectExpr(
            *keys, f"{build_fingerprint_expr('')} AS _old"
        )
        incoming_df = self._matches.partners.selectExpr(
            *keys, "_several", f"{build_fingerprint_expr('_source.')} AS _new"
        )
        match_effects_df = attach(
            existing_df, incoming_df, columns, "inner"
        ).selectExpr(
            TABLE_COL,
            "_several AS ambiguous",
            "_new.rank >= _old.rank AND _new.content != _old.content AS changes",
            "false AS inserts",
        )
        effects_df = match_effects_df.union(
            self.inserted().selectExpr(TABLE_COL, "false", "false", "true")
        )
        return effects_df.groupBy(TABLE_COL).agg(
            *(F.max(c).alias(c) for c in effects_df.columns[1:])
        )

    def updated(self, precedence: Sequence[str] = ()) -> DataFrame:
        """Return the existing target rows after an upsert, with their outcome.

        A matched row is overwritten by its source row, unless it ranks higher by the
        ``precedence`` columns. The result is undefined for a table with :meth:`ambiguous` matches.
        """
        update_condition = "_several IS NOT NULL"
        if precedence:
            update_condition += (
                f" AND {_fields(precedence, '_source.')} >= {_fields(precedence)}"
            )
        joined_df = self._with_partners().withColumn(
            "_replaces", expr(update_condition)
        )
        # Matched rows share a table label. Passing it through lets a filter prune whole tables.
        preserved_cols = (TABLE_COL, *self._notes)
        return joined_df.selectExpr(
            *(
                name if name in preserved_cols else _build_update_expr(name)
                for name in self._target.columns
            ),
            f"IF(_replaces, 'replaced', 'kept') AS {OUTCOME.name}",
        )

    def upserted(self, precedence: Sequence[str] = ()) -> DataFrame:
        """Return all rows after an upsert: the union of :meth:`updated` and :meth:`inserted`."""
        return self.updated(precedence).unionByName(self.inserted())

    def preview(self) -> DataFrame:
        """Return the target rows and the rows to insert, each with the ``effect`` of an upsert.

        A target row is ``unmatched``, ``conflicting``, ``identical``, ``restamped`` (only its
        job ID would change) or ``changed``. A new row is ``to_insert``.
        """
        columns = self._target.columns
        data_cols = [name for name in columns if name != JOB_ID_COL]
        effect_expr = f"""CASE
            WHEN _several IS NULL THEN 'unmatched'
            WHEN _several THEN 'conflicting'
            WHEN {_fields(columns)} = {_fields(columns, "_source.")} THEN 'identical'
            WHEN {_fields(data_cols)} = {_fields(data_cols, "_source.")} THEN 'restamped'
            ELSE 'changed'
        END AS effect"""
        inserts_df = (
            self.inserted().drop(OUTCOME.name).withColumn("effect", lit("to_insert"))
        )
        return (
            self._with_partners()
            .selectExpr(*map(quoted, columns), effect_expr)
            .unionByName(inserts_df)
        )

    def _with_partners(self) -> DataFrame:
        return attach(self._target, self._matches.partners, self._matches.columns)


def _build_update_expr(name: str) -> str:
    return f"IF(_replaces, _source.{quoted(name)}, {quoted(name)}) AS {quoted(name)}"


def build_row_hash_expr(schema: StructType, prefix: str = "", seed: int = 0) -> str:
    """Build a SQL expression that hashes all columns.

    Spark's hash skips nulls and rejects maps, so null flags are added and nested values are
    serialized to JSON.
    """
    hash_args = [str(seed)]
    for field in schema:
        col_ref = prefix + quoted(field.name)
        is_nested = field.dataType.typeName() in ("array", "map", "struct", "variant")
        hash_args += [
            f"isnull({col_ref})",
            f"to_json({col_ref}, {_LOSSLESS_JSON_OPTIONS})" if is_nested else col_ref,
        ]
    return f"xxhash64({', '.join(hash_args)})"


def _fields(columns: Sequence[str], prefix: str = "") -> str:
    return f"struct({', '.join(prefix + quoted(name) for name in columns)})"
