"""Read the files of many deliveries at once, and tell which deliveries can be imported.

A file is parsed and stored once, however many deliveries list it. That is one *reading*. A file
has several only if tool versions that are read differently list it.

Deliveries that send the same files to the same table form one *shipment*. They have the same
rows and the same faults, so a shipment is checked once, however often it is resent. It goes by
the id of its best-ranked delivery, the only one whose rows could end up in the table.

Rows are stored with a *presumed* stamp, that of the best-ranked delivery which lists their file.
Mostly it turns out to be the right one, and then they need no shuffle to meet their delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quayside.functions.cells import missing_columns
from quayside.functions.text import hash_columns, quoted
from quayside.functions.times import parse_instant
from quayside.importers import Importer, Processing
from quayside.operators.cohorts import assign_cohorts
from quayside.operators.conform import LOST_CELL, conform, conform_noting_losses
from quayside.operators.joins import attach, with_match_flag, bitmap_semi_join
from quayside.operators.ordered import struct_of
from quayside.operators.places import with_row_positions
from quayside.operators.sizes import BYTES_PER_CELL, can_broadcast
from quayside.plans.policies import ARRIVAL_ORDER, Policy
from quayside.plans.routing import dispatch_events
from quayside.schemas import TABLE_COL
from quayside.sources.delimited import DelimitedFiles
from quayside.sources.scratch import materialize
from quayside.sources.stores import FileStore
from quayside.threads import run_concurrently

FILE_SET_COL = "shipment"
FILE_READ_COL = "_reading"

_ABSENT_COLUMNS_COL = "absent_columns"
_STAMP_COL = "_stamp"


@dataclass(frozen=True)
class ImportBatch:
    """One importer's screened deliveries and their typed rows.

    Attributes:
        importer: What was read.
        policy: What ranked the deliveries.
        deliveries: The events with the ``files`` picked from their manifest, their ``py_module``,
            ``target_table``, ``completed_at``, ``shipment``, ``row_count``, the columns
            ``lacking`` from their header, and their ``fault``, which is null if they are sound.
        contents: Each ``shipment`` with the policy's stamp, once for each ``reading`` in it.
        presumed: Each ``reading`` with its presumed stamp.
        presumed_rows: The :attr:`file_rows` with that stamp.
    """

    importer: Importer
    policy: Policy
    deliveries: DataFrame
    contents: DataFrame
    presumed: DataFrame
    presumed_rows: DataFrame

    @property
    def file_rows(self) -> DataFrame:
        """The data rows of each ``reading``. Files that lack a column give none."""
        return self.presumed_rows.drop(_STAMP_COL)

    def sound(self) -> DataFrame:
        """The deliveries without a fault."""
        return self.deliveries.where("fault IS NULL")

    def sound_readings(self) -> DataFrame:
        """Those deliveries once for each ``reading`` in them."""
        return attach(
            self.sound(),
            self.contents.select(FILE_SET_COL, FILE_READ_COL),
            [FILE_SET_COL],
            "inner",
        )

    def sound_rows(self) -> DataFrame:
        """The rows of the files of sound deliveries, each with the stamp of its best-ranked one.

        They come once for each table, and for each value of what the policy keeps apart.
        """
        return self.best_rows(self.contents_of(self.sound()))

    def rows_to_merge(self) -> DataFrame:
        """The :meth:`sound_rows`. In a bulk intake each has a place of its own to be picked by."""
        if not self.is_bulk:
            return self.sound_rows()
        contents = self._best(self.contents_of(self.sound()))
        moved, in_place = self._stamped(
            contents, with_row_positions(self.presumed_rows)
        )
        return with_row_positions(materialize(moved, "moved")).unionByName(in_place)

    def contents_of(self, deliveries: DataFrame) -> DataFrame:
        """The ``contents`` of the shipments that some of the deliveries belong to."""
        return self.contents.join(
            deliveries.select(FILE_SET_COL).distinct(), FILE_SET_COL, "left_semi"
        )

    def rows_of(self, contents: DataFrame) -> DataFrame:
        """The rows of a reading once for each of its entries in ``contents``."""
        # Stored apart, so that the planner sees how few they are before it shuffles all rows.
        return attach(
            self.file_rows, materialize(contents, "contents"), [FILE_READ_COL], "inner"
        )

    def stamped_rows(self, contents: DataFrame) -> DataFrame:
        """:meth:`rows_of` distinct ``contents`` that have only columns of :attr:`contents`."""
        if not self.is_bulk:
            return self.rows_of(contents)
        moved, in_place = self._stamped(contents, self.presumed_rows)
        return moved.unionByName(in_place)

    def _stamped(
        self, contents: DataFrame, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """The rows that need another stamp, and those presumed ``rows`` that keep theirs."""
        stamp = [
            f"{_STAMP_COL}.{quoted(name)}"
            for name in contents.columns
            if name != FILE_READ_COL
        ]
        presumed = self.presumed.selectExpr(FILE_READ_COL, *stamp, "true AS _right")
        judged = materialize(attach(contents, presumed, contents.columns), "contents")
        right = judged.where("_right")
        others = judged.where("_right IS NULL").drop("_right")
        in_place = bitmap_semi_join(rows, right, FILE_READ_COL).selectExpr("*", *stamp)
        moved = attach(
            bitmap_semi_join(self.file_rows, others, FILE_READ_COL),
            others,
            [FILE_READ_COL],
            "inner",
        )
        return moved, in_place.drop(_STAMP_COL)

    def best_rows(self, contents: DataFrame) -> DataFrame:
        """:meth:`rows_of` those ``contents`` that no other entry of the same reading outranks."""
        return self.stamped_rows(self._best(contents))

    def _best(self, contents: DataFrame) -> DataFrame:
        return self.policy.best(
            contents, [FILE_READ_COL, TABLE_COL, *self.policy.apart], self.importer
        )

    @property
    def targets(self) -> list[str]:
        """The tables that sound deliveries go to. There are a few per tenant."""
        return sorted(self._rows_sent)

    @property
    def is_bulk(self) -> bool:
        """Whether the sound deliveries send more rows than could be broadcast."""
        cells = sum(self._rows_sent.values()) * (len(self.importer.table_schema) + 1)
        return not can_broadcast(self.deliveries.sparkSession, cells * BYTES_PER_CELL)

    @cached_property
    def _rows_sent(self) -> dict[str, int]:
        return dict(
            self.sound()
            .groupBy(TABLE_COL)
            .agg(zeroifnull(F.sum("row_count")))
            .collect()
        )

    def badly_named_rows(self) -> DataFrame:
        """The rows of each ``bad_names`` shipment, and whether their key is ``repeated`` in it."""
        key = [self.importer.key, FILE_SET_COL]
        contents = self.contents_of(self.deliveries.where("fault = 'bad_names'"))
        contents = materialize(contents, "contents")
        rows = attach(
            bitmap_semi_join(self.file_rows, contents, FILE_READ_COL),
            contents,
            [FILE_READ_COL],
            "inner",
        )
        rows = materialize(rows, "badly-named")
        counts = (
            rows.where(isnotnull(quoted(key[0]))).groupBy(*map(quoted, key)).count()
        )
        repeated = materialize(counts.where("count > 1"), "repeated-keys")
        return with_match_flag(rows, repeated, key, "repeated")

    def for_tables(self, condition: Column) -> ImportBatch:
        """The part of the intake whose ``target_table`` meets ``condition``."""
        return replace(self, deliveries=self.deliveries.where(condition))

    def excusing(self, fault: str) -> ImportBatch:
        """The intake in which deliveries with this fault count as sound."""
        excused = self.deliveries.withColumn("fault", nullif("fault", lit(fault)))
        return replace(self, deliveries=excused)

    def failing(self, refused: DataFrame, fault: str) -> ImportBatch:
        """The intake in which the deliveries with a ``delivery_id`` in ``refused`` have a fault."""
        failed = with_match_flag(
            self.deliveries, refused, ["delivery_id"], "refused"
        ).withColumn("fault", when(col("refused"), fault).otherwise(col("fault")))
        return replace(
            self, deliveries=materialize(failed.drop("refused"), "deliveries")
        )


def screen_events(
    events: DataFrame,
    specs: DataFrame,
    store: FileStore,
    importer: Importer,
    policy: Policy = ARRIVAL_ORDER,
    columns: Sequence[str] | None = None,
    versions: DataFrame | None = None,
) -> ImportBatch:
    """:func:`screen` those ``events`` that ``specs`` route to ``importer``.

    With ``versions``, the image digest gives each delivery a ``version_label`` and the columns
    that its version does not write. Those are not required of it and are null in its rows.
    """
    deliveries = dispatch_events(events, specs, [importer]).where(
        col("py_module") == importer.module
    )
    if versions is not None:
        optional = [
            name for name in importer.columns.names if name != importer.key_column
        ]
        known = versions.select("image_digest", "version_label", _ABSENT_COLUMNS_COL)
        deliveries = deliveries.join(known, "image_digest", "left").withColumn(
            _ABSENT_COLUMNS_COL,
            array_intersect(lit(optional), coalesce(_ABSENT_COLUMNS_COL, array())),
        )
    if importer.processing:
        deliveries = deliveries.join(specs.select("image", "importer_meta"), "image")
    timed = deliveries.withColumn("completed_at", parse_instant(col("completion_time")))
    return validate_deliveries(timed.drop("outputs"), store, importer, policy, columns)


def validate_deliveries(
    deliveries: DataFrame,
    store: FileStore,
    importer: Importer,
    policy: Policy = ARRIVAL_ORDER,
    columns: Sequence[str] | None = None,
) -> ImportBatch:
    """Read the ``files`` of dispatched deliveries that have no ``fault`` yet, and check them.

    The first of these that applies becomes the fault: ``missing_file``; ``unreadable_file``;
    ``mixed_headers``, if two headers differ; ``missing_columns``; ``bad_names``, if a key is null
    or comes twice. The last two are judged after the importer's own processing.

    ``columns`` is what the rows are to have besides their key; by default all cells. It may also
    name ``file``, ``line_no``, the raw ``line`` and the row's first ``lost_cell``.
    """
    manner = [
        *_get_version_columns(deliveries),
        *(Processing.GIVEN if importer.processing else ()),
    ]
    fingerprint = when(
        isnull("fault"), hash_columns(["files", TABLE_COL, *policy.apart, *manner])
    )
    deliveries = materialize(
        deliveries.withColumn("fingerprint", fingerprint), "events"
    )
    pending = deliveries.where("fault IS NULL")
    files = _read_distinct_files(pending, manner, store, importer, policy)
    wanted = [
        importer.key,
        *(importer.row_schema.names if columns is None else columns),
    ]
    rows, contents = run_concurrently(
        deliveries.sparkSession,
        lambda: materialize(
            _parse_typed_rows(files, importer, list(dict.fromkeys(wanted))), "rows"
        ),
        lambda: materialize(
            _get_file_set_reads(
                pending, files.headers.drop(_STAMP_COL), manner, importer, policy
            ),
            "contents",
        ),
    )
    judged = materialize(
        _assign_faults(deliveries, _validate_file_sets(contents, rows, importer)),
        "deliveries",
    )
    stamped = contents.select(FILE_SET_COL, FILE_READ_COL, *policy.stamp)
    presumed = files.headers.select(FILE_READ_COL, _STAMP_COL)
    return ImportBatch(
        importer, policy, judged, stamped, presumed, rows.drop("_accompanied")
    )


def _get_version_columns(rows: DataFrame) -> list[str]:
    """The column that tells how versions differ, if ``rows`` tell them apart."""
    return [_ABSENT_COLUMNS_COL] if _ABSENT_COLUMNS_COL in rows.columns else []


def _read_distinct_files(
    deliveries: DataFrame,
    manner: Sequence[str],
    store: FileStore,
    importer: Importer,
    policy: Policy,
) -> DelimitedFiles:
    """Each listed file once for each value of the columns that decide its ``manner`` of reading."""
    stamp = [FILE_SET_COL, *policy.stamp]
    listed = deliveries.withColumn(FILE_SET_COL, col("delivery_id")).selectExpr(
        "explode(files) AS file",
        "size(files) AS listed",
        *dict.fromkeys([*manner, *stamp]),
    )
    listing, lines = store.open(listed, importer.suffix)
    best = max_by if importer.update else min_by
    selection = listed.groupBy("file", *manner).agg(
        expr("max(listed) > 1 AS _accompanied"),
        best(struct_of(stamp), struct_of(policy.precedence)).alias(_STAMP_COL),
    )

    def prepare(files: DataFrame) -> DataFrame:
        files = files.withColumn("_layout", hash_columns(["header"]))
        if importer.processing:
            files = importer.processing.headers(files).select(*files.columns)
        return files.withColumn(FILE_READ_COL, monotonically_increasing_id())

    return DelimitedFiles(
        lines, importer.separator, selection.join(listing, "file", "left"), prepare
    )


def _get_file_set_reads(
    deliveries: DataFrame,
    readings: DataFrame,
    manner: Sequence[str],
    importer: Importer,
    policy: Policy,
) -> DataFrame:
    """The readings of each shipment, with its stamp."""
    candidates = deliveries.selectExpr(
        "fingerprint",
        f"coalesce(delivery_id, raise_error('A delivery has no delivery_id')) AS {FILE_SET_COL}",
        *dict.fromkeys([*policy.stamp, *manner]),
        "files",
    )
    shipments = policy.best(candidates, ["fingerprint"], importer)
    shipped = shipments.selectExpr("* EXCEPT (files)", "explode(files) AS file")
    return attach(shipped, readings, ["file", *manner]).drop("file", "slices")


def _parse_typed_rows(
    files: DelimitedFiles, importer: Importer, columns: Sequence[str]
) -> DataFrame:
    """These ``columns`` of the data rows of the files that have every required column."""
    processing = importer.processing
    names = [
        name for name in importer.columns.names if processing or name.lower() in columns
    ]
    schema = StructType([importer.cell_schema[name.lower()] for name in names])
    lacking = missing_columns(col("header"), importer.columns.names)
    text = files.rows(
        names, where=size(_filter_required_columns(lacking, files.headers)) == 0
    )
    if _get_version_columns(text):
        text = text.withColumns({name.lower(): _null_if_absent(name) for name in names})
    keep = [FILE_READ_COL, _STAMP_COL, "_accompanied", "file", "line_no", "line"]
    type_cells = conform_noting_losses if LOST_CELL in columns else conform
    if processing:
        rows = processing.rows(type_cells(text, schema, [*keep, *Processing.GIVEN]))
        declared = {
            f.name: col(quoted(f.name)).cast(f.dataType) for f in importer.row_schema
        }
        rows = rows.withColumns(declared)
    else:
        rows = type_cells(text, schema, keep)
    return rows.select(FILE_READ_COL, _STAMP_COL, "_accompanied", *map(quoted, columns))


def _filter_required_columns(names: Column, rows: DataFrame) -> Column:
    """Those ``names`` that the version of each of ``rows`` writes, if versions are told apart."""
    return (
        array_except(names, _ABSENT_COLUMNS_COL)
        if _get_version_columns(rows)
        else names
    )


def _null_if_absent(name: str) -> Column:
    return when(~array_contains(_ABSENT_COLUMNS_COL, name), col(quoted(name.lower())))


def _find_key_violations(contents: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The shipments in which a key is null or comes twice.

    Each reading is checked by itself once. For the keys that several readings have, one key per
    cohort is then looked at in every shipment, so a large file costs no more for being in many.
    """
    counts = rows.groupBy(
        FILE_READ_COL, "_accompanied", col(quoted(key)).alias("key")
    ).count()
    flawed = counts.where("key IS NULL OR count > 1").select(FILE_READ_COL).distinct()
    # Both branches read every column of the counts, so that they share one shuffle.
    may_clash = counts.where("IF(count = 1, _accompanied, false)").select(
        FILE_READ_COL, "key"
    )
    shared = assign_cohorts(may_clash, ["key"], FILE_READ_COL).where("places > 1")
    examples = (
        attach(may_clash, shared, ["key"], "inner")
        .select(FILE_READ_COL, "cohort")
        .distinct()
    )
    suspects = examples.unionByName(flawed, allowMissingColumns=True)
    return (
        attach(
            contents.select(FILE_SET_COL, FILE_READ_COL),
            suspects,
            [FILE_READ_COL],
            "inner",
        )
        .groupBy(FILE_SET_COL, "cohort")
        .count()
        .where("cohort IS NULL OR count > 1")
        .select(FILE_SET_COL)
    )


def _validate_file_sets(
    contents: DataFrame, rows: DataFrame, importer: Importer
) -> DataFrame:
    """What is wrong with the files and the keys of each shipment."""
    badly_named = _find_key_violations(contents, rows, importer.key).withColumn(
        "bad_key", lit(True)
    )
    layout = "nvl2(header, _layout, NULL)"
    return (
        contents.unionByName(badly_named, allowMissingColumns=True)
        .groupBy(FILE_SET_COL)
        .agg(
            expr("max(fingerprint) AS fingerprint"),
            expr(f"count(readable) < count({FILE_READ_COL}) AS missing_file"),
            expr("NOT bool_and(readable) AS unreadable_file"),
            expr(f"min({layout}) != max({layout}) AS mixed_headers"),
            missing_columns(expr("min(header)"), importer.columns.names).alias(
                "lacking"
            ),
            expr("bool_or(bad_key) AS bad_names"),
            expr("sum(data_rows) AS row_count"),
        )
    )


def _assign_faults(deliveries: DataFrame, findings: DataFrame) -> DataFrame:
    found = attach(deliveries, findings, ["fingerprint"])
    return found.withColumn(
        "lacking", _filter_required_columns(col("lacking"), found)
    ).selectExpr(
        "* EXCEPT (fingerprint, missing_file, unreadable_file, mixed_headers, bad_names, fault)",
        """CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN missing_file THEN 'missing_file'
            WHEN unreadable_file THEN 'unreadable_file'
            WHEN mixed_headers THEN 'mixed_headers'
            WHEN size(lacking) > 0 THEN 'missing_columns'
            WHEN bad_names THEN 'bad_names'
        END AS fault""",
    )
