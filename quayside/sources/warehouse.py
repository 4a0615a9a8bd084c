"""Tenant tables, stored as Snappy Parquet in the session catalog, with multi-table writes.

A single DataFrame holds rows for many tables, identified by ``target_table``. One Spark job writes
them to a new directory partitioned by table, and each table's location is then set to its
partition directory. Replacement is therefore atomic per table, and in-flight readers keep their
files. Superseded directories are never deleted here.

Appends move files into the table's directory one at a time. Reads through a warehouse first
complete any pending append, even one left by a crashed writer, so they never see a partial append.
Plain SQL readers do not have this guarantee.

``notes`` are metadata columns stored in the files alongside the table's own columns, such as the
delivery that wrote a row. They are not in the catalog, and are null in rows written without them.
"""

from __future__ import annotations

import logging
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from quayside.errors import ConcurrentWriteError, SchemaMismatchError
from quayside.functions.text import check_table_name, quoted
from quayside.operators.places import ROW_POSITION_COLS, with_row_positions
from quayside.schemas import TABLE_COL, get_arrival_metadata_fields, prepend_table_field
from quayside.sources.catalog import Catalog, TableState
from quayside.sources.folders import Folder, ManagedFolder, escape_glob
from quayside.sources.frames import create_empty_df
from quayside.sources.locks import LOCK_LEASE_SECONDS, Lease, exclusive
from quayside.sources.scratch import is_local, new_folder
from quayside.threads import parallel_map

log = logging.getLogger(__name__)

_MAX_FOLDER_NAME_LENGTH = 255
_MAX_FILES_PER_TASK = 64


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of tables that share a schema. ``states`` omits missing tables."""

    spark: SparkSession
    schema: StructType
    notes: Sequence[StructField]
    states: Mapping[str, TableState]
    _rows: DataFrame

    def rows(self) -> DataFrame:
        """Return the rows as of the snapshot, with ``target_table`` and the metadata columns."""
        return self._rows.drop(*ROW_POSITION_COLS)

    def placed_rows(self) -> DataFrame:
        """Return :meth:`rows` with each row's position in the snapshot's files."""
        return self._rows


def read_folders(
    spark: SparkSession,
    locations: Mapping[str, str],
    schema: StructType,
    notes: Sequence[StructField] = (),
) -> DataFrame:
    """Eagerly list each table's files and read them with ``target_table`` and row positions.

    Tables written together share a scan.
    """
    schema = prepend_table_field(StructType([*schema, *notes]))
    dfs = [
        create_empty_df(spark, schema).withColumns(
            dict.fromkeys(ROW_POSITION_COLS, lit(0).cast("long"))
        )
    ]
    locations_by_parent = defaultdict(list)
    for name, location in locations.items():
        parent, _, dir_name = location.rpartition("/")
        if dir_name == _get_partition_dir(name):
            locations_by_parent[parent].append(location)
        else:
            df = spark.read.schema(schema).parquet(location)
            dfs.append(with_row_positions(df).withColumn(TABLE_COL, lit(name)))
    for parent, paths in locations_by_parent.items():
        df = spark.read.schema(schema).option("basePath", parent).parquet(*paths)
        dfs.append(with_row_positions(df))
    return reduce(DataFrame.unionByName, dfs)


class Warehouse:
    """Manages tables named ``database.table`` whose files are stored under ``root``.

    ``root`` defaults to the session's warehouse directory and must be the same for all writers of
    a table. ``database_prefix`` is prepended to every database name, which lets several warehouses
    (such as staging or a trial run) share one catalog. A writer that stalls for ``lease_seconds``
    during a commit is presumed dead and commits no further tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database_prefix: str = "",
        lease_seconds: float = LOCK_LEASE_SECONDS,
    ):
        self.spark = spark
        self.catalog = Catalog(spark, database_prefix)
        self.database_prefix = database_prefix
        self.root = Folder(
            spark, root or spark.conf.get("spark.sql.warehouse.dir")
        ).full_uri()
        if escape_glob(self.root) != self.root:
            raise ValueError(
                f"The catalog would take this folder for a pattern: {self.root}"
            )
        if (
            not is_local(spark)
            and self.root == f"file:{Path('spark-warehouse').absolute()}"
        ):
            raise ValueError(
                "Set spark.sql.warehouse.dir to a folder that all executors share"
            )
        self._lease_seconds = lease_seconds
        self._writes = Folder(spark, f"{self.root}/{database_prefix}writes")

    @classmethod
    def private(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared storage, isolated by a unique database prefix."""
        folder = new_folder(spark, "warehouse")
        return cls(spark, folder.uri, f"w{folder.name[-12:]}_")

    def can_hold(self, name: str) -> bool:
        """Return whether a valid table name is within the file system and catalog limits."""
        dir_names = (
            _get_partition_dir(name),
            f"{self.database_prefix}{name.partition('.')[0]}.db",
        )
        return max(
            map(len, dir_names)
        ) <= _MAX_FOLDER_NAME_LENGTH and self.catalog.can_hold(name)

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table, so that writes from other sessions are visible."""
        self._settled_states([name])
        self.spark.catalog.refreshTable(self.catalog.sql_name(name))
        return self.spark.table(self.catalog.sql_name(name))

    def snapshot(
        self,
        schema: StructType,
        names: Iterable[str] | None = None,
        notes: Sequence[StructField] = (),
    ) -> Snapshot:
        """Snapshot the named tables, which must match ``schema``, or by default all that match."""
        states = self._settled_states(names)
        if names is not None:
            _check_columns(states, schema)
        matching_states = {
            name: state for name, state in states.items() if state.holds(schema)
        }
        locations = {name: state.location for name, state in matching_states.items()}
        rows = read_folders(self.spark, locations, schema, notes)
        return Snapshot(self.spark, schema, notes, matching_states, rows)

    def ensure(self, names: Iterable[str], schema: StructType) -> list[str]:
        """Create any missing databases and tables, and return the names of the new, empty tables."""
        missing_tables = [
            name for name in sorted(set(names)) if not self.catalog.exists(name)
        ]
        if missing_tables:
            with self._lock():
                missing_tables = [
                    name for name in missing_tables if not self.catalog.exists(name)
                ]
                write_dir = self._new_write()
                self._add_empty_subfolders(write_dir, missing_tables)
                self._create(missing_tables, schema, write_dir)
        return missing_tables

    def overwrite(
        self, rows: DataFrame, tables: Collection[str] = (), even: bool = False
    ) -> None:
        """Create or replace each target table in ``rows``, and truncate the rest of ``tables``.

        Set ``even`` to skip the shuffle when ``rows`` is already evenly partitioned.
        """
        schema = rows.drop(TABLE_COL).schema
        write_dir, names = self._stage(
            [rows if even else self.in_even_files(rows, tables)], tables
        )
        with self._lock() as lease:
            states = self.catalog.describe(names)
            _check_columns(states, schema)
            committed = self._commit(
                lease, write_dir, schema, states, names, replaced=names
            )
        if committed.keys() != names:
            raise ConcurrentWriteError(names - committed.keys(), committed)

    def replace(
        self, rows: DataFrame, tables: Collection[str], based_on: Snapshot
    ) -> None:
        """Overwrite ``tables`` with ``rows`` in evenly sized files. See :meth:`publish`."""
        self.publish(self.in_even_files(rows, tables), tables, based_on)

    def append(
        self, rows: DataFrame, tables: Collection[str], based_on: Snapshot
    ) -> None:
        """Append ``rows`` to ``tables`` in evenly sized files. See :meth:`publish`."""
        self.publish(
            self.in_even_files(rows, tables), tables, based_on, replace_only=()
        )

    def publish(
        self,
        rows: DataFrame,
        tables: Collection[str],
        based_on: Snapshot,
        replace_only: Collection[str] | None = None,
    ) -> dict[str, str]:
        """Commit ``rows``, derived from the ``based_on`` snapshot, without repartitioning.

        Overwrites the target tables in ``rows`` as well as ``tables``. With ``replace_only``, only
        those tables are overwritten and the rest are appended to. Columns outside the schema are
        stored as metadata columns. Returns the directory that holds each table's new files.

        Raises:
            ConcurrentWriteError: Some tables were skipped because they changed since the snapshot
                or the lock was lost. The others have been committed.
        """
        write_dir, names = self._stage(
            _split_by_declared_schema(rows, based_on), tables
        )
        replaced = names if replace_only is None else replace_only
        with self._lock() as lease:
            states = self.catalog.describe(names)
            unchanged = {
                name for name in names if states.get(name) == based_on.states.get(name)
            }
            committed = self._commit(
                lease, write_dir, based_on.schema, states, unchanged, replaced
            )
        if not any(
            location.startswith(write_dir.uri) for location in committed.values()
        ):
            write_dir.remove()
        if committed.keys() != names:
            raise ConcurrentWriteError(names - committed.keys(), committed)
        return committed

    def turn(self, schema: StructType) -> AbstractContextManager[Lease]:
        """Return a blocking advisory lock that serializes writers of tables with this schema.

        When n writers race, all but one must retry, for up to n rounds. The lock only avoids that
        wasted work: :meth:`publish` still validates its snapshot, so an expired lease is harmless.
        """
        schema_hash = zlib.crc32(schema.simpleString().encode())
        return exclusive(
            self.spark, f"{self.root}/turns/{schema_hash:08x}", self._lease_seconds
        )

    @staticmethod
    def in_even_files(rows: DataFrame, tables: Collection[str]) -> DataFrame:
        """Add a rebalance hint so that AQE splits large tables across tasks, but not small ones."""
        return (
            rows.hint("rebalance")
            if len(tables) == 1
            else rows.hint("rebalance", TABLE_COL)
        )

    @classmethod
    def in_few_files(cls, rows: DataFrame, tables: Collection[str]) -> DataFrame:
        """Rebalance evenly partitioned rows only if each task would write too many files."""
        return (
            rows
            if len(tables) <= _MAX_FILES_PER_TASK
            else cls.in_even_files(rows, tables)
        )

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        schema = self.table(name).schema
        snapshot = self.snapshot(schema, [name], get_arrival_metadata_fields(schema))
        self.replace(snapshot.rows(), [name], based_on=snapshot)

    def is_fragmented(self, name: str, spare_files: int = 64) -> bool:
        """Return whether a table's file count exceeds its size in MiB plus ``spare_files``."""
        file_count, size_bytes = Folder(
            self.spark, self.catalog.describe([name])[name].location
        ).usage()
        return file_count > spare_files + (size_bytes >> 20)

    def unused_folders(self, written_before: datetime) -> list[str]:
        """List directories from earlier writes that no table references. Nothing is deleted.

        A query that started before a table was replaced may still be reading its old directory, so
        wait for the longest-running query to finish before deleting the returned directories.
        """
        self._writes.create()
        cutoff_ms = written_before.timestamp() * 1000
        write_dirs = [
            Folder(self.spark, f"{self._writes.uri}/{name}")
            for name, mtime in self._writes.entries().items()
            if mtime < cutoff_ms
        ]
        partition_uris = {
            _get_partition_uri(write_dir, name)
            for write_dir in write_dirs
            for name in _list_written_tables(write_dir)
        }
        return sorted(
            partition_uris
            - {state.location for state in self._settled_states(None).values()}
        )

    def _settled_states(self, names: Iterable[str] | None) -> dict[str, TableState]:
        """Complete any pending appends to the tables and return their states."""
        states = self.catalog.describe(names)
        if any(state.open_append for state in states.values()):
            with self._lock() as lease:
                for name, state in self.catalog.describe(states).items():
                    if state.open_append:
                        self._finish_append(
                            lease, name, state.location, state.open_append
                        )
                return self.catalog.describe(states)
        return states

    def _stage(
        self, parts: Iterable[DataFrame], tables: Collection[str]
    ) -> tuple[ManagedFolder, set[str]]:
        """Stage a partition for each table in ``parts`` or ``tables``, not yet visible to readers."""
        expected_tables = {check_table_name(name) for name in tables}
        write_dir = self._new_write()
        try:
            for df in parts:
                df.write.parquet(
                    write_dir.uri, "append", TABLE_COL, compression="snappy"
                )
            staged_tables = {
                check_table_name(name) for name in _list_written_tables(write_dir)
            }
        except Exception:
            write_dir.remove()
            raise
        self._add_empty_subfolders(write_dir, expected_tables - staged_tables)
        return write_dir, expected_tables | staged_tables

    def _commit(
        self,
        lease: Lease,
        write_dir: ManagedFolder,
        schema: StructType,
        states: Mapping[str, TableState],
        names: set[str],
        replaced: Collection[str],
    ) -> dict[str, str]:
        """Commit staged files while the lease is valid, and return their locations by table."""

        def commit_table(name: str) -> None:
            if not lease.renew():
                return
            current_uri = states[name].location
            staged_uri = _get_partition_uri(write_dir, name)
            if name in replaced:
                self.catalog.relocate(name, staged_uri)
                log.info(
                    "Replaced table %s; its old files stay in %s", name, current_uri
                )
            elif Folder(self.spark, staged_uri).entries():
                # This is the commit point: from here on, any process can complete the append.
                self.catalog.note_append(name, f"{write_dir.name} begun")
                self._finish_append(lease, name, current_uri, write_dir.name)
            committed[name] = staged_uri if name in replaced else current_uri

        missing_tables = names - states.keys() if lease.renew() else set()
        self._create(missing_tables, schema, write_dir)
        committed = {
            name: _get_partition_uri(write_dir, name) for name in missing_tables
        }
        parallel_map(commit_table, names & states.keys())
        return committed

    def _finish_append(
        self, lease: Lease, name: str, location: str, write_id: str
    ) -> None:
        write_dir = Folder(self.spark, f"{self._writes.uri}/{write_id}")
        if write_dir.exists():
            write_dir.hand_over(_get_partition_dir(name), location)
        if lease.renew():
            self.catalog.note_append(name, write_id)

    def _new_write(self) -> ManagedFolder:
        return ManagedFolder(self.spark, self._writes.uri, "write")

    def _lock(self) -> AbstractContextManager[Lease]:
        return exclusive(self.spark, f"{self.root}/lock", self._lease_seconds)

    def _add_empty_subfolders(
        self, write_dir: ManagedFolder, names: Iterable[str]
    ) -> None:
        parallel_map(
            lambda name: Folder(
                self.spark, _get_partition_uri(write_dir, name)
            ).create(),
            names,
        )

    def _create(
        self, names: Iterable[str], schema: StructType, write_dir: ManagedFolder
    ) -> None:
        self.catalog.create(
            {name: _get_partition_uri(write_dir, name) for name in names},
            schema,
            self.root,
        )


def _split_by_declared_schema(rows: DataFrame, snapshot: Snapshot) -> list[DataFrame]:
    """Split ``rows`` into one DataFrame per column casing and order declared by their tables."""
    tables_by_columns = defaultdict(list)
    for name, state in snapshot.states.items():
        tables_by_columns[tuple(state.columns)].append(name)
    tables_by_columns.pop(tuple(snapshot.schema.names), None)
    extra_cols = [
        quoted(name) for name in rows.columns if name not in snapshot.schema.names
    ]
    parts = []
    for columns, names in tables_by_columns.items():
        declared_cols = (col(quoted(name)).alias(name) for name in columns)
        parts.append(
            rows.where(col(TABLE_COL).isin(names)).select(*declared_cols, *extra_cols)
        )
        rows = rows.where(~col(TABLE_COL).isin(names))
    return [*parts, rows]


def _check_columns(states: Mapping[str, TableState], schema: StructType) -> None:
    for name, state in states.items():
        if not state.holds(schema):
            raise SchemaMismatchError(
                f"{name} must be an unpartitioned Parquet table of {schema.simpleString()}; "
                f"its columns are {state.columns}"
            )


def _list_written_tables(write_dir: Folder) -> list[str]:
    return [
        entry.partition("=")[2]
        for entry in write_dir.entries()
        if entry.startswith(f"{TABLE_COL}=")
    ]


def _get_partition_dir(name: str) -> str:
    return f"{TABLE_COL}={name}"


def _get_partition_uri(write_dir: Folder, name: str) -> str:
    return f"{write_dir.uri}/{_get_partition_dir(name)}"
