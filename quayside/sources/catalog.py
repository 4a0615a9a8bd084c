"""Look up, create and relocate Parquet tables in the session catalog."""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quayside.functions.text import check_table_name, literal, quoted
from quayside.threads import parallel_map

log = logging.getLogger(__name__)

_MAX_METASTORE_NAME_LENGTH = 128


@dataclass(frozen=True)
class TableState:
    """A snapshot of a table's catalog metadata, which changes with every warehouse write."""

    columns: Mapping[str, str]
    location: str
    properties: str
    plain_parquet: bool

    def holds(self, schema: StructType) -> bool:
        """Check for an unpartitioned Parquet table matching ``schema``, ignoring order and case."""
        expected = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        return (
            self.plain_parquet
            and {k.lower(): v for k, v in self.columns.items()} == expected
        )

    @property
    def open_append(self) -> str | None:
        """The ID of the append whose files are still being moved into the table, if any."""
        match = re.search(r"last_append=(write-[0-9a-f]{32}) begun", self.properties)
        return match[1] if match else None


class Catalog:
    """Manage tables in databases starting with ``database_prefix``. Table names omit the prefix."""

    def __init__(self, spark: SparkSession, database_prefix: str):
        if not re.fullmatch("[a-z0-9_]*", database_prefix):
            raise ValueError(
                f"The database prefix may only hold a-z0-9_: {database_prefix!r}"
            )
        self._spark = spark
        self._prefix = database_prefix

    def sql_name(self, name: str) -> str:
        """Return the table's quoted SQL identifier, including the database prefix."""
        database, table = check_table_name(name).split(".")
        return f"{quoted(self._prefix + database)}.{quoted(table)}"

    def can_hold(self, name: str) -> bool:
        """Return whether the catalog would accept this already validated name for a new table."""
        database, table = (self._prefix + name).split(".")
        too_long = max(len(database), len(table)) > _MAX_METASTORE_NAME_LENGTH
        if (
            too_long
            and self._spark.conf.get("spark.sql.catalogImplementation") == "hive"
        ):
            return False
        return database != self._spark.conf.get("spark.sql.globalTempDatabase")

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self._spark.catalog.tableExists(self.sql_name(name))

    def table_names(self) -> list[str]:
        """List all tables as ``database.table``."""

        def list_tables(database: str) -> list[str]:
            tables = self._spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
            unprefixed_db = database.removeprefix(self._prefix)
            return [
                f"{unprefixed_db}.{row.tableName}"
                for row in tables
                if not row.isTemporary
            ]

        databases = self._spark.sql(f"SHOW DATABASES LIKE '{self._prefix}*'").collect()
        return sorted(
            itertools.chain(*parallel_map(list_tables, (row[0] for row in databases)))
        )

    def describe(self, names: Iterable[str] | None = None) -> dict[str, TableState]:
        """Return the state of each existing table in ``names``, or of all tables by default."""
        if names is None:
            existing = self.table_names()
        else:
            names = list(names)
            existing = list(itertools.compress(names, parallel_map(self.exists, names)))
        return dict(zip(existing, parallel_map(self._state, existing)))

    def create(
        self, locations: Mapping[str, str], schema: StructType, root: str
    ) -> None:
        """Create a table at each location, first creating any missing databases under ``root``."""

        def create_database(database: str) -> None:
            location = literal(f"{root}/{database}.db")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
            )

        def create_table(name: str) -> None:
            log.info("Creating table %s", name)
            self._spark.sql(
                f"CREATE TABLE {self.sql_name(name)} ({columns_ddl}) USING parquet "
                f"OPTIONS (compression 'snappy') LOCATION {literal(locations[name])}"
            )

        columns_ddl = schema.toNullable().toDDL()
        parallel_map(
            create_database, {self._prefix + name.split(".")[0] for name in locations}
        )
        parallel_map(create_table, locations)

    def relocate(self, name: str, location: str) -> None:
        """Atomically point a table at a new location."""
        self._spark.sql(
            f"ALTER TABLE {self.sql_name(name)} SET LOCATION {literal(location)}"
        )

    def note_append(self, name: str, write_marker: str) -> None:
        """Record an append in the table properties so that concurrent writers can detect it."""
        table = self.sql_name(name)
        self._spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES (last_append = {literal(write_marker)})"
        )
        self._spark.catalog.refreshTable(table)

    def _state(self, name: str) -> TableState:
        description = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name(name)}"
        ).collect()
        entries = [(row.col_name, row.data_type) for row in description]
        columns = dict(itertools.takewhile(lambda entry: entry[1], entries))
        details = dict(entries[len(columns) :])
        partitioned_or_bucketed = (
            "# Partition Information" in details or "Num Buckets" in details
        )
        return TableState(
            columns=columns,
            location=details.get("Location", ""),
            properties=details.get("Table Properties", ""),
            plain_parquet=details.get("Provider", "").lower() == "parquet"
            and not partitioned_or_bucketed,
        )
