"""Declarative importer definitions, executed by the shared import plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from quayside.functions.text import literal
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL

TABLE_SETTING = "deltatable"
"""The importer metadata key for the target table name, without the tenant prefix."""

RESERVED_NAMES = frozenset(
    [
        TABLE_COL,
        JOB_ID_COL,
        *ARRIVAL_COLS,
        "completed_at",
        "shipment",
        "file",
        "line",
        "line_no",
    ]
)
"""Names of the metadata columns that an import adds alongside the source columns."""


def metadata_value(key: str) -> Column:
    """Return the value of the first entry matching ``key`` in a spec's ``importer_meta``."""
    return expr(
        f"get(filter(importer_meta, entry -> entry.key = {literal(key)}), 0).value"
    )


class Processing:
    """Hooks for custom transformations between reading and merging. Override as needed.

    Both hooks receive the job's ``image_digest`` and the spec's ``importer_meta`` as columns.
    They must return one output row per input row and pass through unrecognised columns.

    Attributes:
        added: Schema of the columns that :meth:`rows` adds to the table, with lowercase names.
    """

    GIVEN = ("image_digest", "importer_meta")

    added = StructType()

    def headers(self, files: DataFrame) -> DataFrame:
        """Rename entries in each file's ``header`` array before the columns are resolved."""
        return files

    def rows(self, df: DataFrame) -> DataFrame:
        """Transform the rows after casting. Column names are lowercase."""
        return df


@dataclass(frozen=True)
class Importer:
    """Defines how one type of job output is parsed and stored.

    Attributes:
        module: The name that a spec's ``py_module`` uses to reference this importer.
        suffix: The case-sensitive path suffix of the files to read.
        separator: The field delimiter.
        columns: Schema of the columns required in the file header.
        key_column: The merge key, which must be one of ``columns``.
        update: Whether to upsert. If false, new rows with an existing key are dropped.
        lineage_column: The table column holding the ID of the job that wrote each row.
        creates_tables: Whether to create missing tables. If false, their deliveries fail.
        processing: Optional custom transformation hooks.
    """

    module: str
    suffix: str
    separator: str
    columns: StructType
    key_column: str
    update: bool = False
    lineage_column: str = JOB_ID_COL
    creates_tables: bool = True
    processing: Processing | None = None

    def __post_init__(self):
        if self.key_column not in self.columns.names:
            raise ValueError(
                f"The key {self.key_column!r} is not one of the importer's columns"
            )
        names = [
            *self.row_schema.names,
            *({self.lineage_column.lower()} - {JOB_ID_COL}),
        ]
        conflicts = {
            name for name in names if name in RESERVED_NAMES or names.count(name) > 1
        }
        if conflicts:
            raise ValueError(
                f"Reserved or repeated column names: {', '.join(sorted(conflicts))}"
            )

    @property
    def key(self) -> str:
        """The name of the merge key in the target table."""
        return self.key_column.lower()

    @property
    def cell_schema(self) -> StructType:
        """The source schema with column names lowercased to match the target table."""
        return StructType(
            [StructField(f.name.lower(), f.dataType) for f in self.columns]
        )

    @property
    def row_schema(self) -> StructType:
        """:attr:`cell_schema` plus any columns added by ``processing``."""
        return StructType(
            [*self.cell_schema, *(self.processing.added if self.processing else ())]
        )

    @property
    def table_schema(self) -> StructType:
        """The target table schema: the key, the lineage column, then the remaining columns."""
        schema = self.row_schema
        non_key_fields = [field for field in schema if field.name != self.key]
        return StructType(
            [
                schema[self.key],
                StructField(self.lineage_column, StringType()),
                *non_key_fields,
            ]
        )

    def with_own_lineage(self, df: DataFrame) -> DataFrame:
        """Rename the job ID column to this importer's ``lineage_column``."""
        return df.withColumnRenamed(JOB_ID_COL, self.lineage_column)

    @property
    def measures(self) -> list[StructField]:
        """The table's numeric columns."""
        return [
            field
            for field in self.cell_schema
            if isinstance(field.dataType, NumericType)
        ]
