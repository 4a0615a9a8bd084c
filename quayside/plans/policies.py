"""Deduplication policies that determine which row to keep when deliveries share a key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType, TimestampType

from quayside.importers import Importer
from quayside.operators.ordered import first_per_key, last_per_key
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL, schema_of

_STORABLE_SCHEMA = schema_of(
    completed_at=TimestampType(),
    namespace_prefix=StringType(),
    image_digest=StringType(),
    version_label=StringType(),
)


@dataclass(frozen=True)
class Policy:
    """A deduplication policy defined in terms of delivery columns.

    Attributes:
        precedence: The columns used to rank rows. The row with the highest values is kept if the
            importer upserts, and the row with the lowest if it is insert-only.
        stored: Delivery columns to append to the table's schema.
        apart: Additional key columns. Rows that differ in these are not duplicates.
        notes_arrival: Whether to record the delivery that wrote each row as row metadata, without
            changing the table's schema. If all ``precedence`` columns are then persisted, existing
            rows are included in the ranking, which makes upserts independent of import order.
    """

    precedence: Sequence[str] = ARRIVAL_COLS
    stored: Sequence[str] = ()
    apart: Sequence[str] = ()
    notes_arrival: bool = False

    @property
    def notes(self) -> Sequence[str]:
        """The delivery columns that are persisted as row metadata."""
        return ARRIVAL_COLS if self.notes_arrival else ()

    @property
    def stamp(self) -> list[str]:
        """The delivery metadata columns that must be propagated to each data row."""
        metadata_cols = [
            TABLE_COL,
            JOB_ID_COL,
            *self.apart,
            *self.stored,
            *self.notes,
            *self.precedence,
        ]
        return list(dict.fromkeys(metadata_cols))

    def stored_precedence(self, importer: Importer) -> list[str]:
        """Return the columns that rank existing rows against new ones, or ``[]`` if any is not stored."""
        all_persisted = set(self.precedence) <= {
            JOB_ID_COL,
            *self.apart,
            *self.stored,
            *self.notes,
        }
        return _to_stored_names(self.precedence if all_persisted else (), importer)

    def keys(self, importer: Importer) -> list[str]:
        """Return the key columns that identify a row within its table."""
        return _to_stored_names([importer.key, *self.apart], importer)

    def table_schema(self, importer: Importer) -> StructType:
        """Return the schema of the tables written under this policy."""
        extra_cols = [
            name
            for name in dict.fromkeys([*self.apart, *self.stored])
            if name != JOB_ID_COL
        ]
        return StructType(
            [*importer.table_schema, *(_STORABLE_SCHEMA[name] for name in extra_cols)]
        )

    def best(
        self, df: DataFrame, key_cols: Sequence[str], importer: Importer
    ) -> DataFrame:
        """Deduplicate ``df`` on ``key_cols``, keeping the best-ranked row for each key."""
        deduplicate = last_per_key if importer.update else first_per_key
        return deduplicate(df, key_cols, self.precedence)


def _to_stored_names(names: Sequence[str], importer: Importer) -> list[str]:
    return [importer.lineage_column if name == JOB_ID_COL else name for name in names]


ARRIVAL_ORDER = Policy()
"""Equivalent to merging each delivery on arrival. Imports must run in arrival order."""

ANY_IMPORT_ORDER = Policy(notes_arrival=True)
"""Same result as ``ARRIVAL_ORDER``, even if imports run out of order, repeatedly or concurrently."""

KEEP_HISTORY = Policy(apart=(JOB_ID_COL,))
"""Keep one row per job and key."""

LATEST_JOB = Policy(
    ("completed_at", JOB_ID_COL, *ARRIVAL_COLS),
    stored=("completed_at",),
    notes_arrival=True,
)
"""Keep the most recently completed job's row per key, even if an older job's event arrives late."""
