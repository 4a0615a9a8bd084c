"""Exception types that callers may want to handle separately."""

from collections.abc import Iterable, Mapping


class DeliveryError(ValueError):
    """A job's output cannot be imported. ``fault`` is the status recorded in the import log."""

    def __init__(self, fault: str, message: str):
        super().__init__(message)
        self.fault = fault


class SchemaMismatchError(ValueError):
    """Two datasets that must share a schema have different columns."""


class AmbiguousMergeError(ValueError):
    """An upsert is ambiguous because multiple source rows match the same target row."""

    def __init__(self, table: str):
        super().__init__(
            f"Several source rows match one row of {table}; it was left unchanged"
        )
        self.table = table


class NoSuchTableError(LookupError):
    """A merge targeted missing ``tables`` with table creation disabled. Nothing was written."""

    def __init__(self, tables: Iterable[str]):
        self.tables = sorted(tables)
        super().__init__(f"No such table: {', '.join(self.tables)}")


class ConcurrentWriteError(RuntimeError):
    """``tables`` were not written because another writer may have modified them since the read.

    ``written`` maps each table that the same write did update to its directory.
    """

    def __init__(self, tables: Iterable[str], written: Mapping[str, str]):
        self.tables = sorted(tables)
        self.written = written
        super().__init__(f"Changed by another writer: {', '.join(self.tables)}")
