"""Read a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.importers import QUALITY
from quayside.sources.stores import TableStore

_QUALITY_ROWS_SCHEMA = schemas.prepend_table_field(QUALITY.table_schema)

TABLES: dict[str, StructType] = {
    "job_events": schemas.JOB_EVENTS,
    "stored_files": schemas.STORED_FILES,
    "file_lines": schemas.FILE_LINES,
    "job_inputs": schemas.JOB_INPUTS,
    "importer_specs": schemas.IMPORTER_SPECS,
    "image_versions": schemas.IMAGE_VERSIONS,
    "genome_quality": _QUALITY_ROWS_SCHEMA,
    "quality_updates": _QUALITY_ROWS_SCHEMA,
    "quality_replica": _QUALITY_ROWS_SCHEMA,
}


def _lazy_table(name: str) -> cached_property[DataFrame]:
    def read(dataset: Dataset) -> DataFrame:
        return dataset.spark.read.schema(TABLES[name]).parquet(
            f"{dataset.folder}/{name}.parquet"
        )

    return cached_property(read)


class Dataset:
    """Input tables, loaded lazily with their declared schemas.

    Attributes:
        events: One row per delivery of a job-completion event.
        listing: File listing of the object store.
        lines: Contents of the store's delimited files, one row per line.
        inputs: Input genome files for each job.
        specs: Mapping of images to importers.
        versions: Known image digests.
        stored_rows: Rows of the tenants' genome quality tables, labelled by target table.
        updates: Typed rows staged for merging into those tables.
        replica: A separately maintained copy of those tables.
    """

    events = _lazy_table("job_events")
    listing = _lazy_table("stored_files")
    lines = _lazy_table("file_lines")
    inputs = _lazy_table("job_inputs")
    specs = _lazy_table("importer_specs")
    versions = _lazy_table("image_versions")
    stored_rows = _lazy_table("genome_quality")
    updates = _lazy_table("quality_updates")
    replica = _lazy_table("quality_replica")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def store(self) -> TableStore:
        """A view of the object store backed by ``listing`` and ``lines``."""
        return TableStore(self.listing, self.lines)
