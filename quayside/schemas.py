"""Schemas and shared column names for events, configuration and file listings."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TABLE_COL = "target_table"
"""The column identifying a row's target table in a multi-table DataFrame."""

JOB_ID_COL = "job_id"
"""The lineage column identifying the job that wrote a row."""

ARRIVAL_COLS = ("delivered_at", "delivery_id")
"""The sort columns that order deliveries by arrival."""


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def prepend_table_field(schema: StructType) -> StructType:
    """Return ``schema`` with the target table column prepended."""
    return StructType([StructField(TABLE_COL, StringType()), *schema])


def get_arrival_metadata_fields(schema: StructType) -> list[StructField]:
    """Return the metadata fields outside ``schema`` that every table rewrite must preserve.

    They record which delivery wrote each row, so that an older delivery cannot overwrite it.
    """
    columns = {name.lower() for name in schema.names}
    return [JOB_EVENTS[name] for name in ARRIVAL_COLS if name not in columns]


JOB_EVENTS = schema_of(
    delivery_id=LongType(),
    delivered_at=TimestampType(),
    job_id=StringType(),
    outputs=ArrayType(schema_of(file=StringType(), crc64nvme=StringType())),
    namespace_prefix=StringType(),
    image=StringType(),
    image_digest=StringType(),
    input_file_count=LongType(),
    output_file_count=LongType(),
    completion_time=StringType(),
)

STORED_FILES = schema_of(
    file=StringType(),
    size_bytes=LongType(),
    crc64nvme=StringType(),
    modified_at=TimestampType(),
)

FILE_LINES = schema_of(file=StringType(), line_no=LongType(), line=StringType())

JOB_INPUTS = schema_of(job_id=StringType(), input_file=StringType())

IMPORTER_SPECS = schema_of(
    spec_file=StringType(),
    name=StringType(),
    py_module=StringType(),
    image=StringType(),
    importer_meta=ArrayType(schema_of(key=StringType(), value=StringType())),
)

IMAGE_VERSIONS = schema_of(
    image_digest=StringType(),
    image=StringType(),
    version_label=StringType(),
    absent_columns=ArrayType(StringType()),
    withdrawn=BooleanType(),
)
