"""The file schema of job-completion events and their conversion to deliveries with IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct, to_json, xxhash64
from pyspark.sql.types import StringType, StructType

from quayside.schemas import JOB_ID_COL, JOB_EVENTS, schema_of

EVENT_FILE_SCHEMA = StructType(
    [*JOB_EVENTS, *schema_of(id=StringType(), _corrupt_record=StringType())]
)
"""The schema of raw event files. The job ID may be given as ``job_id`` or ``id``."""


def to_deliveries(events: DataFrame) -> DataFrame:
    """Fill in missing delivery fields in ``events``, a batch or stream read directly from files.

    ``delivered_at`` defaults to the file's modification time. ``delivery_id`` defaults to a
    deterministic hash of the file path and event content, so the order of such events within
    a file is stable but arbitrary.

    Malformed JSON lines are preserved in ``unparsed``. They have no image, so they are later
    quarantined with the other events that match no importer and do not fail the import.
    """
    fallback_id = xxhash64(
        "_metadata.file_path", to_json(struct(*EVENT_FILE_SCHEMA.names))
    )
    coalesced_cols = {
        "delivery_id": coalesce("delivery_id", fallback_id),
        "delivered_at": coalesce("delivered_at", "_metadata.file_modification_time"),
        JOB_ID_COL: coalesce(JOB_ID_COL, "id"),
    }
    return events.withColumns(coalesced_cols).selectExpr(
        *JOB_EVENTS.names, "_corrupt_record AS unparsed"
    )
