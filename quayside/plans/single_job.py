"""The entry point for an event processor: import the output of one finished job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType

from quayside.errors import DeliveryError
from quayside.functions.text import check_table_name
from quayside.importers import QUALITY, TABLE_SETTING, Importer
from quayside.operators.conform import stamp_job
from quayside.operators.matching import Keys
from quayside.plans.importing import find_target_faults
from quayside.plans.intake import validate_deliveries
from quayside.plans.merging import merge_into
from quayside.plans.policies import Policy
from quayside.schemas import IMPORTER_SPECS, JOB_ID_COL, TABLE_COL, schema_of
from quayside.sources.frames import create_local_df
from quayside.sources.scratch import scratch_scope
from quayside.sources.stores import FileStore, FolderStore
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REQUEST_SCHEMA = schema_of(
    delivery_id=LongType(),
    job_id=StringType(),
    target_table=StringType(),
    files=ArrayType(StringType()),
    image_digest=StringType(),
    importer_meta=IMPORTER_SPECS["importer_meta"].dataType,
    fault=StringType(),
)

_FAULT_MESSAGES = {
    "missing_file": "one of its files is not in the store",
    "unreadable_file": "one of its files has a name that Spark cannot read",
    "mixed_headers": "its files have different headers",
    "missing_columns": "its files lack the columns {lacking}",
    "bad_names": "a {key} in its files is empty or comes twice",
}


def run_import(
    get_spark: Callable[[], SparkSession],
    event: Mapping[str, Any],
    metadata: Mapping[str, Any] | None,
    *,
    importer: Importer = QUALITY,
    store: FileStore | None = None,
    warehouse: Warehouse | None = None,
    keep_history: bool = False,
) -> str:
    """Merge one job's files into its tenant's table, and return that table's name.

    Args:
        get_spark: Returns the Spark session. Not called if the event itself is invalid.
        event: The job's ``id`` (or ``job_id``), ``outputs`` and ``namespace_prefix``.
            An optional ``image_digest`` is passed through to importer-specific processing.
        metadata: Metadata from the importer's spec, which names the target table.
        importer: Defines which files to read and how. Other manifest files are never opened.
        store: The file store. Defaults to S3, using the first segment of each path as the bucket.
        warehouse: The target warehouse. Defaults to the session's catalog and warehouse directory.
        keep_history: Keep the rows that other jobs wrote for the same keys.

    Raises:
        DeliveryError: The job cannot be imported. No rows are modified, and if the event itself
            is invalid, nothing is created either.
    """
    job_id = event["id"] if "id" in event else event[JOB_ID_COL]
    files = _get_event_files(event, importer)
    table = _target(event, metadata or {})
    log.info("Importing %d files of job %s into %s", len(files), job_id, table)

    spark = get_spark()
    warehouse = warehouse or Warehouse(spark)
    policy = Policy(
        precedence=["delivery_id"], apart=[JOB_ID_COL] if keep_history else []
    )
    if fault := find_target_faults([table], importer, policy, warehouse).get(table):
        raise DeliveryError(
            fault, f"Job {job_id} was not imported into {table}: {fault}"
        )
    warehouse.ensure([table], importer.table_schema)
    delivery = {
        "delivery_id": 0,
        JOB_ID_COL: job_id,
        TABLE_COL: table,
        "files": files,
        "image_digest": event.get("image_digest"),
        "importer_meta": [
            (key, str(value)) for key, value in metadata.items() if value is not None
        ],
    }
    request_df = create_local_df(spark, [delivery], _REQUEST_SCHEMA)
    with scratch_scope():
        batch = validate_deliveries(
            request_df, store or FolderStore(), importer, policy
        )
        fault, missing_cols = batch.deliveries.select("fault", "lacking").first()
        if fault:
            reason = _FAULT_MESSAGES[fault].format(
                lacking=", ".join(missing_cols), key=importer.key_column
            )
            raise DeliveryError(fault, f"Job {job_id} was not imported: {reason}")
        merge_keys = Keys(policy.keys(importer), unique_source=True)
        source_df = importer.with_own_lineage(stamp_job(batch.file_rows, job_id))
        merge_into(
            warehouse,
            table,
            source_df.to(importer.table_schema),
            merge_keys,
            importer.update,
        )
    return table


def _get_event_files(event: Mapping[str, Any], importer: Importer) -> list[str]:
    paths = {entry.get("file") for entry in event.get("outputs") or () if entry}
    files = sorted(path for path in paths if path and path.endswith(importer.suffix))
    if not files:
        raise DeliveryError(
            "no_files", f"The job lists no file ending in {importer.suffix}"
        )
    return files


def _target(event: Mapping[str, Any], metadata: Mapping[str, Any]) -> str:
    table_setting = metadata.get(TABLE_SETTING)
    prefix = event.get("namespace_prefix")
    if not table_setting:
        raise DeliveryError(
            "no_table", f"The importer's metadata does not set {TABLE_SETTING!r}"
        )
    if not prefix:
        raise DeliveryError("bad_target", "The event has no namespace prefix")
    try:
        return check_table_name(prefix + table_setting)
    except ValueError as error:
        raise DeliveryError("bad_target", str(error)) from error
