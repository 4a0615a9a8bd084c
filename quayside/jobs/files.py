"""Jobs that read, validate and write delimited files."""

from pyspark.sql import DataFrame, SparkSession

from quayside.importers import QUALITY, TAXONOMY
from quayside.reports import files
from quayside.sources.dataset import Dataset
from quayside.sources.delimited import DelimitedFiles
from quayside.sources.export import read_export, write_export
from quayside.sources.scratch import new_folder


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all quality reports as strings, mapping each file's columns by its own header."""
    lines_df = files.filter_importer_files(Dataset(spark, data_dir).lines, QUALITY)
    reports = DelimitedFiles(lines_df, QUALITY.separator)
    return reports.rows(QUALITY.columns.names, count_cells=True).drop("line")


def write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tenant tables as tab-separated files and return the rows read back."""
    stored_df = Dataset(spark, data_dir).stored_rows
    export_dir = new_folder(spark, "export").uri
    write_export(stored_df, export_dir)
    return read_export(spark, export_dir, stored_df.schema)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored report's header and list its missing columns."""
    data = Dataset(spark, data_dir)
    return files.check_headers(data.listing, data.lines, QUALITY)


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source job ID to the raw rows of every report referenced by an event.

    The ID comes from the event, never from the file. Incomplete reports are included, so this job
    can be used to inspect the rows of a rejected delivery.
    """
    data = Dataset(spark, data_dir)
    return files.read_raw_rows_by_job(data.events, data.lines, QUALITY)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all complete reports to the schema and add the job ID, without dropping any rows."""
    data = Dataset(spark, data_dir)
    return files.read_typed_rows_by_job(data.events, data.lines, QUALITY)


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report values that would become null when cast, by job and metric."""
    data = Dataset(spark, data_dir)
    return files.count_cast_failures(data.events, data.lines, QUALITY)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the report headers written by each image version."""
    data = Dataset(spark, data_dir)
    return files.summarize_headers_by_version(data.events, data.lines, QUALITY)


def verify_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every manifest entry against the store to find missing or rewritten files."""
    data = Dataset(spark, data_dir)
    return files.check_manifests(data.events, data.listing)


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output files that were never imported because no event references them."""
    data = Dataset(spark, data_dir)
    suffix_by_kind = {"report": QUALITY.suffix, "call_file": TAXONOMY.suffix}
    return files.find_unlisted_files(
        data.listing, data.events, data.lines, suffix_by_kind
    )
