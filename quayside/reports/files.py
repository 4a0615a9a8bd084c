"""Audits of the headers, cell values and manifests of files in the object store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    size,
    when,
)

from quayside.functions.cells import has_content, missing_columns
from quayside.functions.manifests import listed_files
from quayside.functions.numbers import is_cast_failure
from quayside.functions.text import literal, quoted
from quayside.importers import Importer
from quayside.operators.conform import conform
from quayside.operators.joins import attach, anti_join
from quayside.plans.routing import get_job_files
from quayside.schemas import JOB_ID_COL
from quayside.sources.delimited import DelimitedFiles, read_file_headers


def filter_importer_files(files: DataFrame, importer: Importer) -> DataFrame:
    """Return the rows whose ``file`` ends with the importer's suffix."""
    return files.where(col("file").endswith(importer.suffix))


def check_headers(
    listing: DataFrame, lines: DataFrame, importer: Importer
) -> DataFrame:
    """Report the columns missing from the header of each stored file with the importer's suffix."""
    expected_cols = importer.columns.names
    headers_df = read_file_headers(
        filter_importer_files(lines, importer), importer.separator
    )
    extra_cols = F.filter("header", lambda name: ~name.isin(expected_cols))
    return (
        filter_importer_files(listing, importer)
        .join(headers_df, "file", "left")
        .withColumn("missing", missing_columns(col("header"), expected_cols))
        .select(
            "file",
            array_join("missing", ",").alias("missing_columns"),
            size("missing").alias("missing_count"),
            coalesce(array_size(extra_cols), lit(0)).alias("extra_count"),
            (size("missing") == 0).alias("passes"),
        )
    )


def read_raw_rows_by_job(
    events: DataFrame, lines: DataFrame, importer: Importer
) -> DataFrame:
    """Return each listed file's untyped rows once per job that lists it, tagged with the job ID."""
    raw_df = _read_listed_files(events, lines, importer).rows(importer.columns.names)
    return raw_df.select("file", "line_no", *importer.table_schema.names)


def read_typed_rows_by_job(
    events: DataFrame, lines: DataFrame, importer: Importer
) -> DataFrame:
    """Return each job's rows cast to the table schema, skipping files with missing columns."""
    expected_cols = importer.columns.names
    has_all_columns = size(missing_columns(col("header"), expected_cols)) == 0
    raw_df = _read_listed_files(events, lines, importer).rows(
        expected_cols, where=has_all_columns
    )
    return conform(raw_df, importer.table_schema, keep=["file", "line_no"])


def _read_listed_files(
    events: DataFrame, lines: DataFrame, importer: Importer
) -> DelimitedFiles:
    job_files_df = get_job_files(events, importer.suffix)
    return DelimitedFiles(
        filter_importer_files(lines, importer), importer.separator, job_files_df
    )


def count_cast_failures(
    events: DataFrame, lines: DataFrame, importer: Importer
) -> DataFrame:
    """Count non-null values that cast to null, per job and measure, and report the first one."""
    files = DelimitedFiles(filter_importer_files(lines, importer), importer.separator)
    check_cols, agg_exprs = [], []
    for index, field in enumerate(importer.measures):
        value = col(quoted(field.name))
        check_cols.append(value.isNotNull().alias(f"filled_{index}"))
        check_cols.append(
            when(is_cast_failure(value, field.dataType), value).alias(f"lost_{index}")
        )
        agg_exprs.append(f"""struct(
                {literal(field.name)} AS column_name,
                count_if(filled_{index}) AS filled,
                count(lost_{index}) AS lost,
                min_by(lost_{index}, nvl2(lost_{index}, line_no, NULL)) AS text
            )""")
    # Aggregate each file once, regardless of how many jobs list it.
    file_stats_df = (
        files.rows(importer.columns.names)
        .select("file", "line_no", *check_cols)
        .groupBy("file")
        .agg(expr(f"array({', '.join(agg_exprs)}) AS tallies"))
    )
    return (
        attach(get_job_files(events, importer.suffix), file_stats_df, ["file"], "inner")
        .select(JOB_ID_COL, "file", inline("tallies"))
        .groupBy(JOB_ID_COL, "column_name")
        .agg(
            F.sum("filled").alias("filled_cells"),
            F.sum("lost").alias("lost_cells"),
            expr("min_by(text, IF(lost > 0, file, NULL)) AS first_lost"),
        )
        .where("lost_cells > 0")
    )


def summarize_headers_by_version(
    events: DataFrame, lines: DataFrame, importer: Importer
) -> DataFrame:
    """Summarize each image digest's headers, their schema drift and their first and last deliveries."""
    expected_cols = importer.columns.names
    header = col("header")
    layout = (
        when(size(missing_columns(header, expected_cols)) > 0, "incomplete")
        .when(size(header) > len(expected_cols), "extended")
        .when(header == lit(expected_cols), "standard")
        .otherwise("reordered")
    )
    headers_df = read_file_headers(
        filter_importer_files(lines, importer), importer.separator
    ).select("file", layout.alias("layout"), array_join(header, "|").alias("header"))
    listed_files_df = events.withColumn("file", explode(listed_files(importer.suffix)))
    return (
        attach(listed_files_df, headers_df, ["file"], "inner")
        .groupBy("image_digest", "header", "layout")
        .agg(
            count_distinct("file").alias("files"),
            count_distinct(JOB_ID_COL).alias("jobs"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
    )


def check_manifests(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Check that each job's listed files exist in the store and match their manifest checksums."""
    manifest_df = (
        events.select(JOB_ID_COL, "delivered_at", inline("outputs"))
        .where("file IS NOT NULL")
        .groupBy(JOB_ID_COL, "file")
        .agg(
            F.min("crc64nvme").alias("least_claimed"),
            F.max("crc64nvme").alias("greatest_claimed"),
            F.min("delivered_at").alias("announced_at"),
        )
    )
    return attach(manifest_df, listing, ["file"]).selectExpr(
        JOB_ID_COL,
        "file",
        """CASE
            WHEN size_bytes IS NULL THEN 'missing'
            WHEN crc64nvme IS NULL OR least_claimed IS NULL THEN 'unverified'
            WHEN least_claimed != crc64nvme OR greatest_claimed != crc64nvme THEN 'mismatch'
            ELSE 'ok'
        END AS status""",
        "size_bytes",
        "modified_at > announced_at AS modified_after_event",
    )


def find_unlisted_files(
    listing: DataFrame, events: DataFrame, lines: DataFrame, suffixes: Mapping[str, str]
) -> DataFrame:
    """Return stored files that no manifest lists.

    ``suffixes`` maps each ``kind`` of text file to its filename suffix.
    """
    path = col("file")
    kind = coalesce(
        *(when(path.endswith(suffix), name) for name, suffix in suffixes.items())
    )
    listed_files_df = events.select(explode("outputs.file").alias("file"))
    row_counts_df = (
        lines.where(kind.isNotNull() & has_content(col("line")))
        .groupBy("file")
        .agg((count("*") - 1).alias("data_rows"))
    )
    return attach(
        anti_join(listing, listed_files_df, ["file"]), row_counts_df, ["file"]
    ).select(
        "file",
        "size_bytes",
        "modified_at",
        coalesce(kind, lit("other")).alias("kind"),
        when(kind.isNotNull(), coalesce("data_rows", lit(0))).alias("data_rows"),
    )
