"""Reports on jobs that write the same keys and the resulting conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr

from quayside.operators.cohorts import assign_cohorts
from quayside.operators.components import connected_components
from quayside.operators.joins import attach, distinct_keys, semi_join
from quayside.operators.ordered import struct_of
from quayside.plans.intake import FILE_READ_COL, ImportBatch
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL
from quayside.sources.scratch import materialize

_FILE_KEY = [FILE_READ_COL, TABLE_COL]


def find_stale_rows(batch: ImportBatch) -> DataFrame:
    """Find keys last written by a job that completed earlier than another job with the same key.

    ``cause`` is ``redelivery`` if the older job had already written the key, else ``late_arrival``.
    """
    key = [batch.importer.key, TABLE_COL]
    deliveries = batch.sound_readings()
    rows = batch.sound_rows().select(*key, FILE_READ_COL)
    latest_per_file = deliveries.groupBy(*_FILE_KEY).agg(
        F.max(struct_of([*ARRIVAL_COLS, "completed_at", JOB_ID_COL])).alias("holder"),
        F.max(struct_of(["completed_at", JOB_ID_COL])).alias("newest"),
    )
    stale_keys = (
        attach(rows, latest_per_file, _FILE_KEY, "inner")
        .groupBy(*key)
        .agg(F.max("holder").alias("holder"), F.max("newest").alias("newest"))
        .where(
            f"holder.completed_at < newest.completed_at AND holder.{JOB_ID_COL} != newest.{JOB_ID_COL}"
        )
        .withColumn(JOB_ID_COL, col(f"holder.{JOB_ID_COL}"))
    )
    delivery_counts = deliveries.groupBy(*_FILE_KEY, JOB_ID_COL).count()
    return (
        attach(
            attach(rows, stale_keys, key, "inner"),
            delivery_counts,
            [*_FILE_KEY, JOB_ID_COL],
            "inner",
        )
        .groupBy(*key, "holder", "newest")
        .agg(expr("IF(sum(count) > 1, 'redelivery', 'late_arrival') AS cause"))
        .selectExpr(
            TABLE_COL,
            batch.importer.key,
            f"holder.{JOB_ID_COL} AS holder_job_id",
            "holder.completed_at AS holder_completed_at",
            f"newest.{JOB_ID_COL} AS newest_job_id",
            "newest.completed_at AS newest_completed_at",
            "cause",
        )
    )


def find_reused_names(batch: ImportBatch) -> DataFrame:
    """Find names used by multiple jobs for genomes whose sizes differ by more than 1%."""
    key = ["name", TABLE_COL]
    sizes = (
        batch.sound_rows()
        .select(*key, FILE_READ_COL, "genome_size")
        .where("genome_size >= 1")
    )
    size_mismatches = (
        distinct_keys(sizes, [*key, "genome_size"])
        .groupBy(*key)
        .agg(
            F.min("genome_size").alias("min_size"),
            F.max("genome_size").alias("max_size"),
            count("*").alias("sizes"),
        )
        .where("100L * (max_size - min_size) > min_size")
    )
    candidates = materialize(
        size_mismatches.join(assign_cohorts(sizes, key, FILE_READ_COL), key),
        "uneven-names",
    )
    # Names in the same files share the same jobs, so count jobs once per cohort.
    cohort_files = distinct_keys(
        attach(sizes, candidates, key, "inner"), ["cohort", *_FILE_KEY]
    )
    job_counts = (
        attach(
            distinct_keys(batch.sound_readings(), [*_FILE_KEY, JOB_ID_COL]),
            cohort_files,
            _FILE_KEY,
            "inner",
        )
        .groupBy("cohort", TABLE_COL)
        .agg(count_distinct(JOB_ID_COL).alias("jobs"))
    )
    return (
        attach(candidates, job_counts, ["cohort", TABLE_COL], "inner")
        .where("jobs > 1")
        .select(TABLE_COL, "name", "jobs", "sizes", "min_size", "max_size")
    )


def group_overlapping_jobs(batch: ImportBatch) -> DataFrame:
    """Group jobs into connected components by shared keys. No two groups write the same row.

    Edges link each job to the minimum job ID per shared file or key, avoiding pairwise edges.
    """
    nonempty_reads = semi_join(batch.sound_readings(), batch.file_rows, [FILE_READ_COL])
    edges = _link_to_min_job(nonempty_reads, _FILE_KEY).union(
        _link_to_min_job(batch.sound_rows(), [batch.importer.key, TABLE_COL])
    )
    non_root_jobs = connected_components(edges).toDF(JOB_ID_COL, "group_id")
    jobs = attach(
        distinct_keys(batch.sound(), [JOB_ID_COL]), non_root_jobs, [JOB_ID_COL]
    )
    jobs = jobs.withColumn("group_id", coalesce("group_id", JOB_ID_COL))
    return attach(
        jobs, non_root_jobs.groupBy("group_id").count(), ["group_id"]
    ).selectExpr(JOB_ID_COL, "group_id", "coalesce(count, 0) + 1 AS group_jobs")


def _link_to_min_job(df: DataFrame, join_keys: list[str]) -> DataFrame:
    job_id_bounds = df.groupBy(*join_keys).agg(
        F.min(JOB_ID_COL).alias("least"), F.max(JOB_ID_COL).alias("greatest")
    )
    return attach(
        df, job_id_bounds.where("least < greatest"), join_keys, "inner"
    ).select(JOB_ID_COL, "least")
