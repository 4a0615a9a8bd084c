"""Jobs that compute summaries, estimates and models from genome tables and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.importers import QUALITY, TAXONOMY
from quayside.jobs.setup import screened
from quayside.models.gene_counts import GENE_COUNT_COL, with_gene_estimates
from quayside.models.suspects import BaselineProfile
from quayside.plans.policies import Policy
from quayside.reports import genomes, sketches, stored_rows
from quayside.reports.files import filter_importer_files
from quayside.schemas import JOB_ID_COL, TABLE_COL
from quayside.sources.dataset import Dataset
from quayside.sources.delimited import DelimitedFiles
from quayside.threads import run_concurrently

_MEASURES = [field.name for field in QUALITY.measures]


def quality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's genomes by quality tier: high, medium, low or unknown."""
    return genomes.summarize_quality_tiers(Dataset(spark, data_dir).stored_rows)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of every table to detect bad loads."""
    return stored_rows.profile_columns(Dataset(spark, data_dir).stored_rows, _MEASURES)


def same_genome_other_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genomes duplicated under different names in a table, which a merge cannot detect."""
    return genomes.find_duplicate_assemblies(Dataset(spark, data_dir).stored_rows)


def best_genome_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quality results with taxonomy calls, and pick each tenant's best genome per species."""
    data = Dataset(spark, data_dir)
    by_tenant = Policy(apart=["namespace_prefix"])
    quality, taxonomy = run_concurrently(
        spark,
        partial(screened, data, QUALITY, by_tenant, ["completeness", "contamination"]),
        partial(screened, data, TAXONOMY, by_tenant, ["species"]),
    )
    return genomes.select_best_per_species(quality.sound_rows(), taxonomy.sound_rows())


def version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of tool versions on the genomes that both assessed."""
    by_version = Policy(apart=["image_digest"])
    columns = ["genome_size", "completeness", "contamination"]
    intake = screened(Dataset(spark, data_dir), QUALITY, by_version, columns)
    return genomes.compare_versions(intake.sound_rows())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of every numeric column in each table."""
    return sketches.estimate_column_quantiles(
        Dataset(spark, data_dir).stored_rows, _MEASURES
    )


def approx_distinct_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct genome name counts per tenant, monthly and overall, to plan capacity."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_distinct_names(
        data.events, filter_importer_files(data.lines, QUALITY), QUALITY
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that occur in more than 0.1% of report rows and are unsafe as merge keys."""
    lines = filter_importer_files(Dataset(spark, data_dir).lines, QUALITY)
    names = DelimitedFiles(lines, QUALITY.separator).rows([QUALITY.key_column])
    return sketches.find_frequent_values(names, QUALITY.key)


def estimate_lost_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored genome's coding sequence count from its other numeric columns."""
    estimates = with_gene_estimates(Dataset(spark, data_dir).stored_rows)
    return estimates.select(
        *stored_rows.ROW_ID_COLS, GENE_COUNT_COL, "role", "estimate"
    )


def score_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline on the stored rows, and score every row of the valid reports for anomalies.

    Returns one row per table, file and line, with the last job that delivered it, its ``score`` and
    a ``suspect`` flag. For flagged rows, ``evidence`` lists the outlier features, worst first.
    """
    data = Dataset(spark, data_dir)
    intake, baseline = run_concurrently(
        spark,
        partial(screened, data, columns=["file", "line_no", *_MEASURES]),
        partial(BaselineProfile.fit, data.stored_rows),
    )
    return baseline.score(intake.sound_rows()).select(
        TABLE_COL, "file", "line_no", "name", JOB_ID_COL, "score", "suspect", "evidence"
    )
