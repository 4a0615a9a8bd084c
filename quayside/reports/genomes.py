"""Genome quality and assembly reports over the imported tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, min_by, struct, when

from quayside.functions.numbers import is_finite
from quayside.operators.joins import attach, distinct_keys
from quayside.operators.ordered import first_per_key, last_per_key
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL
from quayside.sources.scratch import materialize

ASSEMBLY_MEASURES = ("genome_size", "total_contigs", "contig_n50", "max_contig_length")
CONTAMINATION_WEIGHT = 5
COMPLETENESS_SHIFT_THRESHOLD = 5


def _is_assessed() -> Column:
    return is_finite(col("completeness")) & is_finite(col("contamination"))


def summarize_quality_tiers(df: DataFrame) -> DataFrame:
    """Count each table's genomes by quality tier, with each tier's share and mean quality."""
    tier = (
        when(~_is_assessed(), "unknown")
        .when(expr("completeness > 90 AND contamination < 5"), "high")
        .when(expr("completeness >= 50 AND contamination < 10"), "medium")
        .otherwise("low")
    )
    tiers_df = (
        df.withColumn("tier", tier)
        .groupBy(TABLE_COL, "tier")
        .agg(
            count("*").alias("genomes"),
            expr(
                "avg(completeness) FILTER (WHERE tier != 'unknown') AS mean_completeness"
            ),
            expr(
                "avg(contamination) FILTER (WHERE tier != 'unknown') AS mean_contamination"
            ),
        )
    )
    share = col("genomes") / F.sum("genomes").over(Window.partitionBy(TABLE_COL))
    return tiers_df.select(
        TABLE_COL,
        "tier",
        "genomes",
        share.alias("share"),
        "mean_completeness",
        "mean_contamination",
    )


def select_best_per_species(results: DataFrame, species_calls: DataFrame) -> DataFrame:
    """Return the highest-scoring genome per tenant and species, breaking ties by ascending name.

    Both inputs are delivered rows with tenant and arrival columns. A genome's quality comes from
    its latest result, and its species from its earliest species call.
    """
    tenant_col = "namespace_prefix"
    results = results.select(
        "name", tenant_col, *ARRIVAL_COLS, JOB_ID_COL, "completeness", "contamination"
    )
    species_calls = species_calls.select("name", tenant_col, *ARRIVAL_COLS, "species")
    quality_df = last_per_key(results, ["name", tenant_col], ARRIVAL_COLS)
    species_df = first_per_key(species_calls, ["name", tenant_col], ARRIVAL_COLS).where(
        "species IS NOT NULL"
    )
    score_sql = f"double(completeness) - {CONTAMINATION_WEIGHT} * double(contamination)"
    genome = struct("name", JOB_ID_COL, "completeness", "contamination", "score")
    return (
        quality_df.where(_is_assessed())
        .join(species_df, ["name", tenant_col])
        .withColumn("score", expr(score_sql))
        .groupBy(tenant_col, "species")
        .agg(
            min_by(genome, expr("struct(-score, name)")).alias("best"),
            count("*").alias("candidates"),
        )
        .select(tenant_col, "species", "best.*", "candidates")
    )


def find_duplicate_assemblies(df: DataFrame) -> DataFrame:
    """Find assemblies stored under multiple names in a table, matching on the four size measures."""
    assembly_keys = [TABLE_COL, *ASSEMBLY_MEASURES]
    measured_df = df.where(" AND ".join(f"{name} >= 1" for name in ASSEMBLY_MEASURES))
    names_df = distinct_keys(
        measured_df.where("name IS NOT NULL"), [*assembly_keys, "name"]
    )
    duplicates_df = (
        names_df.groupBy(*assembly_keys)
        .agg(F.min("name").alias("first_name"), count("*").alias("name_count"))
        .where("name_count > 1")
    )
    return attach(names_df, duplicates_df, [*ASSEMBLY_MEASURES, TABLE_COL], "inner")


def compare_versions(df: DataFrame) -> DataFrame:
    """Compare mean results for each pair of image digests over the genomes that both assessed.

    ``df`` contains delivered rows with digest and arrival columns. Genomes are keyed by table, name
    and size, and deduplicated to one row per digest before the self-join, so the number of pairs
    per genome depends on the number of tool versions rather than on data volume.
    """
    genome_keys = ["name", "genome_size", TABLE_COL]
    has_digest_and_size = isnotnull("image_digest") & isnotnull("genome_size")
    valid_df = df.where(has_digest_and_size & _is_assessed()).select(
        *genome_keys, "image_digest", *ARRIVAL_COLS, "completeness", "contamination"
    )
    latest_df = materialize(
        last_per_key(valid_df, [*genome_keys, "image_digest"], ARRIVAL_COLS), "results"
    )
    shift_sql = "abs(double(a.completeness) - double(b.completeness))"
    return (
        latest_df.alias("a")
        .join(latest_df.alias("b"), genome_keys)
        .where("a.image_digest < b.image_digest")
        .groupBy(expr("a.image_digest AS digest_a"), expr("b.image_digest AS digest_b"))
        .agg(
            count("*").alias("genomes"),
            avg("a.completeness").alias("completeness_a"),
            avg("b.completeness").alias("completeness_b"),
            avg("a.contamination").alias("contamination_a"),
            avg("b.contamination").alias("contamination_b"),
            expr(f"count_if({shift_sql} > {COMPLETENESS_SHIFT_THRESHOLD}) AS moved"),
        )
    )
