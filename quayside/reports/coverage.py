"""Check that every job input produced a result, since the tool silently skips unreadable files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from quayside.functions.text import file_stem
from quayside.operators.joins import attach, semi_join
from quayside.operators.ordered import last_per_key
from quayside.plans.intake import FILE_READ_COL, FILE_SET_COL, ImportBatch
from quayside.schemas import ARRIVAL_COLS, JOB_ID_COL, TABLE_COL


def compare_result_counts(batch: ImportBatch) -> DataFrame:
    """Compare each job's result row count with its declared input file count."""
    jobs_df = _get_latest_deliveries(
        batch, TABLE_COL, "input_file_count", "row_count"
    ).selectExpr(
        JOB_ID_COL,
        TABLE_COL,
        "input_file_count",
        "row_count AS result_rows",
        "IF(input_file_count >= 1, input_file_count - row_count, NULL) AS shortfall",
    )
    return jobs_df.selectExpr(
        "*",
        """CASE
            WHEN shortfall IS NULL THEN 'unknown'
            WHEN shortfall > 0 THEN 'skipped'
            WHEN shortfall = 0 THEN 'complete'
            ELSE 'surplus'
        END AS verdict""",
    )


def match_results_to_inputs(batch: ImportBatch, inputs: DataFrame) -> DataFrame:
    """Join each job's results to its input files by name, keeping unmatched rows on both sides."""
    file_sets_df = _get_latest_deliveries(batch, FILE_SET_COL)
    files_df = attach(
        file_sets_df,
        batch.contents.select(FILE_SET_COL, FILE_READ_COL),
        [FILE_SET_COL],
        "inner",
    )
    results_df = batch.rows_of(files_df).select(
        JOB_ID_COL, col(batch.importer.key).alias("name"), lit(True).alias("has_result")
    )
    input_counts_df = (
        semi_join(inputs, batch.sound(), [JOB_ID_COL])
        .groupBy(JOB_ID_COL, file_stem(col("input_file")).alias("name"))
        .agg(
            count_distinct("input_file").alias("inputs"),
            F.min("input_file").alias("input_file"),
        )
    )
    return results_df.join(input_counts_df, [JOB_ID_COL, "name"], "full").selectExpr(
        JOB_ID_COL,
        "name",
        "coalesce(inputs, 0) AS input_count",
        "input_file",
        """CASE
            WHEN has_result IS NULL THEN 'skipped'
            WHEN inputs IS NULL THEN 'no_input'
            WHEN inputs = 1 THEN 'linked'
            ELSE 'ambiguous'
        END AS status""",
    )


def _get_latest_deliveries(batch: ImportBatch, *columns: str) -> DataFrame:
    return last_per_key(
        batch.sound().select(JOB_ID_COL, *ARRIVAL_COLS, *columns),
        [JOB_ID_COL],
        ARRIVAL_COLS,
    )
