"""Jobs that merge staged, typed rows into the tenant tables.

Jobs that write return all rows after the merge, with an ``outcome`` of kept, replaced or inserted.
If an ambiguous match leaves a table unchanged, its rows have the outcome refused.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from quayside.jobs.setup import read_all_rows, loaded_warehouse
from quayside.operators.matching import Condition, Keys
from quayside.operators.merge import OUTCOME, Merge
from quayside.plans.merging import merge_into_each
from quayside.reports.stored_rows import find_key_conflicts
from quayside.schemas import JOB_ID_COL, TABLE_COL
from quayside.sources.dataset import Dataset

SAME_NAME = Keys(["name"])

SAME_GENOME = Condition(
    """held.name = incoming.name
    AND 100 * abs(bigint(held.genome_size) - incoming.genome_size) <= held.genome_size""",
    target="held",
    source="incoming",
)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows whose name is not in the target table, leaving existing rows unchanged."""
    return _merged(Dataset(spark, data_dir), SAME_NAME)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on name, replacing all columns of matched rows and inserting the rest."""
    return _merged(Dataset(spark, data_dir), SAME_NAME, update=True)


def merge_on_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on name and genome size within 1%, so a reused name won't overwrite another genome."""
    return _merged(Dataset(spark, data_dir), SAME_GENOME, update=True)


def merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert twice on a null-safe name and job ID; the replay does not duplicate null-name rows."""
    return _merged(
        Dataset(spark, data_dir), Keys(["name", JOB_ID_COL], null_safe=True), times=2
    )


def merge_keep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on name and job ID, keeping every job's results and applying corrections."""
    return _merged(Dataset(spark, data_dir), Keys(["name", JOB_ID_COL]), update=True)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged names that would make an upsert fail or insert duplicates."""
    data = Dataset(spark, data_dir)
    return find_key_conflicts(data.stored_rows, data.updates, "name")


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert on name without writing, counting rows by table and effect."""
    data = Dataset(spark, data_dir)
    effects = [
        "to_insert",
        "unmatched",
        "conflicting",
        "identical",
        "restamped",
        "changed",
    ]
    return (
        Merge(data.stored_rows, data.updates, SAME_NAME)
        .preview()
        .groupBy(TABLE_COL)
        .agg(
            *(expr(f"count_if(effect = '{effect}') AS {effect}") for effect in effects)
        )
        .withColumn("would_succeed", col("conflicting") == 0)
    )


def _merged(
    data: Dataset, on: Keys | Condition, update: bool = False, times: int = 1
) -> DataFrame:
    warehouse = loaded_warehouse(data)
    first_run, *replays = (
        merge_into_each(warehouse, data.updates, on, update, create=True)
        for _ in range(times)
    )
    merged_df = first_run.outcomes()
    for replay in replays:
        merged_df = merged_df.union(
            replay.outcomes().where(col(OUTCOME.name) == "inserted")
        )
    unmerged_outcome = when(
        col(TABLE_COL).isin(first_run.refused), "refused"
    ).otherwise("kept")
    unmerged_df = read_all_rows(warehouse).where(~col(TABLE_COL).isin(first_run.merged))
    return unmerged_df.withColumn("outcome", unmerged_outcome).union(merged_df)
