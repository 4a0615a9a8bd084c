"""Jobs that create, overwrite, read and compare the tenant tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from quayside.importers import QUALITY
from quayside.jobs.setup import QUALITY_TABLE, read_all_rows, loaded_warehouse
from quayside.operators.diff import Comparison
from quayside.plans.routing import dispatch_events
from quayside.reports.stored_rows import sort_by_key
from quayside.schemas import TABLE_COL, schema_of
from quayside.sources.dataset import Dataset
from quayside.sources.frames import create_local_df

_TABLE_SUMMARY_SCHEMA = schema_of(
    target_table=StringType(),
    created=BooleanType(),
    requests=LongType(),
    columns=IntegerType(),
)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing target tables for quality deliveries and return a summary of all tables."""
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    requests_df = dispatch_events(data.events, data.specs, [QUALITY]).where(
        "fault IS NULL"
    )
    request_counts = dict(requests_df.groupBy(TABLE_COL).count().collect())
    created_tables = set(warehouse.ensure(request_counts, QUALITY_TABLE))

    snapshot = warehouse.snapshot(QUALITY_TABLE)
    summary_rows = (
        {
            TABLE_COL: table_name,
            "created": table_name in created_tables,
            "requests": request_counts.get(table_name, 0),
            "columns": len(state.columns),
        }
        for table_name, state in snapshot.states.items()
    )
    return (
        create_local_df(spark, summary_rows, _TABLE_SUMMARY_SCHEMA)
        .join(snapshot.rows().groupBy(TABLE_COL).count(), TABLE_COL, "left")
        .select(
            TABLE_COL,
            "created",
            "requests",
            coalesce("count", lit(0)).alias("row_count"),
            col("columns").alias("column_count"),
        )
    )


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each table that has staged rows and return the rows of all tables."""
    data = Dataset(spark, data_dir)
    warehouse = loaded_warehouse(data)
    warehouse.overwrite(data.updates)
    return read_all_rows(warehouse)


def scan_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every table's rows sorted by name, with each row's ``position`` in its table."""
    return sort_by_key(Dataset(spark, data_dir).stored_rows, QUALITY.key)


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all row- and cell-level differences between the tenant tables and their replica."""
    return _compare_with_replica(Dataset(spark, data_dir)).differences()


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table matches its replica, to gate a migration or restore."""
    return _compare_with_replica(Dataset(spark, data_dir)).summary([TABLE_COL])


def _compare_with_replica(data: Dataset) -> Comparison:
    return Comparison(data.stored_rows, data.replica, [TABLE_COL, QUALITY.key])
