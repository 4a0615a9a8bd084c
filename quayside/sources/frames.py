"""Small DataFrames of control data, built without starting Python workers."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS array<struct<{schema.toDDL()}>>))"
    ).limit(0)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame with one row per record. Missing fields become null."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return (
        spark.createDataFrame(table, schema)
        if len(table)
        else create_empty_df(spark, schema)
    )
