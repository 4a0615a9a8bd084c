"""Export tables as delimited UTF-8 files with headers, in a format that round-trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.schemas import TABLE_COL
from quayside.sources.folders import escape_glob

# Quotes are doubled, lines end in LF, null is an empty field and nothing is trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str, separator: str = "\t") -> None:
    """Write ``df`` to the new directory ``path``, partitioned by the table column if present."""
    partition_cols = [TABLE_COL] if TABLE_COL in df.columns else []
    # Multiline CSV files are not splittable on read, so rebalance to even out file sizes.
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.options(sep=separator, **_CSV_OPTIONS).csv(path)


def read_export(
    spark: SparkSession, path: str, schema: StructType, separator: str = "\t"
) -> DataFrame:
    """Read an export using ``schema``. Values round-trip, except that empty strings become null."""
    reader = spark.read.schema(schema).options(sep=separator, **_CSV_OPTIONS)
    return reader.csv(escape_glob(path), multiLine=True, mode="FAILFAST").select(
        *schema.names
    )
