"""Size estimation and the limit check that guards every explicit broadcast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.functions.text import quoted

BROADCAST_LIMIT = "spark.quayside.broadcastBytes"
"""Session config key for the maximum uncompressed size, in bytes, of an explicit broadcast."""

BYTES_PER_CELL = 16
"""Upper bound on a cell's in-memory size, excluding variable-length data."""

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size. Nested values are estimated from their JSON length."""
    size_exprs = [f"{BYTES_PER_CELL * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))


def compute_total_bytes(df: DataFrame) -> int:
    """Sum :func:`estimate_row_bytes` over ``df``. Triggers a Spark job."""
    return df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and ``size_bytes`` is within the limit."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return not is_disabled and size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits. Otherwise joins will shuffle it."""
    return (
        broadcast(df) if can_broadcast(df.sparkSession, compute_total_bytes(df)) else df
    )
