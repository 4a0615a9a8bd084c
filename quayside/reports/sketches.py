"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, not raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    substring,
    when,
)

from quayside.functions.manifests import listed_files
from quayside.functions.numbers import is_finite
from quayside.functions.times import utc_date
from quayside.importers import Importer
from quayside.schemas import TABLE_COL
from quayside.sources.delimited import DelimitedFiles
from quayside.sources.scratch import materialize

# These give a 0.1% rank error for quantiles and a 0.6% standard error for distinct counts.
_QUANTILE_ACCURACY = 1000
_DISTINCT_PRECISION_BITS = 15
_MAX_SKETCHES = 1024


def estimate_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles of the finite values in each table's numeric ``columns``."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    summaries = []
    for name in columns:
        finite_value = when(is_finite(col(name)), col(name).cast("double"))
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(finite_value).alias("value_count"),
                percentile_approx(
                    finite_value, probabilities, _QUANTILE_ACCURACY
                ).alias("estimates"),
            )
        )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        df.groupBy(TABLE_COL)
        .agg(array(*summaries).alias("summaries"))
        .select(TABLE_COL, inline("summaries"))
        .select("*", explode(estimates_by_percentile).alias("percent", "estimate"))
        .select(TABLE_COL, "column_name", "percent", "value_count", "estimate")
    )


def estimate_distinct_names(
    events: DataFrame, lines: DataFrame, importer: Importer
) -> DataFrame:
    """Count delivered rows and estimate distinct names per tenant, by UTC month and ``all`` time."""
    delivery_counts = (
        events.where("namespace_prefix IS NOT NULL")
        .select(
            "namespace_prefix",
            substring(utc_date("delivered_at").cast("string"), 1, 7).alias("month"),
            explode(listed_files(importer.suffix)).alias("file"),
        )
        .groupBy("namespace_prefix", "month", "file")
        .agg(count("*").alias("times"))
    )
    monthly_sketches = (
        DelimitedFiles(lines, importer.separator, delivery_counts)
        .rows([importer.key_column])
        .where(isnotnull(importer.key))
        .groupBy("namespace_prefix", "month")
        .agg(
            F.sum("times").alias("rows"),
            hll_sketch_agg(importer.key, _DISTINCT_PRECISION_BITS).alias("names"),
        )
    )
    return (
        monthly_sketches.withColumn("period", expr("explode(array(month, 'all'))"))
        .groupBy("namespace_prefix", "period")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            hll_sketch_estimate(hll_union_agg("names")).alias("distinct_names"),
        )
    )


def find_frequent_values(df: DataFrame, column: str, share: float = 0.001) -> DataFrame:
    """Find non-null ``column`` values with a frequency above ``share`` and estimate their counts.

    Values below ``share / 2`` are never returned, and count errors are under that fraction of rows.
    """
    # A sketch with k counters has a maximum error of 3.5 / k of its rows and only omits values
    # with a frequency below twice that. Errors accumulate in proportion to each sketch's row count.
    num_counters = math.ceil(28 / share)
    sketches = materialize(
        df.where(isnotnull(column))
        .select(col(column).alias("value"), spark_partition_id().alias("origin"))
        .groupBy(pmod("origin", lit(_MAX_SKETCHES)).alias("sketch"))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(value, {num_counters}, {num_counters})").alias("top"),
        ),
        "sketches",
    )
    total_rows = sketches.agg(F.sum("rows")).first()[0] or 0
    return (
        sketches.select(inline("top"))
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("estimated_rows"))
        .where(col("estimated_rows") > 0.75 * share * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
