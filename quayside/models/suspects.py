"""Flag report rows that pass type checks but are anomalous, such as those with swapped values.

The model stores the normal range of each metric and of a few ratios that hold for any real
assembly. A row's anomaly score measures how far it falls outside those ranges.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from quayside.functions.numbers import is_finite
from quayside.importers import QUALITY

ANOMALY_THRESHOLD = 0.7

# asinh is a log-like transform that also accepts zero and negative values. The ratios are computed
# in log space and are null unless all their inputs are positive.
FEATURES = {
    **{field.name: f"asinh({field.name})" for field in QUALITY.measures},
    "genes_to_coding_bases": (
        "ln(total_coding_sequences) + ln(average_gene_length)"
        " - ln(genome_size) - ln(coding_density)"
    ),
    "longest_contig_to_n50": "ln(max_contig_length) - ln(contig_n50)",
    "size_to_longest_contig": "ln(genome_size) - ln(max_contig_length)",
    "contigs_to_size": "ln(total_contigs) + ln(contig_n50) - ln(genome_size)",
}

_NON_FINITE_DISTANCE = 100.0


class FeatureRange(NamedTuple):
    """The lower bound, median and upper bound of a feature's normal range."""

    low: float
    median: float
    high: float

    def distance(self, value: Column) -> Column:
        """Return the distance outside the range, scaled by that side's median-to-bound width."""
        min_width = max(0.05 * (self.high - self.low), 0.01)
        below = (self.low - value) / max(self.median - self.low, min_width)
        above = (value - self.high) / max(self.high - self.median, min_width)
        return least(greatest(below, above, lit(0.0)), lit(_NON_FINITE_DISTANCE))


@dataclass(frozen=True)
class BaselineProfile:
    """The normal range of each feature present in the training data."""

    ranges: Mapping[str, FeatureRange]

    @classmethod
    def fit(cls, df: DataFrame, tail_fraction: float = 0.01) -> BaselineProfile:
        """Fit feature ranges in one pass, tolerating up to ``tail_fraction`` outliers per tail."""
        features = {name: expr(sql) for name, sql in FEATURES.items()}
        probabilities = lit([tail_fraction, 0.5, 1 - tail_fraction])
        quantiles = df.agg(
            *(
                percentile_approx(when(is_finite(value), value), probabilities).alias(
                    name
                )
                for name, value in features.items()
            )
        ).first()
        return cls(
            {
                name: FeatureRange(*values)
                for name, values in quantiles.asDict().items()
                if values
            }
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, a ``suspect`` flag and ``evidence`` listing a suspect's outlier features.

        The score is the L2 norm of the feature distances, since a swap corrupts two values at once.
        """
        distances = {
            f"_{name}": feature_range.distance(expr(FEATURES[name]))
            for name, feature_range in self.ranges.items()
        }
        sum_squares_sql = " + ".join(
            ["0D", *(f"{name} * {name}" for name in distances)]
        )
        structs_sql = ", ".join(
            f"struct(_{name} AS distance, '{name}' AS feature)" for name in self.ranges
        )
        outliers_sql = f"filter(array({structs_sql}), oddity -> oddity.distance > 0)"
        evidence_sql = (
            f"array_join(sort_array({outliers_sql}, false).feature, ',')"
            if structs_sql
            else "''"
        )
        return (
            df.withColumns(distances)
            .withColumn("score", expr(f"sqrt({sum_squares_sql})"))
            .withColumn("suspect", col("score") > ANOMALY_THRESHOLD)
            .withColumn("evidence", when(col("suspect"), expr(evidence_sql)))
            .drop(*distances)
        )
