"""Predict a genome's number of coding sequences to suggest imputations for missing values.

The count is approximately a product of powers of genome size, coding density and gene length, so
the model is linear in log space. Both the predictors and the target can contain extreme outliers.
The fit therefore starts from the median residual, and each least-squares pass uses only the
inliers of the current fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from quayside.functions.numbers import is_finite

PREDICTORS = ("genome_size", "coding_density", "average_gene_length")
GENE_COUNT_COL = "total_coding_sequences"

_FIT_PASSES = 2
_OUTLIER_IQR_MULTIPLIER = 3
_HOLDOUT_MODULUS = 5
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class GeneCountModel:
    """Log-log regression: ``log(genes) = intercept + dot(exponents, log(predictors))``.

    The defaults divide the number of coding bases by gene length, at three bases per amino acid.
    """

    exponents: tuple[float, ...] = (1.0, 1.0, -1.0)
    intercept: float = -math.log(3)

    @classmethod
    def fit(cls, df: DataFrame) -> GeneCountModel:
        """Fit the model. All predictors and gene counts must be finite and positive."""
        model = cls()
        for _ in range(_FIT_PASSES):
            residual = log(GENE_COUNT_COL) - model._log_estimate()
            quartiles = df.agg(percentile_approx(residual, [0.25, 0.5, 0.75])).first()[
                0
            ]
            if quartiles is None:
                break
            q1, median, q3 = quartiles
            is_inlier = F.abs(residual - median) <= _OUTLIER_IQR_MULTIPLIER * (q3 - q1)
            model = model._corrected(df.where(is_inlier), residual)
        return model

    def estimate(self) -> Column:
        """Return the predicted count, which is finite and positive whenever the predictors are."""
        bound = lit(_MAX_EXPONENT)
        return exp(greatest(-bound, least(self._log_estimate(), bound)))

    def _log_estimate(self) -> Column:
        terms = (
            log(name) * exponent for name, exponent in zip(PREDICTORS, self.exponents)
        )
        return sum(terms, lit(self.intercept))

    def _corrected(self, df: DataFrame, residual: Column) -> GeneCountModel:
        """Add the residual's least-squares fit, leaving underdetermined directions unchanged."""
        log_predictors = [log(name) for name in PREDICTORS]
        variables = [*log_predictors, residual]
        means, covariances = df.agg(
            array(*map(avg, variables)),
            array(*(covar_pop(x, y) for x in log_predictors for y in variables)),
        ).first()
        cov_matrix = np.reshape(covariances, (len(log_predictors), len(variables)))
        slopes = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-9)[0]
        return replace(
            self,
            exponents=tuple((slopes + self.exponents).tolist()),
            intercept=self.intercept + means[-1] - float(slopes @ means[:-1]),
        )


def with_gene_estimates(df: DataFrame) -> DataFrame:
    """Filter to rows with valid predictors and add their split (``role``) and ``estimate``.

    Rows whose count is null or below 1 are marked ``missing``. Other rows are held out as ``test``
    if their genome size is a multiple of 5, which keeps duplicate genomes in the same split.
    """
    is_valid = reduce(
        and_, (is_finite(col(name)) & (col(name) > 0) for name in PREDICTORS)
    )
    role_sql = f"""CASE
        WHEN {GENE_COUNT_COL} IS NULL OR {GENE_COUNT_COL} < 1 THEN 'missing'
        WHEN genome_size % {_HOLDOUT_MODULUS} = 0 THEN 'test'
        ELSE 'train'
    END"""
    df = df.where(is_valid).withColumn("role", expr(role_sql))
    return df.withColumn(
        "estimate", GeneCountModel.fit(df.where("role = 'train'")).estimate()
    )
