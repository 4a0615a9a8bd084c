"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quayside.llm.batches import apply_text_udf
from quayside.llm.boosting import BoostedTrees, Boosting
from quayside.llm.memory import release_freed_memory
from quayside.llm.text_statistics import (
    feature_matrix,
    labelled_statistics,
    compute_batch_statistics,
)

QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A quality model of a few kilobytes, applied row by row without a shuffle.

    The score depends only on the text, so duplicate rows get the same score and other columns are
    ignored. A null text is scored as an empty string.
    """

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        boosting: Boosting = Boosting(),
    ) -> QualityClassifier:
        """Train on at most ``max_examples`` documents, collecting only their statistics.

        ``labels`` has a ``doc_id`` and a ``label`` that is 1 for good and 0 for bad. If there are
        no usable labels, every score is 0.5, so nothing is rejected at the default threshold.
        """
        sample = labelled_statistics(documents, labels, max_examples).toArrow()
        trees = boosting.fit(feature_matrix(sample), sample["label"].to_numpy())
        del sample
        release_freed_memory()
        return cls(trees)

    def score(self, text: Column | str = "text") -> Column:
        """Return the predicted probability that the text is of good quality."""
        return apply_text_udf(self._score_batch, "double", text)

    def keep_good(
        self, documents: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving the schema unchanged."""
        return documents.where(self.score() >= min_score)

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.trees.predict(feature_matrix(compute_batch_statistics(texts)))
        )
