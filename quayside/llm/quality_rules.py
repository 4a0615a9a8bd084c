"""Reject low-quality documents with two fixed rules, then an interpretable learned rule list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from quayside.llm.covering import SequentialCovering, Rule
from quayside.llm.text_statistics import FEATURES, labelled_statistics, statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BASE_RULE = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


def fails_base_rule(stats: Column) -> Column:
    """Return whether the statistics indicate a text that is too short or too repetitive."""
    n_words = stats["n_words"]
    n_repeat_words = stats["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


@dataclass(frozen=True)
class QualityRules:
    """A decision list of document rejection rules. ``str()`` renders them in readable form."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        covering: SequentialCovering = SequentialCovering(),
    ) -> QualityRules:
        """Learn rejection rules from the documents that pass the base rule.

        ``labels`` has a ``doc_id`` and a ``label`` that is 1 for good and 0 for bad. The statistics
        of at most ``max_examples`` documents are collected to the driver. No rules are learned
        unless the sample contains both classes.
        """
        sample = labelled_statistics(documents, labels, max_examples)
        examples = sample.where(~fails_base_rule(struct("*"))).toArrow().to_pandas()
        return cls(
            tuple(covering.learn(examples[list(FEATURES)], examples["label"] == 0))
        )

    def reason(self, stats: Column) -> Column:
        """Build a ``CASE`` over a statistics struct that gives the first matching rule, or null."""
        case_expr = when(fails_base_rule(stats), BASE_RULE)
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(stats), str(rule))
        return case_expr

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add the ``statistics``, ``base_failed``, ``rejected_by`` and ``kept`` columns.

        Existing columns with those names are replaced. Each row is evaluated on its text alone,
        without a shuffle. A null or empty text has no words, so it fails the base rule.
        """
        stats = col("statistics")
        reason = self.reason(stats)
        return documents.withColumn("statistics", statistics()).withColumns(
            {
                "base_failed": fails_base_rule(stats),
                "rejected_by": reason,
                "kept": reason.isNull(),
            }
        )

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {rule}" for rule in (BASE_RULE, *self.rules)), "else keep"]
        )
