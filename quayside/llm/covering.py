"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
remaining third, following Cohen, "Fast Effective Rule Induction" (ICML 1995).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column


@dataclass(frozen=True)
class Threshold:
    """The predicate ``statistic > value`` if ``above``, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, features: pd.DataFrame | Column) -> pd.Series | Column:
        """Evaluate the predicate on a pandas DataFrame or a Spark struct column."""
        feature = features[self.statistic]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds. Its string representation is valid Spark SQL."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: pd.DataFrame | Column) -> pd.Series | Column:
        """Return whether each row satisfies all thresholds."""
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class SequentialCovering:
    """A sequential covering rule learner.

    Attributes:
        min_precision: Minimum precision of a rule on the pruning set.
        min_support: Minimum number of positive examples that a rule must cover.
    """

    max_rules: int = 24
    max_thresholds: int = 4
    min_precision: float = 0.7
    min_support: int = 3

    def learn(self, examples: pd.DataFrame, is_target: pd.Series) -> list[Rule]:
        """Learn rules that cover the positive examples. The input must be in random order."""
        rules: list[Rule] = []
        while len(rules) < self.max_rules and (
            rule := self._next_rule(examples, is_target)
        ):
            rules.append(rule)
            uncovered = ~rule.holds(examples)
            examples = examples[uncovered]
            is_target = is_target[uncovered]
        return rules

    def _next_rule(self, examples: pd.DataFrame, is_target: pd.Series) -> Rule | None:
        """Return the first acceptable rule, trying three stratified folds as the pruning set."""
        folds = is_target.groupby(is_target).cumcount() % 3
        for fold in range(3):
            held_out = folds == fold
            thresholds = self._grow(examples[~held_out], is_target[~held_out])
            if not thresholds:
                continue
            rule = _prune(thresholds, examples[held_out], is_target[held_out])
            covered = rule.holds(examples)
            precision = is_target[covered & held_out].mean()
            if (
                precision >= self.min_precision
                and is_target[covered].sum() >= self.min_support
            ):
                return rule
        return None

    def _grow(self, examples: pd.DataFrame, is_target: pd.Series) -> list[Threshold]:
        thresholds: list[Threshold] = []
        while len(thresholds) < self.max_thresholds and is_target.nunique() == 2:
            splits = [
                split
                for name in examples
                for split in _best_thresholds(examples[name], is_target.to_numpy())
            ]
            gain, threshold = max(splits, key=lambda split: split[0], default=(0, None))
            if gain <= 0:
                break
            thresholds.append(threshold)
            covered = threshold.holds(examples)
            examples, is_target = examples[covered], is_target[covered]
        return thresholds


def _best_thresholds(
    feature: pd.Series, is_target: np.ndarray
) -> list[tuple[float, Threshold]]:
    """Return the highest FOIL information gain and its threshold for each direction."""
    values, ranks = np.unique(feature.to_numpy(), return_inverse=True)
    if len(values) < 2:
        return []
    rows_below = np.bincount(ranks).cumsum()[:-1]
    targets_below = np.bincount(ranks, is_target).cumsum()[:-1]
    counts_by_direction = {
        False: (targets_below, rows_below),
        True: (is_target.sum() - targets_below, len(ranks) - rows_below),
    }
    best = []
    for above, (n_targets, n_rows) in counts_by_direction.items():
        gains = n_targets * np.log2(
            np.maximum(n_targets, 1) / n_rows / is_target.mean()
        )
        best_idx = gains.argmax()
        value = _simplest_number_between(values[best_idx], values[best_idx + 1])
        best.append((gains[best_idx], Threshold(feature.name, above, value)))
    return best


def _simplest_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune(
    thresholds: Sequence[Threshold], examples: pd.DataFrame, is_target: pd.Series
) -> Rule:
    """Keep the best-scoring prefix of thresholds. A false positive costs two false negatives."""

    def score(rule: Rule) -> int:
        covered_labels = is_target[rule.holds(examples)]
        return covered_labels.sum() - 2 * (~covered_labels).sum()

    best = max(
        (Rule(tuple(thresholds[: i + 1])) for i in range(len(thresholds))), key=score
    )
    tightest = {
        (threshold.statistic, threshold.above): threshold
        for threshold in best.thresholds
    }
    return Rule(tuple(tightest.values()))
