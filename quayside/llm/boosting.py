"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child when its feature value exceeds the node's threshold. Nodes
    that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, vectorised over samples and trees at each level."""
        n_trees, n_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.int32)
        for _ in range(n_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return logistic(
            self.prior + self.leaves[tree_ids, node_ids - n_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss on quantile-binned features.

    Attributes:
        ridge: The L2 penalty on leaf values.
        min_leaf_weight: The minimum sum of Hessians required on each side of a split.
    """

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit a model to 0/1 labels. With no training samples, it always predicts 0.5."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = np.array([self._upper_edges(column) for column in samples.T])
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        log_odds = np.full(len(labels), prior)
        trees = []
        for _ in range(self.n_trees):
            probs = logistic(log_odds)
            residuals, hessians = labels - probs, probs * (1 - probs)
            features, split_bins, leaf_ids = self._grow(bins, residuals, hessians)
            resid_sum, hess_sum = (
                np.bincount(leaf_ids, x, 2**self.depth) for x in (residuals, hessians)
            )
            leaf_values = self.learning_rate * resid_sum / (hess_sum + self.ridge)
            log_odds += leaf_values[leaf_ids]
            trees.append((features, edges[features, split_bins], leaf_values))
        return BoostedTrees(prior, *map(np.array, zip(*trees)))

    def _upper_edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges midway from each quantile to the next value, padded with inf."""
        edges = np.full(self.n_bins, np.inf)
        if len(values):
            distinct = np.append(np.unique(values), np.inf)
            probs = np.arange(1, self.n_bins) / self.n_bins
            idx = np.unique(
                np.searchsorted(distinct, np.quantile(values, probs, method="lower"))
            )
            edges[: len(idx)] = (distinct[idx] + distinct[idx + 1]) / 2
        return edges

    def _grow(
        self, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow a tree and return each node's feature and last left bin, and each sample's leaf."""
        sample_ids = np.arange(len(residuals))
        node_ids = np.zeros(len(residuals), np.int64)
        features, split_bins = [], []
        for level in range(self.depth):
            gains = [
                self._gains(node_ids, 2**level, col, residuals, hessians)
                for col in bins
            ]
            gains = np.concatenate(gains, axis=1)
            best_feature, best_bin = np.divmod(gains.argmax(axis=1), self.n_bins)
            best_bin[gains.max(axis=1) <= 0] = self.n_bins - 1
            node_ids = 2 * node_ids + (
                bins[best_feature[node_ids], sample_ids] > best_bin[node_ids]
            )
            features.append(best_feature)
            split_bins.append(best_bin)
        return np.concatenate(features), np.concatenate(split_bins), node_ids

    def _gains(
        self,
        node_ids: np.ndarray,
        n_nodes: int,
        bins: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Compute the loss reduction from splitting each node after each bin of one feature."""
        hist_idx = node_ids * self.n_bins + bins
        left_resid, left_hess = (
            np.bincount(hist_idx, x, n_nodes * self.n_bins)
            .reshape(n_nodes, -1)
            .cumsum(axis=1)
            for x in (residuals, hessians)
        )
        resid_sum = left_resid[:, -1:]
        hess_sum = left_hess[:, -1:]
        gains = (
            left_resid**2 / (left_hess + self.ridge)
            + (resid_sum - left_resid) ** 2 / (hess_sum - left_hess + self.ridge)
            - resid_sum**2 / (hess_sum + self.ridge)
        )
        return gains * (
            np.minimum(left_hess, hess_sum - left_hess) >= self.min_leaf_weight
        )
