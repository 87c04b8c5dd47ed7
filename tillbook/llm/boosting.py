"""Histogram gradient boosting with logistic loss, with the trees flattened into arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order, one per array row: node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right if its `feature` exceeds the `threshold`. Nodes that do not split have an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    prior: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is level by level, vectorized over rows and trees."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return _sigmoid(
            self.prior + self.leaf_value[trees, node - n_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.25

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit to labels between 0 and 1. With no training rows, the forest always predicts 0.5."""
        edges = np.array([self._bin_edges(column) for column in features.T])
        binned = np.array(
            [
                column_edges.searchsorted(column)
                for column_edges, column in zip(edges, features.T)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margin = np.full(len(labels), prior)
        fitted_trees = []
        for _ in range(self.trees):
            probability = _sigmoid(margin)
            gradient, hessian = probability - labels, probability * (1 - probability)
            feature, split_bin, leaf = self._grow(binned, gradient, hessian)
            grad_sum, hess_sum = (
                np.bincount(leaf, values, 1 << self.depth)
                for values in (gradient, hessian)
            )
            leaf_value = -self.learning_rate * grad_sum / (hess_sum + self.l2)
            margin += leaf_value[leaf]
            fitted_trees.append((feature, edges[feature, split_bin], leaf_value))
        return Forest(*map(np.array, zip(*fitted_trees)), prior)

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edge of each bin. Edges lie midway between observed values, and the last is infinite."""
        distinct = np.unique(values)
        midpoints = (distinct[1:] + distinct[:-1]) / 2
        if len(midpoints) >= self.bins:
            midpoints = midpoints[
                np.linspace(0, len(midpoints) - 1, self.bins - 1).round().astype(int)
            ]
        return np.concatenate([midpoints, np.full(self.bins - len(midpoints), np.inf)])

    def _grow(
        self, binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree. Return each internal node's feature and split bin (last to go left), and each row's leaf."""
        rows = np.arange(len(gradient))
        node = np.zeros(len(gradient), np.intp)
        split_features, split_bins = [], []
        for level in range(self.depth):
            gains = [
                self._gains(node * self.bins + bins, 1 << level, gradient, hessian)
                for bins in binned
            ]
            gain = np.concatenate(gains, axis=1)
            feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
            split_bin[gain.max(axis=1) <= 0] = self.bins - 1
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
            split_features.append(feature)
            split_bins.append(split_bin)
        return np.concatenate(split_features), np.concatenate(split_bins), node

    def _gains(
        self,
        histogram_index: np.ndarray,
        n_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> np.ndarray:
        """Compute the loss reduction from splitting each node after each bin, using one feature's histograms."""
        left_grad, left_hess = (
            np.bincount(histogram_index, values, n_nodes * self.bins)
            .reshape(n_nodes, self.bins)
            .cumsum(axis=1)
            for values in (gradient, hessian)
        )
        right_grad = left_grad[:, -1:] - left_grad
        right_hess = left_hess[:, -1:] - left_hess
        left_score = left_grad**2 / (left_hess + self.l2)
        gain = left_score + right_grad**2 / (right_hess + self.l2) - left_score[:, -1:]
        return np.where(
            np.minimum(left_hess, right_hess) >= self.min_leaf_weight, gain, 0
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
