"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict probabilities by vectorized, level-wise traversal. Values equal to the threshold go left."""
        tree_ids = np.arange(len(self.feature))
        n_internal = self.feature.shape[1]
        node = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.feature[tree_ids, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[tree_ids, node])
        return _sigmoid(self.bias + self.leaf[tree_ids, node - n_internal].sum(axis=1))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    n_bins: int = 64,
    learning_rate: float = 0.1,
    l2: float = 2.0,
) -> BoostedTrees:
    """Fit trees by minimizing log loss with Newton steps. With no samples, the model always predicts 0.5."""
    n_internal = 2**depth - 1
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = BoostedTrees(
        bias,
        np.zeros((trees, n_internal), np.intp),
        np.full((trees, n_internal), np.inf),
        np.zeros((trees, n_internal + 1)),
    )
    if not len(samples):
        return model
    bin_edges = np.quantile(samples, np.arange(1, n_bins) / n_bins, axis=0).T
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margin = np.full(len(samples), bias)
    sample_ids = np.arange(len(samples))
    for tree in range(trees):
        predicted = _sigmoid(margin)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        node_ids = np.zeros(len(samples), np.intp)
        for level in range(depth):
            feature, split_bin, has_gain = _find_best_splits(
                binned, node_ids, 2**level, n_bins, gradient, hessian, l2
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.feature[tree, level_nodes] = feature
            model.threshold[tree, level_nodes] = np.where(
                has_gain, bin_edges[feature, split_bin], np.inf
            )
            node_ids = 2 * node_ids + (
                has_gain[node_ids]
                & (binned[feature[node_ids], sample_ids] > split_bin[node_ids])
            )
        model.leaf[tree] = (
            -learning_rate
            * np.bincount(node_ids, gradient, n_internal + 1)
            / (np.bincount(node_ids, hessian, n_internal + 1) + l2)
        )
        margin += model.leaf[tree, node_ids]
    return model


def _find_best_splits(
    binned, node_ids, n_nodes, n_bins, gradient, hessian, l2
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: its feature, last left bin, and whether its gain is positive."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(node_ids * n_bins + col, weights, n_nodes * n_bins).reshape(
                n_nodes, n_bins
            )
            for col in binned
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    cum_grad = build_cumulative_histograms(gradient)
    cum_hess = build_cumulative_histograms(hessian)
    left_grad = cum_grad[..., :-1]
    right_grad = cum_grad[..., -1:] - cum_grad[..., :-1]
    left_hess = cum_hess[..., :-1]
    right_hess = cum_hess[..., -1:] - cum_hess[..., :-1]
    gain = (
        left_grad**2 / (left_hess + l2)
        + right_grad**2 / (right_hess + l2)
        - cum_grad[..., -1:] ** 2 / (cum_hess[..., -1:] + l2)
    )
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins - 1)
    return feature, split_bin, gain.max(axis=1) > 1e-6
