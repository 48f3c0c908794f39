"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the node's threshold, which is infinite for unsplit nodes.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over samples and trees, level by level."""
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return sigmoid(
            self.prior + self.leaves[tree_idx, node_idx - n_internal].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    lr: float = 0.15,
    penalty: float = 1.0,
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no training samples, it always predicts 0.5."""
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_internal = 2**depth - 1
    features = np.zeros((n_trees, n_internal), np.intp)
    thresholds = np.zeros((n_trees, n_internal))
    leaves = np.zeros((n_trees, n_internal + 1))

    margins = np.full(len(samples), prior)
    for tree_idx in range(n_trees):
        predicted = sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        node_idx = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, node_idx, n_nodes, residuals, hessians, penalty
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree_idx, level], thresholds[tree_idx, level] = (
                feature,
                edges[feature, split_bin],
            )
            node_idx = 2 * node_idx + (
                bins[feature[node_idx], np.arange(len(samples))] > split_bin[node_idx]
            )
        leaf_resid, leaf_hess = (
            np.bincount(node_idx, values, n_internal + 1)
            for values in (residuals, hessians)
        )
        leaves[tree_idx] = lr * leaf_resid / (leaf_hess + penalty)
        margins += leaves[tree_idx, node_idx]
    return Forest(features, thresholds, leaves, prior)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges that split the distinct values evenly. Edges are midpoints, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1))
        .round()
        .astype(int)
    ]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    hist_indices = bins + node_idx * _BINS

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
            for indices in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_resid = build_cumulative_histograms(residuals)
    left_hess = build_cumulative_histograms(hessians)
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    scores = (
        left_resid**2 / (left_hess + penalty) + right_resid**2 / (right_hess + penalty)
    ).reshape(n_nodes, -1)
    # The last candidate sends every sample left, so it represents no split.
    best = np.where(
        scores.max(axis=1) > scores[:, -1] + 1e-9,
        scores.argmax(axis=1),
        scores.shape[1] - 1,
    )
    return np.divmod(best, _BINS)
