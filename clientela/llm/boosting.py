"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, and node ``n`` has children ``2n + 1`` and ``2n + 2``. This lets NumPy
vectorise traversal across all rows and trees, one level at a time.
"""

from typing import NamedTuple

import numpy as np

NUM_BINS = 64
LEARNING_RATE = 0.2
L2_PENALTY = 1.0


class GradientBoostedTrees(NamedTuple):
    """A tree ensemble. A row takes the right branch if its feature value exceeds the threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> GradientBoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no samples, always predict 0.5."""
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_splits = 2**depth - 1
    sample_indices = np.arange(len(labels))
    model = GradientBoostedTrees(
        bias,
        np.zeros((n_trees, n_splits), np.intp),
        np.full((n_trees, n_splits), np.inf),
        np.zeros((n_trees, n_splits + 1)),
    )
    log_odds = np.full(len(labels), bias)
    for tree in range(n_trees):
        predicted = sigmoid(log_odds)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(depth):
            features, bins = _find_best_splits(
                binned, nodes, width, residuals, hessians
            )
            level = slice(width - 1, 2 * width - 1)
            model.features[tree, level] = features
            model.thresholds[tree, level] = [
                bin_edges[f][b] for f, b in zip(features, bins)
            ]
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, n_splits + 1) for values in (residuals, hessians)
        )
        model.leaves[tree] = LEARNING_RATE * residual_sum / (hessian_sum + L2_PENALTY)
        log_odds += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` upper bin edges: midpoints of adjacent values, padded with infinity.

    Most edges are at quantiles. The rest are in the widest gaps, where classes tend to separate.
    """
    unique_values, counts = np.unique(values, return_counts=True)
    n_gaps = NUM_BINS // 8
    ranks = np.linspace(0, len(values), NUM_BINS - n_gaps + 1)[1:-1]
    widest_gaps = np.argsort(np.diff(unique_values), kind="stable")[-n_gaps:]
    lower_indices = np.union1d(np.searchsorted(np.cumsum(counts), ranks), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(unique_values) - 1]
    midpoints = (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2
    return np.append(midpoints, np.full(NUM_BINS - len(midpoints), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * NUM_BINS + bins, values, width * NUM_BINS)
            for bins in binned
        ]
        return (
            np.reshape(histograms, (-1, width, NUM_BINS)).swapaxes(0, 1).cumsum(axis=2)
        )

    residual_sum = cumulative_histograms(residuals)
    hessian_sum = cumulative_histograms(hessians)
    left_gain = residual_sum**2 / (hessian_sum + L2_PENALTY)
    right_gain = (residual_sum[..., -1:] - residual_sum) ** 2 / (
        hessian_sum[..., -1:] - hessian_sum + L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(width, -1).argmax(axis=1), NUM_BINS
    )
