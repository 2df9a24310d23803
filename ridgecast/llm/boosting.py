"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in level order, so the children of node ``i`` are ``2i + 1`` and
``2i + 2``. Scoring then takes one array lookup per level, vectorised over all rows and trees.
"""

from dataclasses import dataclass

import numpy as np

from ridgecast.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training the trees."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble with one array row per tree. Values above a node's threshold go right; unsplit nodes use infinity."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of ``feature_matrix``."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(feature_matrix), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                feature_matrix, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return sigmoid(
            self.prior + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between observed values, placed at quantiles and in the widest gaps."""
    unique_values = np.unique(column)
    edges = np.full(n_bins, np.inf)
    if len(unique_values) > 1:
        quantiles = np.linspace(0, 1, n_bins - n_bins // 4 - 1)
        quantile_indices = np.searchsorted(
            unique_values, np.quantile(column, quantiles, method="lower")
        )
        gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[: n_bins // 4]
        lower_indices = np.union1d(
            np.minimum(quantile_indices, len(unique_values) - 2), gap_indices
        )
        edges[: len(lower_indices)] = (
            unique_values[lower_indices] + unique_values[lower_indices + 1]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    row_stats: list[np.ndarray | None],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left bin for one level. ``row_stats`` are gradient, hessian and count."""
    shape = (n_nodes, binned.shape[1], params.bins)
    bin_ids = [nodes * params.bins + column for column in binned.T]
    histograms = np.array(
        [
            [np.bincount(ids, weights, n_nodes * params.bins) for ids in bin_ids]
            for weights in row_stats
        ]
    )
    left = histograms.reshape(3, shape[1], n_nodes, -1).swapaxes(1, 2).cumsum(axis=3)
    total = left[..., -1:]

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.l2)

    is_valid = np.minimum(left[2], (total - left)[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(total - left) - leaf_score(total), 0
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, params.bins - 1)


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit the ensemble with Newton steps on the log loss. With no training rows, it always predicts 0.5."""
    edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in feature_matrix.T]
    )
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, feature_matrix.T)
        ]
    ).T
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), prior)
    row_indices = np.arange(len(labels))
    features, thresholds, leaves = [], [], []
    for _ in range(params.trees):
        probabilities = sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, 2**level, [gradients, hessians, None], params
            )
            nodes = 2 * nodes + (
                binned[row_indices, split_features[nodes]] > split_bins[nodes]
            )
            features.append(split_features)
            thresholds.append(edges[split_features, split_bins])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**params.depth)
            for weights in (gradients, hessians)
        )
        leaves.append(params.learning_rate * gradient_sums / (hessian_sums + params.l2))
        margins += leaves[-1][nodes]
    tree_arrays = (
        np.concatenate(parts).reshape(params.trees, -1)
        for parts in (features, thresholds, leaves)
    )
    return BoostedTrees(prior, *tree_arrays)
