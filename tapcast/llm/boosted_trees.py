"""A small gradient-boosted classifier with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_BIN_EDGES = 255


class BoostingParams(NamedTuple):
    """Training hyperparameters. `rate` is the learning rate and `penalty` is the L2 regularization strength."""

    trees: int = 60
    depth: int = 3
    rate: float = 0.2
    min_leaf_rows: int = 5
    penalty: float = 1.0


class TreeEnsemble(NamedTuple):
    """All trees in one set of arrays, indexed by node. A leaf's left and right children point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability. Traversal is vectorized over rows and trees, one level per step."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.value[nodes].sum(axis=1))


def fit_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a classifier to 0/1 labels with Newton boosting.

    `constraints` holds each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    With no training rows, every predicted probability is 0.5.
    """
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    base_margin = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margins = np.full(len(labels), base_margin)
    nodes, roots = [(0, 0.0, 0, 0, base_margin)], [0]

    def grow_tree(rows: np.ndarray, depth: int, low: float, high: float) -> int:
        """Add a subtree with unscaled leaf weights clipped to [`low`, `high`], and return its root index."""
        node = len(nodes)
        value = params.rate * np.clip(
            residuals[rows].sum() / (hessians[rows].sum() + params.penalty), low, high
        )
        nodes.append((0, 0.0, node, node, value))
        split = depth and _find_best_split(
            bins[rows], residuals[rows], hessians[rows], constraints, low, high, params
        )
        if not split:
            margins[rows] += value
            return node
        feature, split_bin, mid = split
        bounds = (
            [(low, mid), (mid, high)][:: constraints[feature]]
            if constraints[feature]
            else [(low, high)] * 2
        )
        is_left = bins[rows, feature] <= split_bin
        left = grow_tree(rows[is_left], depth - 1, *bounds[0])
        right = grow_tree(rows[~is_left], depth - 1, *bounds[1])
        nodes[node] = (feature, bin_edges[feature][split_bin], left, right, 0.0)
        return node

    for _ in range(params.trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        roots.append(grow_tree(np.arange(len(labels)), params.depth, -np.inf, np.inf))
    return TreeEnsemble(np.array(roots), *map(np.array, zip(*nodes)), params.depth)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return up to `_MAX_BIN_EDGES` midpoints between adjacent distinct values, evenly spaced by rank."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _MAX_BIN_EDGES)).astype(
            int
        )
    ]


def _find_best_split(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: Sequence[int],
    low: float,
    high: float,
    params: BoostingParams,
) -> tuple[int, int, float] | None:
    """Find the highest-gain split that satisfies the monotonic constraints and the minimum leaf size.

    Return (feature, bin, midpoint of the two child weights), or None if no valid split reduces the loss.
    """
    n_features = bins.shape[1]
    flat_bins = (bins + np.arange(n_features) * (_MAX_BIN_EDGES + 1)).ravel()
    histograms = [
        np.bincount(flat_bins, weights, n_features * (_MAX_BIN_EDGES + 1))
        for weights in np.repeat([residuals, hessians], n_features, 1)
    ]
    left = np.reshape(
        [*histograms, np.bincount(flat_bins, None, n_features * (_MAX_BIN_EDGES + 1))],
        (3, n_features, -1),
    ).cumsum(axis=2)
    total = left[:, :, -1:]

    def evaluate_leaf(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.clip(stats[0] / (stats[1] + params.penalty), low, high)
        return weight, weight * (2 * stats[0] - weight * (stats[1] + params.penalty))

    (left_weight, left_gain), (right_weight, right_gain) = evaluate_leaf(
        left
    ), evaluate_leaf(total - left)
    is_valid = np.minimum(left[2], total[2] - left[2]) >= params.min_leaf_rows
    is_valid &= np.reshape(constraints, (-1, 1)) * (right_weight - left_weight) >= 0
    gain = np.where(is_valid, left_gain + right_gain - evaluate_leaf(total)[1], 0)
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left_weight[best] + right_weight[best]) / 2)
        if gain[best] > 1e-9
        else None
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
