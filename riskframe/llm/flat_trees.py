"""Small gradient-boosted classifiers, stored as node arrays for vectorised batch scoring.

They are fitted on bounded samples. Unlike MLlib's trees, they support per-feature monotonic constraints.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskframe.llm.calibration import sigmoid

_BINS = 64
_RIDGE = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per row of the arrays. Node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature exceeds the node's threshold, which is infinite where a node does not split.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        monotonic_constraints: Sequence[int] | None = None,
        n_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> FlatTrees:
        """Fit boosted trees with logistic loss. If either class is missing, all rows get the smoothed positive rate.

        Each feature's monotonic constraint is 1 (non-decreasing score), -1 (non-increasing) or 0 (unconstrained).
        """
        n_positives = int(labels.sum())
        n_splits = 2**depth - 1
        n_trees = n_trees if 0 < n_positives < len(labels) else 0
        model = cls(
            float(np.log((n_positives + 1) / (len(labels) - n_positives + 1))),
            np.zeros((n_trees, n_splits), np.int64),
            np.zeros((n_trees, n_splits)),
            np.zeros((n_trees, n_splits + 1)),
        )
        if not n_trees:
            return model
        bin_edges = np.array([_compute_bin_edges(values) for values in rows.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)]
        )
        constraints = (
            np.zeros(rows.shape[1])
            if monotonic_constraints is None
            else np.asarray(monotonic_constraints)
        )
        margins = np.full(len(rows), model.bias)
        for tree in range(n_trees):
            probs = sigmoid(margins)
            features, split_bins, values, leaf_ids = _grow_tree(
                bins, labels - probs, probs * (1 - probs), constraints, depth
            )
            model.features[tree], model.thresholds[tree] = (
                features,
                bin_edges[features, split_bins],
            )
            model.leaves[tree] = learning_rate * values
            margins += model.leaves[tree, leaf_ids]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1, traversing all trees for all rows one level at a time."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct quantiles, padded with infinity."""
    quantiles = np.unique(values)
    if len(quantiles) > _BINS:
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
        )
    return np.concatenate(
        [
            (quantiles[:-1] + quantiles[1:]) / 2,
            np.full(_BINS + 1 - len(quantiles), np.inf),
        ]
    )


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return each split's feature and last left bin, the leaf values, and each row's leaf index.

    A split on a monotonic feature divides the node's allowed value range between its two subtrees.
    """
    n_rows, n_features = bins.shape
    flat_bins = bins + _BINS * np.arange(n_features)
    node_ids = np.zeros(n_rows, np.int64)
    lower_bounds = np.array([-np.inf])
    upper_bounds = np.array([np.inf])
    features, split_bins = [], []
    for level in range(depth):
        nodes = np.arange(2**level)
        hist_indices = (flat_bins + (node_ids * n_features * _BINS)[:, None]).ravel()
        resid_sums, hess_sums = (
            _compute_split_sums(hist_indices, x, len(nodes), n_features)
            for x in (residuals, hessians)
        )
        values = np.clip(
            resid_sums / (hess_sums + _RIDGE),
            lower_bounds[:, None, None],
            upper_bounds[:, None, None],
        )
        gains = (2 * resid_sums * values - (hess_sums + _RIDGE) * values**2).sum(axis=0)
        gains[(values[1] - values[0]) * constraints[:, None] < 0] = -np.inf
        # Splitting at the last bin sends all rows left, which represents no split.
        gains[:, :, -1] = (
            2 * resid_sums * values - (hess_sums + _RIDGE) * values**2
        )[0, :, :, -1] + _MIN_GAIN
        feature, split_bin = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), _BINS
        )
        child_values = values[:, nodes, feature, split_bin].T
        child_signs = np.outer(constraints[feature] * (split_bin < _BINS - 1), [-1, 1])
        midpoints = child_values.mean(axis=1, keepdims=True)
        lower_bounds = np.where(
            child_signs > 0, midpoints, lower_bounds[:, None]
        ).ravel()
        upper_bounds = np.where(
            child_signs < 0, midpoints, upper_bounds[:, None]
        ).ravel()
        node_ids = 2 * node_ids + (
            bins[np.arange(n_rows), feature[node_ids]] > split_bin[node_ids]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        child_values.ravel(),
        node_ids,
    )


def _compute_split_sums(
    hist_indices: np.ndarray, values: np.ndarray, n_nodes: int, n_features: int
) -> np.ndarray:
    """Sum per-row values for every candidate split, indexed by side, node, feature and last left bin."""
    histogram = np.bincount(
        hist_indices, np.repeat(values, n_features), n_nodes * n_features * _BINS
    )
    left_sums = histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)
    return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])
