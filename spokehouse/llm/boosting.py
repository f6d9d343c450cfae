"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with few rows; ``bins`` is bins per feature."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    ridge: float = 1.0
    min_leaf_rows: int = 2
    bins: int = 128


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with all nodes stored in four parallel arrays.

    A row moves to ``left[node]``, or to ``left[node] + 1`` if its ``feature`` exceeds the ``threshold``. Leaves point to
    themselves, so traversal takes a fixed number of steps and can be vectorised over all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_thresholds(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values, at quantiles and in the widest gaps, where classes tend to separate."""
    unique_values = np.unique(values)
    quantile_indices = np.searchsorted(
        unique_values,
        np.quantile(values, np.linspace(0, 1, num_bins * 3 // 4), method="lower"),
    )
    lower_indices = np.union1d(
        quantile_indices,
        np.argsort(-np.diff(unique_values), kind="stable")[: num_bins // 4],
    )
    lower_indices = lower_indices[lower_indices < len(unique_values) - 1]
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _find_best_split(
    bin_indices: np.ndarray,
    row_stats: np.ndarray,
    bounds: tuple[float, float],
    constraints: np.ndarray,
    config: BoostingConfig,
) -> tuple[int, int, float] | None:
    """Return the feature, bin and leaf-value midpoint of the best valid split, or ``None`` if its gain is negligible."""
    shape = len(constraints), config.bins
    histograms = [
        np.bincount(bin_indices.ravel(), np.repeat(stat, shape[0]), shape[0] * shape[1])
        for stat in row_stats
    ]
    left_stats = np.reshape(histograms, (3, *shape)).cumsum(axis=2)
    gradient, hessian, row_counts = np.stack(
        [left_stats, left_stats[:, :, -1:] - left_stats], axis=1
    )
    leaf_values = np.clip(-gradient / (hessian + config.ridge), *bounds)
    losses = (
        leaf_values * (gradient + leaf_values * (hessian + config.ridge) / 2)
    ).sum(axis=0)
    is_valid = (row_counts.min(axis=0) >= config.min_leaf_rows) & (
        constraints[:, None] * (leaf_values[1] - leaf_values[0]) >= 0
    )
    gains = np.where(is_valid, losses[:, -1:] - losses, 0)
    if gains.max() < 1e-6:
        return None
    feature = int(gains.max(axis=1).argmax())
    split_bin = int(
        np.median(
            np.flatnonzero(
                row_counts[0, feature]
                == row_counts[0, feature, gains[feature].argmax()]
            )
        )
    )
    return feature, split_bin, leaf_values[:, feature, split_bin].mean()


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit trees to 0/1 labels using Newton steps on the logistic loss. With no training rows, the model predicts 0.5.

    The probability is non-decreasing in features with constraint 1 and non-increasing in those with constraint -1. A
    split on such a feature must order its child values accordingly, and their midpoint bounds all descendant leaves.
    """
    constraints = np.asarray(constraints)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    bin_edges = [
        _compute_bin_thresholds(column, config.bins)
        for column in features.T
        if len(column)
    ]
    bin_indices = np.transpose(
        [
            np.searchsorted(edges, features[:, i]) + i * config.bins
            for i, edges in enumerate(bin_edges)
        ]
    )
    nodes: list[tuple[int, float, int, float] | None] = []
    roots = []
    for _ in range(config.trees if len(labels) else 0):
        probabilities = _sigmoid(margins)
        row_stats = np.stack(
            [
                probabilities - labels,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )
        roots.append(len(nodes))
        nodes.append(None)
        pending = [(roots[-1], np.arange(len(labels)), (-np.inf, np.inf), config.depth)]
        while pending:
            node, rows, (low, high), remaining_depth = pending.pop()
            if remaining_depth and (
                split := _find_best_split(
                    bin_indices[rows],
                    row_stats[:, rows],
                    (low, high),
                    constraints,
                    config,
                )
            ):
                feature, split_bin, midpoint = split
                nodes[node] = feature, bin_edges[feature][split_bin], len(nodes), 0.0
                right_mask = features[rows, feature] > bin_edges[feature][split_bin]
                lower_range = (low, midpoint)
                upper_range = (midpoint, high)
                child_bounds = {
                    1: (lower_range, upper_range),
                    -1: (upper_range, lower_range),
                    0: [(low, high)] * 2,
                }[constraints[feature]]
                for child_rows, bounds in zip(
                    (rows[~right_mask], rows[right_mask]), child_bounds
                ):
                    pending.append(
                        (len(nodes), child_rows, bounds, remaining_depth - 1)
                    )
                    nodes.append(None)
            else:
                gradient, hessian, _ = row_stats[:, rows].sum(axis=1)
                leaf_value = config.learning_rate * np.clip(
                    -gradient / (hessian + config.ridge), low, high
                )
                nodes[node] = 0, np.inf, node, leaf_value
                margins[rows] += leaf_value
    feature, threshold, left, value = np.reshape(nodes, (-1, 4)).T.copy()
    return BoostedTrees(
        feature.astype(int),
        threshold,
        left.astype(int),
        value,
        np.array(roots, int),
        config.depth,
        bias,
    )
