"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays.

Trees are grown on histograms of the logistic loss's gradient and Hessian. A split on a constrained
feature must order its child values in the required direction, and their midpoint bounds the values
in both subtrees. That makes each tree, and therefore the ensemble, monotonic in the feature.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from aerotally.llm.logistic import sigmoid

BINS = 256
SHRINKAGE = 0.3
RIDGE = 1.0
MIN_GAIN = 1e-3


class Forest(NamedTuple):
    """Node arrays for all trees. A node's right child is at index ``left + 1``.

    A leaf is its own left child and has an infinite threshold, so rows that reach it stay there.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    values: tuple[float, float]


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    trees: int,
    depth: int,
) -> Forest:
    """Fit the ensemble to 0/1 labels. With no training rows, every predicted probability is 0.5.

    ``monotone_constraints`` has one entry per feature: 1 makes the probability non-decreasing in
    that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    edges = [_bin_edges(column) for column in features.T]
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), bias)
    signs = np.array(monotone_constraints)
    nodes: list[tuple | None] = []

    def grow_subtree(
        node: int, rows: np.ndarray, value: float, bounds: tuple, remaining_depth: int
    ) -> None:
        split = remaining_depth and _best_split(
            binned[rows], logits[rows], labels[rows], signs, bounds
        )
        if not split:
            nodes[node] = (0, np.inf, node, SHRINKAGE * value)
            logits[rows] += SHRINKAGE * value
            return
        left = len(nodes)
        nodes.extend([None, None])
        nodes[node] = (
            split.feature,
            edges[split.feature][split.last_left_bin],
            left,
            0.0,
        )
        midpoint = sum(split.values) / 2
        sign = signs[split.feature]
        child_bounds = (
            [(bounds[0], midpoint), (midpoint, bounds[1])][::sign]
            if sign
            else [bounds, bounds]
        )
        left_mask = binned[rows, split.feature] <= split.last_left_bin
        grow_subtree(
            left, rows[left_mask], split.values[0], child_bounds[0], remaining_depth - 1
        )
        grow_subtree(
            left + 1,
            rows[~left_mask],
            split.values[1],
            child_bounds[1],
            remaining_depth - 1,
        )

    roots = []
    for _ in range(trees):
        roots.append(len(nodes))
        nodes.append(None)
        grow_subtree(roots[-1], np.arange(len(labels)), 0.0, (-np.inf, np.inf), depth)
    return Forest(bias, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return up to ``BINS - 1`` thresholds, each the midpoint of two adjacent distinct values."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), BINS - 1)).astype(int)
    ]


def _best_split(
    binned: np.ndarray,
    logits: np.ndarray,
    labels: np.ndarray,
    signs: np.ndarray,
    bounds: tuple,
) -> _Split | None:
    """Find the valid split with the highest gain, if any, clipping child values to ``bounds``."""
    probabilities = sigmoid(logits)
    row_stats = (
        probabilities - labels,
        probabilities * (1 - probabilities),
        np.ones(len(labels)),
    )
    left = np.array(
        [[np.bincount(bins, stat, BINS) for bins in binned.T] for stat in row_stats]
    )
    left = left.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left

    def compute_value_and_gain(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gradient, hessian = sums[0], sums[1] + RIDGE
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + hessian * value / 2)

    (left_value, left_gain), (right_value, right_gain) = compute_value_and_gain(
        left
    ), compute_value_and_gain(right)
    is_valid = (
        (signs[:, None] * (right_value - left_value) >= 0)
        & (left[2] > 0)
        & (right[2] > 0)
    )
    gains = np.where(
        is_valid, left_gain + right_gain - compute_value_and_gain(total)[1], 0
    )
    best_index = np.unravel_index(gains.argmax(), gains.shape)
    return (
        _Split(*best_index, (left_value[best_index], right_value[best_index]))
        if gains[best_index] > MIN_GAIN
        else None
    )
