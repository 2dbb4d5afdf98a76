"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

from tickerloom.llm.fitting import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``penalty`` is the L2 penalty on leaf values; ``min_gain`` the loss reduction a split needs."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 64
    penalty: float = 1.0
    min_gain: float = 0.05


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. A row goes to ``children[node, 1]`` if its feature exceeds the node's threshold and to
    ``children[node, 0]`` otherwise. Leaves point to themselves, so traversal is vectorized over all rows and trees.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    prior: float
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            exceeds_threshold = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = self.children[nodes, exceeds_threshold.astype(int)]
        return sigmoid(self.prior + self.values[nodes].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a tree ensemble by Newton boosting on the logistic loss. With no training rows, it always predicts 0.5.

    The probability is non-decreasing in features with monotonic constraint +1, and non-increasing in those with -1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(rows, labels, constraints, prior, config)
    roots = [builder.add_tree() for _ in range(config.trees)]
    features, thresholds, children, values = map(np.array, zip(*builder.nodes))
    return Forest(
        np.array(roots), features, thresholds, children, values, prior, config.depth
    )


class _TreeBuilder:
    """Builds trees on quantile-binned features and appends their (feature, threshold, children, value) nodes."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        prior: float,
        config: BoostingConfig,
    ):
        self._rows = rows
        self._labels = labels
        self._directions = constraints
        self._boosting = config
        ranks = np.column_stack(
            [np.searchsorted(np.sort(column), column) for column in rows.T]
        )
        self._bins = ranks * config.bins // max(len(rows), 1)
        self._logits = np.full(len(rows), prior)
        self.nodes: list[tuple] = []

    def add_tree(self) -> int:
        return self._grow(
            np.arange(len(self._rows)), self._boosting.depth, -np.inf, np.inf
        )

    def _grow(
        self, row_indices: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        """Add a subtree with leaf values bounded by ``low`` and ``high``, and return the index of its root."""
        predicted = sigmoid(self._logits[row_indices])
        gradients = predicted - self._labels[row_indices]
        hessians = predicted * (1 - predicted)
        value, gain = self._newton_step(gradients.sum(), hessians.sum(), low, high)
        split = (
            self._best_split(row_indices, gradients, hessians, low, high, gain)
            if depth
            else None
        )
        if split is None:
            self._logits[row_indices] += self._boosting.rate * value
            self.nodes.append(
                (0, np.inf, (len(self.nodes),) * 2, self._boosting.rate * value)
            )
            return len(self.nodes) - 1

        feature, split_bin, midpoint = split
        left_mask = self._bins[row_indices, feature] <= split_bin
        left = row_indices[left_mask]
        right = row_indices[~left_mask]
        threshold = (
            self._rows[left, feature].max() + self._rows[right, feature].min()
        ) / 2
        lower_range = (low, midpoint)
        upper_range = (midpoint, high)
        full_range = (low, high)
        left_range, right_range = {
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
            0: (full_range, full_range),
        }[self._directions[feature]]
        children = self._grow(left, depth - 1, *left_range), self._grow(
            right, depth - 1, *right_range
        )
        self.nodes.append((feature, threshold, children, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
        parent_gain: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean child value), or None if no gain exceeds ``min_gain``."""
        num_features = self._rows.shape[1]
        num_bins = self._boosting.bins
        histogram_indices = (
            self._bins[row_indices] + np.arange(num_features) * num_bins
        ).ravel()
        left_counts, left_gradients, left_hessians = (
            np.bincount(histogram_indices, weights, num_features * num_bins)
            .reshape(num_features, num_bins)
            .cumsum(axis=1)
            for weights in (
                None,
                np.repeat(gradients, num_features),
                np.repeat(hessians, num_features),
            )
        )
        left_value, left_gain = self._newton_step(
            left_gradients, left_hessians, low, high
        )
        right_value, right_gain = self._newton_step(
            gradients.sum() - left_gradients, hessians.sum() - left_hessians, low, high
        )
        is_valid = (
            (left_counts > 0)
            & (left_counts < len(row_indices))
            & (self._directions[:, None] * (right_value - left_value) >= 0)
        )
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > self._boosting.min_gain
            else None
        )

    def _newton_step(self, gradient, hessian, low: float, high: float):
        """Return the optimal leaf value within the bounds and the resulting loss reduction."""
        hessian = hessian + self._boosting.penalty
        value = np.clip(-gradient / hessian, low, high)
        return value, -gradient * value - hessian * value**2 / 2
