"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.training import prior_log_odds, sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Attributes:
        bins: Maximum number of histogram bins per feature.
        ridge: L2 penalty on leaf values.
        min_leaf_rows: Minimum number of rows on each side of a split.
        feature_share: Fraction of features sampled for each tree.
    """

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    ridge: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth, each stored contiguously in level order.

    Node n has children 2n + 1 (left) and 2n + 2 (right), and a row goes right if its ``feature``
    exceeds the ``threshold``. Nodes with no useful split have an infinite threshold. This lets
    inference be vectorized across all rows and trees, with one array operation per level.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    @classmethod
    def constant(cls, bias: float) -> "BoostedTrees":
        """Create a model with no trees that always predicts ``bias``."""
        return cls(0, np.empty(0, np.intp), np.empty(0), np.empty(0), bias)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of ``features``."""
        roots = np.arange(0, len(self.value), 2 ** (self.depth + 1) - 1)
        node = np.zeros((len(features), len(roots)), np.intp)
        for _ in range(self.depth):
            flat_index = roots + node
            go_right = (
                np.take_along_axis(features, self.feature[flat_index], axis=1)
                > self.threshold[flat_index]
            )
            node = 2 * node + 1 + go_right
        return self.bias + self.value[roots + node].sum(axis=1)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit boosted trees to 0/1 labels using Newton steps on the logistic loss."""
    bin_edges = np.stack(
        [_compute_bin_edges(column, config.bins) for column in features.T]
    )
    binned = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, features.T)])
    shape = (config.trees, 2 ** (config.depth + 1) - 1)
    feature = np.zeros(shape, np.intp)
    threshold = np.full(shape, np.inf)
    value = np.zeros(shape)
    bias = prior_log_odds(labels)
    rng = np.random.default_rng(config.seed)
    log_odds = np.full(len(features), bias)
    row_indices = np.arange(len(features))

    for tree in range(config.trees):
        probs = sigmoid(log_odds)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(len(bin_edges))[
            : max(1, int(len(bin_edges) * config.feature_share))
        ]
        node_ids = np.zeros(len(features), np.intp)
        for width in 2 ** np.arange(config.depth):
            best_indices, split_bins = _find_best_splits(
                binned[sampled_features], node_ids, width, gradients, hessians, config
            )
            split_features = sampled_features[best_indices]
            level = slice(width - 1, 2 * width - 1)
            feature[tree, level], threshold[tree, level] = (
                split_features,
                bin_edges[split_features, split_bins],
            )
            node_ids = 2 * node_ids + (
                binned[split_features[node_ids], row_indices] > split_bins[node_ids]
            )
        num_leaves = 2**config.depth
        newton_steps = np.bincount(node_ids, gradients, num_leaves) / (
            np.bincount(node_ids, hessians, num_leaves) + config.ridge
        )
        value[tree, -num_leaves:] = -config.learning_rate * newton_steps
        log_odds += value[tree, -num_leaves:][node_ids]
    return BoostedTrees(
        config.depth, feature.ravel(), threshold.ravel(), value.ravel(), bias
    )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between a quantile and the next value, padded with inf."""
    distinct_values = np.unique(column).astype(np.float64)
    lower_indices = np.arange(len(distinct_values) - 1)
    if len(distinct_values) > num_bins:
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_indices = np.intersect1d(
            np.searchsorted(distinct_values, quantiles), lower_indices
        )
    bin_edges = np.full(num_bins, np.inf)
    bin_edges[: len(lower_indices)] = (
        distinct_values[lower_indices] + distinct_values[lower_indices + 1]
    ) / 2
    return bin_edges


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and the last left-child bin for each of a level's ``width`` nodes."""
    num_bins = config.bins
    flat_bins = node_ids * num_bins + binned

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(row, weights, width * num_bins).reshape(width, num_bins)
            for row in flat_bins
        ]
        left_sums = np.stack(histograms, axis=1).cumsum(axis=2)
        return np.stack([left_sums, left_sums[..., -1:] - left_sums])

    scores = (
        sum_left_right(gradients) ** 2 / (sum_left_right(hessians) + config.ridge)
    ).sum(axis=0)
    is_valid_split = (sum_left_right(None) >= config.min_leaf_rows).all(axis=0)
    gain = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(width, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), num_bins - 1), num_bins
    )
