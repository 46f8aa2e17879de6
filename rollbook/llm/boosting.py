"""Gradient-boosted trees, trained on a bounded sample and applied to all rows as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 4
_MIN_SPLIT_GAIN = 0.1
_NEAR_BEST_GAIN_RATIO = 0.9


@dataclass(frozen=True)
class Split:
    """A decision node that routes rows with feature <= threshold to ``low``. Leaves are log-odds contributions."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    rate: float,
    feature_share: float = 1.0,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. Each tree uses a seeded random subsample of the features."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    log_odds = np.zeros(len(labels))

    def build_tree(
        row_indices: np.ndarray, feature_indices: np.ndarray, remaining_depth: int
    ) -> Tree:
        probability = sigmoid(log_odds[row_indices])
        residual = labels[row_indices] - probability
        hessian = probability * (1 - probability)
        if remaining_depth and (
            split := _find_best_split(
                features[np.ix_(row_indices, feature_indices)], residual, hessian
            )
        ):
            feature = int(feature_indices[split[0]])
            threshold = split[1]
            left_mask = features[row_indices, feature] <= threshold
            return Split(
                feature,
                threshold,
                build_tree(
                    row_indices[left_mask], feature_indices, remaining_depth - 1
                ),
                build_tree(
                    row_indices[~left_mask], feature_indices, remaining_depth - 1
                ),
            )
        leaf_value = rate * float(residual.sum() / (hessian.sum() + _L2_PENALTY))
        log_odds[row_indices] += leaf_value
        return leaf_value

    features_per_tree = max(1, round(feature_share * n_features))
    return [
        build_tree(
            np.arange(len(labels)),
            np.sort(rng.permutation(n_features)[:features_per_tree]),
            max_depth,
        )
        for _ in range(n_trees)
    ]


def _find_best_split(
    features: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> tuple[int, float] | None:
    """Return the column index and threshold of the widest-margin split with near-best gain, or None if none qualifies.

    The highest-gain split tends to lie too close to one class, overfitting to a mislabelled row at its boundary.
    """
    if len(features) < 2 * _MIN_LEAF_ROWS:
        return None
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    left_residual = residual[order].cumsum(axis=0)[:-1]
    left_hessian = hessian[order].cumsum(axis=0)[:-1]
    gain = (
        left_residual**2 / (left_hessian + _L2_PENALTY)
        + (residual.sum() - left_residual) ** 2
        / (hessian.sum() - left_hessian + _L2_PENALTY)
        - residual.sum() ** 2 / (hessian.sum() + _L2_PENALTY)
    ) * (sorted_values[1:] > sorted_values[:-1])
    gain[: _MIN_LEAF_ROWS - 1] = gain[len(features) - _MIN_LEAF_ROWS :] = 0
    if gain.max() <= _MIN_SPLIT_GAIN:
        return None
    margins = (
        np.diff(sorted_values, axis=0)
        / (sorted_values.std(axis=0) + 1e-12)
        * (gain >= _NEAR_BEST_GAIN_RATIO * gain.max())
    )
    row, column = np.unravel_index(margins.argmax(), margins.shape)
    return int(column), float(sorted_values[row : row + 2, column].mean())


def tree_column(tree: Tree, features: Column) -> Column:
    """Build a column expression that returns the tree's leaf value for a feature array."""
    if not isinstance(tree, Split):
        return lit(tree)
    left = tree_column(tree.low, features)
    right = tree_column(tree.high, features)
    return when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def probability_column(log_odds_terms: Sequence[Column]) -> Column:
    return 1 / (1 + exp(-sum(log_odds_terms, lit(0.0))))
