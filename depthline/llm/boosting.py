"""Gradient-boosted trees that are fitted on a bounded sample and applied as a column expression.

The trees minimise logistic loss by second-order steps over binned features, as described by Chen
and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are floats, in log-odds."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostingTrainer:
    """Trainer and hyperparameters for gradient-boosted trees."""

    rounds: int = 30
    depth: int = 3
    learning_rate: float = 0.3
    l2: float = 1.0
    bins: int = 64

    def fit(
        self, features: np.ndarray, feature_names: Sequence[str], labels: np.ndarray
    ) -> list[Split | float]:
        """Fit trees whose outputs sum to the log-odds of label 1. The first entry is the prior."""
        trees: list[Split | float] = [
            math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        ]
        if not len(labels):
            return trees
        bin_edges = [self._cuts(column) for column in features.T]
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
        )
        margins = np.full(len(labels), trees[0])

        def build_tree(indices: np.ndarray, depth: int) -> Split | float:
            probs = 1 / (1 + np.exp(-margins[indices]))
            gradients = probs - labels[indices]
            hessians = probs * (1 - probs)
            best_split = (
                self._best_split(binned[indices], gradients, hessians)
                if depth
                else None
            )
            if best_split is None:
                leaf_value = (
                    -self.learning_rate * gradients.sum() / (hessians.sum() + self.l2)
                )
                margins[indices] += leaf_value
                return float(leaf_value)
            feature, split_bin = best_split
            is_left = binned[indices, feature] <= split_bin
            children = build_tree(indices[is_left], depth - 1), build_tree(
                indices[~is_left], depth - 1
            )
            return Split(
                feature_names[feature], float(bin_edges[feature][split_bin]), *children
            )

        return trees + [
            build_tree(np.arange(len(labels)), self.depth) for _ in range(self.rounds)
        ]

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        values = np.unique(column)
        if len(values) > self.bins:
            values = np.unique(
                np.quantile(column, np.linspace(0, 1, self.bins), method="nearest")
            )
        return (values[:-1] + values[1:]) / 2

    def _best_split(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the ``(feature, bin)`` with the highest gain, or None if no split reduces loss."""

        def cumsum_by_bin(values: np.ndarray) -> np.ndarray:
            return np.cumsum(
                [np.bincount(bins, values, self.bins) for bins in binned.T], axis=1
            )

        def score(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
            return gradient_sum**2 / (hessian_sum + self.l2)

        left = (cumsum_by_bin(gradients), cumsum_by_bin(hessians))
        total = (gradients.sum(), hessians.sum())
        gain = (
            score(*left) + score(total[0] - left[0], total[1] - left[1]) - score(*total)
        )
        return divmod(int(gain.argmax()), self.bins) if gain.max() > 1e-6 else None


def predict_probability(trees: Sequence[Split | float]) -> Column:
    """Return the probability of label 1, reading each feature from the column of the same name."""
    return 1 / (1 + F.exp(-sum(map(_predict_tree, trees))))


def _predict_tree(tree: Split | float) -> Column:
    if not isinstance(tree, Split):
        return F.lit(tree)
    is_left = F.col(tree.feature) <= tree.threshold
    return F.when(is_left, _predict_tree(tree.at_most)).otherwise(
        _predict_tree(tree.above)
    )
