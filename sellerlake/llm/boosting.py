"""Gradient-boosted trees (Friedman, 2001), trained on a small sample and scored in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_TREES = 30
MAX_DEPTH = 4

_LEARNING_RATE = 0.4
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.2


class Split(NamedTuple):
    """A decision node that routes values <= ``bound`` to ``low``. Leaves are plain log-odds floats."""

    feature: int
    bound: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over numeric feature columns, whose leaf values sum to the log-odds."""

    features: tuple[str, ...]
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls, features: Sequence[str], values: np.ndarray, labels: np.ndarray
    ) -> BoostedTrees:
        """Fit the ensemble, with each tree taking a Newton step on the logistic loss of the previous trees."""
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(NUM_TREES):
            probs = 1 / (1 + np.exp(-log_odds))
            trees.append(
                _grow_tree(values, labels - probs, probs * (1 - probs), MAX_DEPTH)
            )
            log_odds += _predict_tree(trees[-1], values)
        return cls(tuple(features), tuple(trees))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``values``."""
        return 1 / (
            1
            + np.exp(
                -sum(
                    (_predict_tree(tree, values) for tree in self.trees),
                    np.zeros(len(values)),
                )
            )
        )

    def column(self) -> Column:
        """Return the probability of label 1 as a Spark expression over the feature columns."""
        return F.expr(f"1 / (1 + exp(-({' + '.join(map(self._sql, self.trees))})))")

    def _sql(self, node: Split | float) -> str:
        if isinstance(node, float):
            return f"{node:.17e}"
        is_low = f"`{self.features[node.feature]}` <= {node.bound:.17e}"
        return f"if({is_low}, {self._sql(node.low)}, {self._sql(node.high)})"


def find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold that minimizes the misclassification cost on held-out rows.

    A false negative costs ``miss_cost`` times as much as a false positive. Ties go to the threshold
    closest to the optimum for perfectly calibrated scores.
    """
    bayes_threshold = 1 / (1 + miss_cost)
    unique_scores = np.unique(scores)
    candidates = [bayes_threshold, *(unique_scores[1:] + unique_scores[:-1]) / 2]

    def cost(threshold: float) -> tuple[float, float]:
        predicted = scores >= threshold
        return miss_cost * np.sum(labels & ~predicted) + np.sum(
            ~labels & predicted
        ), abs(threshold - bayes_threshold)

    return float(min(candidates, key=cost))


def _grow_tree(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = _MIN_SPLIT_GAIN + residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
    best_split = None
    for feature in range(values.shape[1] if depth else 0):
        unique_values, ranks = np.unique(values[:, feature], return_inverse=True)
        low_residual, low_hessian = (
            np.cumsum(np.bincount(ranks, weights))[:-1]
            for weights in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + _L2_REGULARIZATION)
        gains += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + _L2_REGULARIZATION
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (feature, float(unique_values[gains.argmax() :][:2].mean()))
    if best_split is None:
        return float(_LEARNING_RATE * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    is_low = values[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(values[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (is_low, ~is_low)
        ),
    )


def _predict_tree(node: Split | float, values: np.ndarray) -> np.ndarray | float:
    if isinstance(node, float):
        return node
    return np.where(
        values[:, node.feature] <= node.bound,
        _predict_tree(node.low, values),
        _predict_tree(node.high, values),
    )
