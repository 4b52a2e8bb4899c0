"""Gradient-boosted trees that are trained on a small sample and then run as a Spark SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from changelake.llm.logistic import sigmoid

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are represented as floats."""

    feature: int
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts log-odds as ``offset + scale * sum(leaf values)``."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 30,
        max_depth: int = 5,
        learning_rate: float = 0.5,
    ) -> BoostedTrees:
        """Train the ensemble, fitting each tree as a Newton step on the logistic loss of the previous trees."""
        encoded_features = [
            np.unique(column, return_inverse=True) for column in features.T
        ]
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(num_trees):
            predicted = sigmoid(log_odds)
            gradient_stats = np.stack([labels - predicted, predicted * (1 - predicted)])
            trees.append(
                _grow_tree(
                    encoded_features,
                    gradient_stats,
                    np.arange(len(labels)),
                    max_depth,
                    learning_rate,
                )
            )
            log_odds += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy of the model calibrated on held-out rows with Platt scaling (Platt, 1999)."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.stack([self._sum_of_leaves(features), np.ones(len(labels))], axis=1)
        # The second derivative of the logistic loss is at most 1/4, so these updates cannot overshoot.
        inverse_hessian_bound = np.linalg.pinv(inputs.T @ inputs / 4)
        coefficients = np.zeros(2)
        for _ in range(1000):
            coefficients += (
                inverse_hessian_bound
                @ inputs.T
                @ (targets - sigmoid(inputs @ coefficients))
            )
        return BoostedTrees(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.offset + self.scale * self._sum_of_leaves(features))

    def sql(self, features_sql: str) -> str:
        """Return a SQL expression for the predicted probability, given a SQL expression for the feature array."""
        leaf_sum_sql = " + ".join(
            _tree_to_sql(tree, features_sql) for tree in self.trees
        )
        return f"0.5D + 0.5D * tanh(({self.offset!r}D + {self.scale!r}D * ({leaf_sum_sql})) / 2)"

    def _sum_of_leaves(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )


def _grow_tree(
    encoded_features: list,
    gradient_stats: np.ndarray,
    rows: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    """Recursively build a tree for ``rows``. ``gradient_stats`` holds each row's residual and Hessian."""
    residual, hessian = gradient_stats[:, rows].sum(axis=1)
    best_split = None
    best_score = residual**2 / (hessian + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    for feature, (values, codes) in enumerate(
        encoded_features if depth and len(rows) else []
    ):
        left_residual, left_hessian = (
            np.cumsum(np.bincount(codes[rows], stat[rows], len(values)))
            for stat in gradient_stats
        )
        scores = left_residual**2 / (left_hessian + _L2_REGULARIZATION) + (
            residual - left_residual
        ) ** 2 / (hessian - left_hessian + _L2_REGULARIZATION)
        if scores.max() > best_score:
            best_split = (feature, scores.argmax())
            best_score = scores.max()
    if best_split is None:
        return float(learning_rate * residual / (hessian + _L2_REGULARIZATION))
    feature, threshold_code = best_split
    values, codes = encoded_features[feature]
    split_rows = (
        rows[codes[rows] <= threshold_code],
        rows[codes[rows] > threshold_code],
    )
    children = (
        _grow_tree(
            encoded_features, gradient_stats, child_rows, depth - 1, learning_rate
        )
        for child_rows in split_rows
    )
    return Split(feature, values[threshold_code].item(), *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    left_mask = features[:, tree.feature] <= tree.threshold
    return np.where(
        left_mask,
        _predict_tree(tree.at_most, features),
        _predict_tree(tree.above, features),
    )


def _tree_to_sql(tree: Split | float, features_sql: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.at_most, features_sql)
    right_sql = _tree_to_sql(tree.above, features_sql)
    return f"if({features_sql}[{tree.feature}] <= {tree.threshold!r}, {left_sql}, {right_sql})"
