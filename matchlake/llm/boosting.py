"""Gradient-boosted trees, fitted on a bounded sample and evaluated as a column expression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.literals import constant_array

_L2_REGULARIZATION = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` branches to ``2n + 2`` above its threshold, else ``2n + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        return self.cuts.shape[1].bit_length()

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        trees = np.arange(len(self.cuts))
        nodes = np.zeros((len(samples), len(self.cuts)), int)
        for _ in range(self.depth):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - self.cuts.shape[1]].sum(axis=1)

    def margin(self, features: Column) -> Column:
        """Predict log odds from an array column. Trees are embedded as a literal, so the expression size is fixed."""
        trees = [
            dict(zip(self._fields, tree))
            for tree in zip(*(field.tolist() for field in self))
        ]
        trees = constant_array(
            trees,
            "struct<features: array<int>, cuts: array<int>, leaves: array<double>>",
        )

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["cuts"][node]).cast(
                        "int"
                    )
                )

            leaf_index = (
                F.aggregate(F.lit([0] * self.depth), F.lit(0), descend)
                - self.cuts.shape[1]
            )
            return acc + tree["leaves"][leaf_index]

        return F.aggregate(trees, F.lit(0.0), add_leaf_value)


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit trees by Newton boosting of the logistic loss (Friedman, 2001) on small, non-negative integer features."""
    n_features = samples.shape[1]
    n_bins = int(samples.max(initial=0)) + 1
    feature_bins = samples + np.arange(n_features) * n_bins
    margins, trees = np.zeros(len(samples)), []
    for _ in range(n_trees):
        probs = logistic(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), int)
        features = []
        thresholds = []
        for level in range(depth):
            histogram_indices = (
                nodes[:, None] * n_features * n_bins + feature_bins
            ).ravel()
            cum_residual, cum_hessian = (
                np.bincount(
                    histogram_indices,
                    np.repeat(values, n_features),
                    n_features * n_bins << level,
                )
                .reshape(-1, n_features, n_bins)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gain = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION) + (
                cum_residual[..., -1:] - cum_residual
            ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION)
            feature, threshold = np.divmod(
                gain.reshape(len(gain), -1).argmax(axis=1), n_bins
            )
            nodes = 2 * nodes + (
                samples[np.arange(len(samples)), feature[nodes]] > threshold[nodes]
            )
            features.extend(feature)
            thresholds.extend(threshold)
        leaves = (
            learning_rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2_REGULARIZATION)
        )
        margins += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return Forest(*map(np.array, zip(*trees)))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (1999) and return the slope and intercept that map held-out margins to calibrated log odds."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = logistic(design @ coefficients)
        hessian = design.T * (
            probs * (1 - probs)
        ) @ design + _L2_REGULARIZATION * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
