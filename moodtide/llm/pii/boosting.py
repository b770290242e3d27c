"""Gradient-boosted trees for binary classification, fitted on a sample and evaluated as a Column.

The trees are *oblivious*: all nodes of a level share the same split, so a tree is a few splits and
a table of leaf values. The ensemble is a single literal, so the query plan does not grow with it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """An oblivious decision tree.

    Level `i` tests whether feature `features[i]` exceeds `cuts[i]`. The results form the bits of
    the leaf index.
    """

    features: list[int]
    cuts: list[float]
    leaves: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        path_bits = rows[:, self.features] > self.cuts
        return np.take(self.leaves, path_bits @ (1 << np.arange(len(self.cuts))[::-1]))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit an ensemble that minimises the logistic loss, taking one Newton step per tree."""
    cuts = [np.unique(np.quantile(values, np.linspace(0, 1, 33))) for values in rows.T]
    bins = [np.searchsorted(edges, values) for edges, values in zip(cuts, rows.T)]
    margins = np.zeros(len(rows))
    trees = []
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        leaf_ids = np.zeros(len(rows), int)
        features, chosen_cuts = [], []
        for level in range(depth):
            gains = [
                _split_gains(leaf_ids, 1 << level, column, residuals, hessians)
                for column in bins
            ]
            feature = int(np.argmax([gain.max() for gain in gains]))
            cut = gains[feature].argmax()
            leaf_ids = 2 * leaf_ids + (bins[feature] > cut)
            features.append(feature)
            chosen_cuts.append(float(cuts[feature][cut]))
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, weights, 1 << depth)
            for weights in (residuals, hessians)
        )
        leaf_values = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += leaf_values[leaf_ids]
        trees.append(Tree(features, chosen_cuts, leaf_values.round(6).tolist()))
    return trees


def predict_margin(trees: Sequence[Tree], features: Column) -> Column:
    """Return the positive-class log-odds for a `features` array by summing the leaf values."""

    def predict_tree(tree: Column) -> Column:
        path_bits = F.zip_with(
            tree["features"], tree["cuts"], lambda i, cut: features[i] > cut
        )
        leaf_id = F.aggregate(
            path_bits, F.lit(0), lambda acc, bit: 2 * acc + bit.cast("int")
        )
        return tree["leaves"][leaf_id]

    ensemble = F.from_json(
        F.lit(json.dumps([asdict(tree) for tree in trees])), _TREES_SCHEMA
    )
    return F.aggregate(ensemble, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to calibrated log-odds."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _split_gains(
    leaf_ids: np.ndarray,
    n_leaves: int,
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the total gain from splitting every leaf after each bin of one feature."""
    n_bins = bins.max() + 1
    cum_residual, cum_hessian = (
        np.bincount(leaf_ids * n_bins + bins, weights, n_leaves * n_bins)
        .reshape(-1, n_bins)
        .cumsum(1)
        for weights in (residuals, hessians)
    )
    right_gain = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + _L2_PENALTY
    )
    return (cum_residual**2 / (cum_hessian + _L2_PENALTY) + right_gain).sum(axis=0)
