"""Gradient-boosted oblivious trees with logistic loss.

All nodes at a level share the same split, so evaluating a tree on a batch takes only a few vectorized comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 16
_L2 = 5.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as a split feature and threshold per tree and level, and the leaf values per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each column of a (feature, example) matrix."""
        total = np.zeros(examples.shape[1])
        for features, thresholds, values in zip(
            self.features, self.thresholds, self.values
        ):
            leaves = np.zeros(examples.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaves += leaves + (examples[feature] > threshold)
            total += values.take(leaves)
        return total


def _split_gains(
    bins: np.ndarray, leaves: np.ndarray, n_leaves: int, grad_hess: np.ndarray
) -> np.ndarray:
    """Compute the second-order gain of splitting every leaf after each bin of one feature."""
    keys = leaves * _BINS + bins
    left = (
        np.array([np.bincount(keys, row, n_leaves * _BINS) for row in grad_hess])
        .reshape(2, -1, _BINS)
        .cumsum(2)
    )
    gains = [
        (gradient**2 / (hessian + _L2)).sum(axis=0)
        for gradient, hessian in (left, left[:, :, -1:] - left)
    ]
    return (gains[0] + gains[1])[:-1]


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    rate: float = 0.3,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble to a (feature, example) matrix, subsampling a quarter of the features at each level."""
    rng = np.random.default_rng(seed)
    n_features = len(examples)
    edges = np.quantile(
        examples, np.linspace(0, 0.97, _BINS - 1), axis=1, method="lower"
    ).T
    bins = np.array(
        [
            np.searchsorted(feature_edges, row)
            for feature_edges, row in zip(edges, examples)
        ],
        np.uint8,
    )
    shape = (n_trees, depth)
    model = BoostedTrees(
        np.zeros(shape, int),
        np.zeros(shape, examples.dtype),
        np.zeros((n_trees, 2**depth)),
    )
    log_odds = np.zeros(len(labels))
    for tree in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        grad_hess, leaves = np.array([labels - probs, probs * (1 - probs)]), np.zeros(
            len(labels), np.intp
        )
        for level in range(depth):
            candidates = rng.permutation(n_features)[: max(n_features // 4, 2)]
            gains = np.array(
                [
                    _split_gains(bins[feature], leaves, 2**level, grad_hess)
                    for feature in candidates
                ]
            )
            best_candidate, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            feature = candidates[best_candidate]
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            leaves += leaves + (bins[feature] > split_bin)
        gradient, hessian = (np.bincount(leaves, row, 2**depth) for row in grad_hess)
        model.values[tree] = rate * gradient / (hessian + _L2)
        log_odds += model.values[tree, leaves]
    return model
