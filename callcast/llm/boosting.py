"""Gradient-boosted trees and isotonic calibration for a dense feature matrix that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, BINS = 3, 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return self.prior + self.leaves[trees, nodes - self.features.shape[1]].sum(
            axis=1
        )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, so that sparse features keep their resolution."""
    distinct = np.unique(column)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.maximum(np.arange(1, BINS + 1) * len(midpoints) // BINS - 1, 0)]


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    learning_rate: float = 0.25,
    l2_reg: float = 1.0,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees to the logistic loss with Newton boosting. Each tree uses a random half of the features."""
    rng = np.random.default_rng(seed)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges = np.stack([_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    split_shape = (n_trees, 2**DEPTH - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, np.intp),
        np.zeros(split_shape),
        np.zeros((n_trees, 2**DEPTH)),
    )
    margins = np.full(len(labels), prior)
    rows = np.arange(len(labels))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(DEPTH):
            hist_indices = nodes * BINS + bins[feature_subset]
            histograms = [
                [np.bincount(idx, weights, n_nodes * BINS) for idx in hist_indices]
                for weights in (residuals, hessians)
            ]
            left = (
                np.reshape(histograms, (2, len(feature_subset), n_nodes, BINS))
                .swapaxes(1, 2)
                .cumsum(axis=3)
            )
            right = left[..., -1:] - left
            gains = left[0] ** 2 / (left[1] + l2_reg) + right[0] ** 2 / (
                right[1] + l2_reg
            )
            subset_idx, split_bin = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), BINS
            )
            feature = feature_subset[subset_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
        newton_steps = np.bincount(nodes, residuals, 2**DEPTH) / (
            np.bincount(nodes, hessians, 2**DEPTH) + l2_reg
        )
        model.leaves[tree] = learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on scores (pool adjacent violators). Return knots for ``np.interp``."""
    distinct, inverse = np.unique(scores, return_inverse=True)
    blocks = []
    for score, positives, size in zip(
        distinct, np.bincount(inverse, labels), np.bincount(inverse), strict=True
    ):
        start = score
        while blocks and blocks[-1][2] * size >= positives * blocks[-1][3]:
            start, _, prev_positives, prev_size = blocks.pop()
            positives = positives + prev_positives
            size = size + prev_size
        blocks.append((start, score, positives, size))
    blocks = np.array(blocks or [(0, 0, 0, 1)], float)
    return blocks[:, :2].ravel(), np.repeat(blocks[:, 2] / blocks[:, 3], 2)
