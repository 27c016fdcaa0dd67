"""Vocabulary clustering for a class-based language model.

Within a class, a token's probability is independent of its context. A class should therefore group tokens that
follow the same tokens, such as the suffixes of one language.
"""

from __future__ import annotations

import numpy as np

SWEEPS = 3


def frequency_classes(descending_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin tokens into classes of roughly equal total frequency. A sufficiently frequent token gets its own class."""
    cumulative = np.append(0, np.cumsum(descending_counts))
    class_ids = np.zeros(len(descending_counts), np.intp)
    start = 0
    for class_id in range(1, n_classes):
        target_mass = (cumulative[-1] - cumulative[start]) / (n_classes - class_id + 1)
        start = max(
            start + 1,
            np.searchsorted(cumulative, cumulative[start] + target_mass, "right") - 1,
        )
        class_ids[start:] = class_id
    return class_ids


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in ``n log n`` when each count ``n`` increases by ``increment``."""
    return (counts + increment) * np.log(counts + increment) - counts * np.log(
        np.maximum(counts, 1)
    )


def context_classes(
    bigram_counts: np.ndarray, initial_classes: np.ndarray
) -> np.ndarray:
    """Refine ``initial_classes`` with predictive exchange clustering (Uszkoreit and Brants, 2008).

    ``bigram_counts[token, previous]`` counts how often ``token`` follows ``previous``. Each token in turn is
    reassigned to the class that maximises the bigram likelihood. Unseen tokens and tokens in singleton classes are
    not reassigned.
    """
    classes = initial_classes.copy()
    class_sizes = np.bincount(initial_classes)
    class_counts = np.zeros((len(class_sizes), bigram_counts.shape[1]))
    np.add.at(class_counts, classes, bigram_counts)
    for token in np.tile(np.flatnonzero(bigram_counts.any(axis=1)), SWEEPS):
        if class_sizes[classes[token]] == 1:
            continue
        token_counts = bigram_counts[token]
        contexts = np.flatnonzero(bigram_counts[token])
        class_counts[classes[token]] -= token_counts
        class_sizes[classes[token]] -= 1
        gains = _n_log_n_delta(class_counts[:, contexts], token_counts[contexts]).sum(
            axis=1
        ) - _n_log_n_delta(class_counts.sum(axis=1), token_counts.sum())
        classes[token] = gains.argmax()
        class_counts[classes[token]] += token_counts
        class_sizes[classes[token]] += 1
    return classes
