"""Cluster subwords by context into output classes for the attention network.

The network predicts only the class of the next subword, so any information the context carries
about the subword within that class is lost. The loss is smallest when class members have similar
context distributions, which k-means with Kullback-Leibler divergence achieves (Dhillon, Mallela
and Kumar, 2003).
"""

from __future__ import annotations

import numpy as np

from closebook.llm.subwords import SubwordVocabulary

_LLOYD_STEPS = 12
_SMOOTHING = 0.1


def bin_by_spelling(
    vocabulary: SubwordVocabulary, counts: np.ndarray, runs: int
) -> np.ndarray:
    """Assign each subword to one of up to ``runs`` equal-frequency bins in lexicographic order.

    A frequent subword gets its own bin. Rare subwords are grouped with those of a similar prefix.
    """
    order = [
        *sorted(range(vocabulary.end_id), key=vocabulary.pieces.__getitem__),
        vocabulary.end_id,
    ]
    midpoints = (np.cumsum(counts[order]) - counts[order] / 2) / counts.sum()
    bin_ids = np.empty(len(counts), np.int32)
    bin_ids[order] = np.unique(np.floor(midpoints * runs), return_inverse=True)[1]
    return bin_ids


def cluster_by_context(counts: np.ndarray, classes: int) -> np.ndarray:
    """Cluster the rows of a context count matrix into up to ``classes`` consecutive class ids.

    Seeding is greedy: each seed is the row with the largest log-likelihood loss under earlier seeds.
    """
    self_loglik = np.sum(counts * _smoothed_log_probs(counts), axis=1)
    best_loglik = counts @ _smoothed_log_probs(counts.sum(axis=0))
    seeds = []
    for _ in range(classes):
        seeds.append(np.argmax(self_loglik - best_loglik))
        best_loglik = np.maximum(
            best_loglik, counts @ _smoothed_log_probs(counts[seeds[-1]])
        )

    cluster_counts = counts[np.unique(seeds)]
    for _ in range(_LLOYD_STEPS):
        assignments = np.argmax(counts @ _smoothed_log_probs(cluster_counts).T, axis=1)
        class_ids = np.unique(assignments, return_inverse=True)[1]
        cluster_counts = np.eye(class_ids.max() + 1)[:, class_ids] @ counts
    return class_ids


def build_class_tree(counts: np.ndarray, branches: int) -> np.ndarray:
    """Cluster rows into up to ``branches`` groups of up to ``branches`` classes each.

    Class ids are ``group * branches + member``.
    """
    group_ids = cluster_by_context(counts, branches)
    class_ids = group_ids * branches
    for group in range(group_ids.max() + 1):
        class_ids[group_ids == group] += cluster_by_context(
            counts[group_ids == group], branches
        )
    return class_ids.astype(np.min_scalar_type(branches**2))


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))
