"""An edit distance lower bound for pruning whole blocks of strings, such as other languages.

For any set of characters, one edit reduces their count in a string by at most one, so a string
with `k` more of them than another is at least `k` edits away. Strings are clustered by character
frequency, and two clusters are compared on the characters that are more frequent in the first. The
bound is valid for any cluster assignment.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np

from vectormill.llm.arrays import CharacterTable, batch_texts

LETTER_BINS, N_KINDS = 64, 8
FITTED_ROWS, FITTING_STEPS = 2000, 8

# Fraction of strings treated as outliers. They are sorted separately to keep cluster bounds tight.
OUTLIER_FRACTION = 0.15


class LetterHistograms:
    """Character histograms for a bounded number of strings, indexed by position."""

    def __init__(self, texts: np.ndarray) -> None:
        counts = _letter_counts(texts)
        lengths = np.maximum(1, counts.sum(axis=1, keepdims=True))
        self._kinds, centroids = _kinds(np.divide(counts, lengths, dtype=np.float32))

        # For each string and cluster, count the string's characters that are more (or less)
        # frequent in its own cluster than in that one.
        self._richer, self._poorer = np.zeros((2, len(texts), N_KINDS), np.int32)
        outlier_scores = np.zeros(len(texts))
        for cluster, centroid in enumerate(centroids):
            mask = self._kinds == cluster
            self._richer[mask] = counts[mask] @ (centroid > centroids).T
            self._poorer[mask] = counts[mask] @ (centroid < centroids).T
            excess = (
                self._poorer[mask] / lengths[mask] - (centroid < centroids) @ centroid
            )
            outlier_scores[mask] = excess.max(axis=1)
        self._strays = outlier_scores > np.quantile(
            outlier_scores, 1 - OUTLIER_FRACTION
        )

    def order(self, rows: np.ndarray) -> np.ndarray:
        """Return the indices that stably sort `rows` by cluster, with outliers last."""
        return np.lexsort((self._kinds[rows], self._strays[rows]))

    def least_edits(self, probes: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return a lower bound on each probe's edit distance to any of `members`."""
        bounds = []
        for cluster in np.unique(self._kinds[members]):
            max_counts = self._poorer[members[self._kinds[members] == cluster]].max(
                axis=0
            )
            bounds.append(
                self._richer[probes, cluster] - max_counts[self._kinds[probes]]
            )
        return np.min(bounds, axis=0)


def _letter_counts(texts: np.ndarray) -> np.ndarray:
    """Count characters per bin. Bins are assigned round-robin, so only large alphabets collide."""
    bin_ids = cycle(range(1, LETTER_BINS + 1))
    counts = []
    bins = CharacterTable(lambda _: next(bin_ids))
    for chunk in batch_texts(texts):
        offsets = np.repeat(np.arange(len(chunk)) * LETTER_BINS, list(map(len, chunk)))
        hist = np.bincount(
            offsets + bins("".join(chunk)) - 1, minlength=len(chunk) * LETTER_BINS
        )
        counts.append(hist.astype(np.int32))
    return np.concatenate(counts).reshape(-1, LETTER_BINS)


def _kinds(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a few k-means iterations on a sample and return every row's label and the centroids."""

    def assign_clusters(rows: np.ndarray) -> np.ndarray:
        return (2 * rows @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)

    sample = frequencies[:: 1 + len(frequencies) // FITTED_ROWS]
    centroids = sample[np.arange(N_KINDS) * len(sample) // N_KINDS]
    for _ in range(FITTING_STEPS):
        labels = assign_clusters(sample)
        for cluster in np.unique(labels):
            centroids[cluster] = sample[labels == cluster].mean(axis=0)
    return assign_clusters(frequencies), centroids
