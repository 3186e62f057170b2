"""Word shingle sets, stored as sorted 64-bit hashes, and their exact intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from vectormill.llm.arrays import gram_hashes, concat_ranges, run_bounds

# Shingles in more than this fraction of the compared sets are counted by matrix multiplication.
COMMON_SHINGLE_FRACTION = 1 / 8


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's `width`-word shingles.

    A text with fewer words produces one shingle, and a blank text produces none.
    Only A to Z are lowercased, and only ASCII whitespace separates words.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.sort(gram_hashes(hashes, min(width, len(words) or 1)).view(np.int64))
    return shingles[run_bounds(shingles)[:-1]]


def set_digest(shingles: np.ndarray) -> np.ndarray:
    """Return the 128-bit hash of a sorted set as two int64 values."""
    return np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64)


class SetOverlapIndex:
    """Index for computing intersection sizes among a bounded number of non-empty sets."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        bounds = run_bounds(shingles[order])
        starts, counts = bounds[:-1], np.diff(bounds)

        is_common = counts > max(1, COMMON_SHINGLE_FRACTION * len(sets))
        self._common = np.zeros((len(sets), is_common.sum()))
        columns = np.repeat(np.arange(is_common.sum()), counts[is_common])
        self._common[
            self._holders[concat_ranges(starts[is_common], counts[is_common])], columns
        ] = 1

        is_rare = (counts > 1) & ~is_common
        set_ids = self._holders[concat_ranges(starts[is_rare], counts[is_rare])]
        set_order = np.argsort(set_ids)
        self._rare_starts = np.repeat(starts[is_rare], counts[is_rare])[set_order]
        self._rare_counts = np.repeat(counts[is_rare], counts[is_rare])[set_order]
        self._rare_bounds = np.searchsorted(
            set_ids[set_order], np.arange(len(sets) + 1)
        )

    def shared(self, rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set at `rows` with every indexed set."""
        overlaps = (self._common[rows] @ self._common.T).astype(np.int64)
        for counts, row in zip(overlaps, rows, strict=True):
            span = slice(*self._rare_bounds[row : row + 2])
            if span.start < span.stop:
                set_ids = self._holders[
                    concat_ranges(self._rare_starts[span], self._rare_counts[span])
                ]
                counts += np.bincount(set_ids, minlength=len(counts))
        overlaps[np.arange(len(rows)), rows] = self.sizes[rows]
        return overlaps

    def united(self, rows: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        return self.sizes[rows, None] + self.sizes - overlaps

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Return Jaccard distances, which satisfy the triangle inequality."""
        overlaps = self.shared(rows)
        return 1 - overlaps / self.united(rows, overlaps)
