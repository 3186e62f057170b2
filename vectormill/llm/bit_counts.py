"""Bit-sliced counters for many pairs in parallel, with one bit per pair in each input array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, zip_longest

import numpy as np

ALL_BITS = 255

# Number of rows whose counters fit in the CPU cache.
COUNTED_ROWS = 4096


def count_exceeds(thresholds: np.ndarray, addends: Iterator[np.ndarray]) -> np.ndarray:
    """Return a mask of the bits whose count across `addends` exceeds their row's threshold.

    Counters are stored as one array per bit plane and initialized to overflow at threshold + 1.
    """
    first = next(addends)
    addends = chain([first], addends)
    for bit in range(int(thresholds.max()).bit_length()):
        initial = (~thresholds >> bit & 1).astype(np.uint8) * ALL_BITS
        addends = _carry_save_add(np.full(first.shape, initial[:, None]), addends)
    return reduce(np.bitwise_or, addends)


def _carry_save_add(
    bit_plane: np.ndarray, addends: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Add `addends` to `bit_plane` two at a time, yielding one carry array per addition."""
    for first, second in zip_longest(addends, addends, fillvalue=0):
        first ^= second
        second ^= bit_plane
        bit_plane ^= first
        first |= second
        first ^= bit_plane
        yield first
