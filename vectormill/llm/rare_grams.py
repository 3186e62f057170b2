"""An edit-distance candidate filter for strings of similar length, with no false negatives.

Each probe is split into `n` disjoint grams, chosen to be as rare as possible among the members,
where `n` is slightly larger than the probe's edit threshold `k`. Along an alignment, track the
number of grams passed minus the number of edits. This count increases only at an unedited gram, by
one, and ends at `n - k` or more. Where it first reaches each value from 1 to `n - k`, there are no
more edits than grams on either side. So `n - k` grams occur in the member, each with a bounded
shift: at most the number of preceding grams relative to the start, the number of following grams
relative to the end, and `k / 2` relative to the middle.

Rare grams seldom match within these bounds by chance, so several members can share a bit. Like gram
selection and hash collisions, this can add false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np

from vectormill.llm.arrays import padded_code_points
from vectormill.llm.bit_counts import COUNTED_ROWS, count_exceeds

SIZES, HASH_BITS = range(2, 6), 14

# Grams per allowed edit, extra grams per probe, and minimum characters per gram.
GRAMS_PER_EDIT = 1.35
SPARE_GRAMS = 2
MIN_ROOM = 2.5

# A split point may be up to CUT_SLACK characters from its position in an even split.
CUT_SLACK, CUT_BITS, NO_CUT = 2, 3, 1 << 29

# Batch size, in characters, for splitting probes and counting member gram frequencies.
MAX_CHARS_PER_BATCH = 1 << 19

# Each table covers roughly TABLE_PLACES positions or more, and has one bitmap row per hash.
TABLE_PLACES, MAX_TABLES, ROW_BITS = 18, 12, 256

# The start, middle and end of a string, in units of half its length.
ANCHORS = np.arange(3)

# Above this edit threshold, even rare grams match too often by chance.
MAX_EDITS = 300


class RareGramIndex:
    """Index of the rarest grams in a block of probes, matched against successive member blocks."""

    @staticmethod
    def suit(probes: np.ndarray, max_edits: np.ndarray) -> bool:
        """Check that edit thresholds are supported and probes are long enough for their grams."""
        return max_edits.max() <= MAX_EDITS and min(
            map(len, probes)
        ) >= MIN_ROOM * _n_grams(max_edits)

    def __init__(
        self,
        probes: np.ndarray,
        max_edits: np.ndarray,
        members: np.ndarray,
        max_blocks: int,
    ) -> None:
        lengths = np.fromiter(map(len, probes), np.int64)
        n_grams = _n_grams(max_edits)
        self._spare = n_grams - 1 - max_edits
        sample_hashes = _gram_hashes(
            members[:: 1 + len(members) * lengths.max() // MAX_CHARS_PER_BATCH],
            lengths.max(),
        )
        frequencies = np.bincount(sample_hashes.ravel(), minlength=1 << HASH_BITS)
        self._grams = np.empty((n_grams, len(probes)), np.uint16)
        positions = np.empty(self._grams.shape, np.int32)
        n_batches = min(len(probes), 1 + lengths.sum() // MAX_CHARS_PER_BATCH)
        for batch in np.array_split(np.argsort(lengths), n_batches):
            hashes = _gram_hashes(probes[batch], lengths[batch[0]])
            positions[:, batch], self._grams[:, batch] = _select_rarest_grams(
                hashes, frequencies, n_grams
            )

        # Adjacent grams share a table covering every position that any of them can shift to.
        n_tables = min(MAX_TABLES, n_grams, 1 + lengths.max() // TABLE_PLACES)
        self._groups = np.array_split(np.arange(n_grams), n_tables)
        windows = [
            _position_bounds(positions, group, lengths, max_edits)
            for group in self._groups
        ]
        self._lowest, self._highest = np.stack(windows, axis=1)

        # Allocation is slow, so all blocks reuse these tables. The last set holds their union.
        shape = (max_blocks + 1, len(self._groups), 1 << HASH_BITS, ROW_BITS // 8)
        self._tables = np.empty(shape, np.uint8)

    def possible_pairs(
        self, rows: np.ndarray, blocks: list[np.ndarray]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block, return the probe `rows` with enough gram matches and their member bitmaps.

        Accepts up to `max_blocks` blocks of `ROW_BITS` members. Their union prefilters the probes.
        """
        block_tables = self._tables[: len(blocks)]
        for tables, members in zip(block_tables, blocks, strict=True):
            self._fill(tables, members)
        if len(blocks) > 1:
            rows, _ = self._count(
                np.bitwise_or.reduce(block_tables, out=self._tables[-1]), rows
            )
        return [self._count(tables, rows) for tables in block_tables]

    def _count(
        self, tables: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def iter_matches(chunk: np.ndarray) -> Iterator[np.ndarray]:
            for table, group in zip(tables, self._groups):
                yield from (
                    table.take(self._grams[i].take(chunk), 0, mode="wrap")
                    for i in group
                )

        if not len(rows):
            return rows, tables[0, :0]
        chunks = np.array_split(rows, 1 + len(rows) // COUNTED_ROWS)
        bitmaps = np.vstack(
            [count_exceeds(self._spare[chunk], iter_matches(chunk)) for chunk in chunks]
        )
        candidates = np.flatnonzero(reduce(np.bitwise_or, bitmaps.view(np.uint64).T))
        return rows[candidates], bitmaps[candidates]

    def _fill(self, tables: np.ndarray, members: np.ndarray) -> None:
        """For each gram group and hash, set the bits of members with that hash in the window."""
        lengths = np.fromiter(map(len, members), np.int64)
        n_bytes = np.intp(ROW_BITS // 8)
        hashes = _gram_hashes(members, lengths.max())
        columns = np.arange(len(members)) // 8
        starts = np.maximum(
            0, (self._lowest + lengths.min() * ANCHORS).max(axis=1) // 2
        )
        ends = np.maximum(
            0, (self._highest + lengths.max() * ANCHORS).min(axis=1) // 2 + 1
        )
        offsets_by_bit = [
            hashes[..., bit::8] * n_bytes + columns[bit::8] for bit in range(8)
        ]
        for table, start, end in zip(map(np.ravel, tables), starts, ends):
            table.fill(0)
            for bit, offsets in enumerate(offsets_by_bit):
                window_offsets = offsets[start:end].ravel()
                table[window_offsets] = (
                    table.take(window_offsets, mode="wrap") | 128 >> bit
                )


def _n_grams(max_edits: np.ndarray) -> int:
    return int(GRAMS_PER_EDIT * max_edits.max()) + SPARE_GRAMS


def _gram_hashes(texts: np.ndarray, width: int) -> np.ndarray:
    """Return gram hashes indexed by (start position, size, text) for the first `width` positions."""
    codes = padded_code_points(texts, width + SIZES[-1]) * 0x9E3779B1
    char_hashes = ((codes ^ codes >> 15) * 0x85EBCA6B >> 16).astype(np.uint16).T.copy()
    hashes = np.empty((width, len(SIZES), len(texts)), np.uint16)
    rolling_hash = 1
    for size in range(1, SIZES[-1] + 1):
        rolling_hash = (
            rolling_hash + char_hashes[size - 1 : size - 1 + width]
        ) * 0x9E35
        if size in SIZES:
            hashes[:, size - SIZES[0]] = rolling_hash >> 16 - HASH_BITS
    return hashes


def _select_rarest_grams(
    hashes: np.ndarray, frequencies: np.ndarray, n_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of each text's `n_grams` disjoint grams of least total frequency.

    Uses dynamic programming over split points. Each gram starts at a split point and is as long as
    the next one allows. The low bits of each total cost store a backpointer to the previous split.
    """
    width = len(hashes)
    text_indices = np.arange(hashes.shape[2])
    choices = np.arange(2 * CUT_SLACK + 1, dtype=np.int32)
    even_splits = np.arange(n_grams + 1)[:, None] * width // n_grams
    splits = np.clip(even_splits + choices - CUT_SLACK, 0, width)
    hash_costs = (
        np.minimum(frequencies, (NO_CUT >> CUT_BITS) // (n_grams + 1)).astype(np.int32)
        << CUT_BITS
    )
    costs = hash_costs.take(hashes)
    totals = np.zeros((len(choices), 1), np.int32)
    dp_table = []
    for starts, ends in pairwise(splits):
        sizes = np.minimum(ends - starts[:, None], SIZES[-1]) - SIZES[0]
        path_costs = costs[np.minimum(starts, width - 1)[:, None], np.maximum(sizes, 0)]
        path_costs += (totals >> CUT_BITS << CUT_BITS | choices[:, None])[:, None]
        path_costs[sizes < 0] = NO_CUT
        totals = path_costs.min(axis=0)
        dp_table.append(totals)
    best_path = [totals.argmin(axis=0)]
    for dp_row in reversed(dp_table):
        best_path.append(dp_row[best_path[-1], text_indices] & (1 << CUT_BITS) - 1)
    positions = np.take_along_axis(splits, np.array(best_path[::-1]), axis=1)
    sizes = np.minimum(np.diff(positions, axis=0), SIZES[-1]) - SIZES[0]
    return positions[:-1], hashes[positions[:-1], sizes, text_indices]


def _position_bounds(
    positions: np.ndarray, group: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a gram group's offset bounds from the start, middle and end, in half characters."""
    offsets = 2 * positions[group]
    start_shift = 2 * group[:, None]
    shifts = [start_shift, max_edits, 2 * (len(positions) - 1) - start_shift]
    lower = [
        (offsets - anchor * lengths - shift).min()
        for anchor, shift in enumerate(shifts)
    ]
    upper = [
        (offsets - anchor * lengths + shift).max()
        for anchor, shift in enumerate(shifts)
    ]
    return np.array(lower), np.array(upper)
