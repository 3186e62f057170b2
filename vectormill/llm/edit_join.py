"""Exact edit similarity join over the strings of one task, with no false negatives.

Candidates come from an n-gram count filter. An edit changes at most one of a string's disjoint
n-grams, so after `k` edits all but `k` occur in the other string, within `k / 2` positions of their
original offset from the centre. Pairs missing more are pruned, and the rest are verified by edit
distance. Before that, each string skips blocks ruled out by length, character histograms or a quick
count over a subset of its n-grams (the rarest ones, for large inputs). Block sizes, n-gram sizes,
steps and hash collisions affect only performance.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from math import gcd

import numpy as np

from vectormill.llm.arrays import TEXT_BATCH_CHARS, code_points, gram_hashes, run_slices
from vectormill.llm.bit_counts import ALL_BITS, COUNTED_ROWS, count_exceeds
from vectormill.llm.edit_distance import (
    allowed_edits,
    edit_distances,
    may_be_within,
    within_edits,
)
from vectormill.llm.letter_mix import LetterHistograms
from vectormill.llm.rare_grams import ROW_BITS, RareGramIndex

PROBE_BLOCK = 65536
MEMBER_BLOCK = ROW_BITS
BLOCK_CHARS = 1 << 25
NO_GRAM = 0

# Minimum number of probes and members at which the rare n-gram prefilter is worthwhile.
MANY_STRINGS = 2000

# Members per bit in the rare n-gram index, keyed by minimum string length.
MEMBERS_PER_BIT = {0: 3, 290: 2, 750: 1}

# If the prefilter leaves more pairs in a member block, run the full count filter on those probes.
MAX_UNCOUNTED_PAIRS = 4000

# Unpack candidates for this many probes at a time to limit memory use, even in dense clusters.
LISTED_PROBES = 256

# Approximate number of characters per candidate verification batch.
TESTED_CHARS = 1 << 24

# Skip the prefix check for candidate batches of at most this many characters.
QUICK_CHARS = 1500

# Adjacent positions share one lookup table of member n-grams.
MIN_STRIDE, MAX_TABLES = 16, 21

# Use fewer hash bits for short strings so that their tables fit in the CPU cache.
MAX_HASH_BITS, HASHES_PER_GRAM = 16, 16

# N-gram sizes that prune fastest, keyed by minimum string length. They do not affect the result.
GRAM_SIZES = {0: range(2, 4), 64: range(3, 4), 400: range(4, 5), 1500: range(3, 7)}

# Position step for a coarse first pass, which prunes most probes before the full count.
FIRST_STEPS = {0: 2, 64: 3, 400: 2, 1200: 1}


def link_similar(
    texts: Sequence[str],
    roots: np.ndarray,
    probes: np.ndarray,
    members: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Return `roots` after merging each probe with all similar members that precede it.

    Strings are ordered by length, then root.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    texts, order, roots = (
        np.array(texts, object),
        np.lexsort((roots, lengths)),
        roots.copy(),
    )
    probe_ranks = np.flatnonzero(probes[order])
    member_ranks = np.flatnonzero(members[order])
    members = order[member_ranks]
    histograms = LetterHistograms(texts)
    probe_ranks = probe_ranks[histograms.order(order[probe_ranks])]
    for ranks in _split_blocks(probe_ranks, _block_size(PROBE_BLOCK, lengths.max())):
        block = order[ranks]
        max_edits = np.array(
            [allowed_edits(len(text), min_similarity) for text in texts[block]]
        )
        starts = np.searchsorted(lengths[members], lengths[block] - max_edits)
        ends = np.searchsorted(member_ranks, ranks)
        positions = np.arange(starts.min(), ends.max())
        positions = positions[histograms.order(members[positions])]
        candidates = members[positions]
        if (
            not len(candidates)
            or (roots[np.r_[block, candidates]] == roots[block[0]]).all()
        ):
            continue
        gram_filter = _GramFilter(texts[block], max_edits, texts[candidates])
        pending = np.zeros((0, 3), int)
        batch_size = 1 + TESTED_CHARS // max(QUICK_CHARS, lengths[block].max())
        for chunk in _split_blocks(positions, gram_filter.block_size):
            member_ids = members[chunk]
            rows = np.flatnonzero((starts <= chunk.max()) & (ends > chunk.min()))
            if (roots[member_ids] == roots[member_ids[0]]).all():
                rows = rows[roots[block[rows]] != roots[member_ids[0]]]
            rows = rows[
                histograms.least_edits(block[rows], member_ids) <= max_edits[rows]
            ]
            for active, cols, mask in gram_filter.possible_pairs(
                rows, texts[member_ids]
            ):
                mask &= (starts[active, None] <= chunk[cols]) & (
                    ends[active, None] > chunk[cols]
                )
                mask &= roots[block[active], None] != roots[member_ids[cols]]
                i, j = np.divmod(np.flatnonzero(mask), len(cols))
                pairs = np.c_[
                    block[active[i]], member_ids[cols[j]], max_edits[active[i]]
                ]
                if len(pending := np.vstack([pending, pairs])) >= batch_size:
                    _verify_pairs(texts, roots, pending, batch_size)
                    pending = pending[:0]
        _verify_pairs(texts, roots, pending, batch_size)
    return roots


def _split_blocks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _block_size(max_size: int, max_length: int) -> int:
    """Return a block size that shrinks for long strings, in multiples of 8 for bit packing."""
    return min(max_size, 8 * (1 + BLOCK_CHARS // 8 // max_length))


class _GramFilter:
    """N-gram count filter that matches one block of probes against successive member blocks."""

    def __init__(
        self, probes: np.ndarray, max_edits: np.ndarray, members: np.ndarray
    ) -> None:
        width = max(map(len, probes))
        self._probes = probes
        self._sizes = _lookup_by_length(GRAM_SIZES, width)
        self._allowed = max_edits
        self._steps = sorted(
            {gcd(_lookup_by_length(FIRST_STEPS, width), self._sizes[0]), 1}
        )[::-1]
        self._bits = min(
            MAX_HASH_BITS, (HASHES_PER_GRAM * len(self._sizes) * width).bit_length()
        )
        self._rare = None
        self._together = _block_size(MEMBER_BLOCK, width)
        members_per_bit = 1
        if min(len(probes), len(members)) >= MANY_STRINGS and RareGramIndex.suit(
            probes, max_edits
        ):
            members_per_bit = _lookup_by_length(MEMBERS_PER_BIT, width)
            self._rare = RareGramIndex(probes, max_edits, members, members_per_bit)
        self.block_size = members_per_bit * self._together

    @cached_property
    def _grams(self) -> np.ndarray:
        return _centred_grams(self._probes, self._sizes, self._bits)

    def possible_pairs(
        self, rows: np.ndarray, members: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (subset of `rows`, indices into `members`, candidate pair mask)."""
        if not len(rows):
            return
        blocks = _split_blocks(np.arange(len(members)), self._together)
        if self._rare:
            prefiltered = self._rare.possible_pairs(
                rows, [members[cols] for cols in blocks]
            )
        else:
            prefiltered = [(rows, None)]
        for cols, (active, bits) in zip(blocks, prefiltered, strict=True):
            if bits is None or np.bitwise_count(bits).sum() > MAX_UNCOUNTED_PAIRS:
                active, bits = self._counted_pairs(active, members[cols])
            for batch, bitmap in zip(
                _split_blocks(active, LISTED_PROBES), _split_blocks(bits, LISTED_PROBES)
            ):
                yield batch, cols, np.unpackbits(bitmap, axis=1, count=len(cols)).view(
                    bool
                )

    def _counted_pairs(
        self, rows: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `rows` that pass the count filter and a bitmap of their candidate members."""
        candidates = np.zeros((0, (len(members) + 7) // 8), np.uint8)
        if len(rows):
            absence_tables = self._lacking(
                members, (int(self._allowed[rows].max()) + 1) // 2
            )
        for step in self._steps:
            if len(rows):
                misses = partial(
                    _missing_grams, self._sizes, step, self._grams, absence_tables
                )
                batches = np.array_split(rows, 1 + len(rows) // COUNTED_ROWS)
                pruned = [
                    count_exceeds(self._allowed[batch], misses(batch))
                    for batch in batches
                ]
                candidates = ~np.vstack(pruned)
                has_candidates = candidates.any(axis=1)
                rows = rows[has_candidates]
                candidates = candidates[has_candidates]
        return rows, candidates

    def _lacking(self, members: np.ndarray, max_shift: int) -> list[np.ndarray]:
        """Map probe position and hash to a bitmap of members with no match within `max_shift`."""
        grams = _centred_grams(members, self._sizes, self._bits)
        width = len(self._grams)
        n_bytes = (len(members) + 7) // 8
        stride = max(MIN_STRIDE, max_shift // 2, width // MAX_TABLES + 1)
        starts = range(
            len(grams) // 2 - width // 2, len(grams) // 2 + (width + 1) // 2, stride
        )
        tables = np.full((len(starts), 1 << self._bits, n_bytes), ALL_BITS, np.uint8)
        for bit in range(8):
            offsets = grams[:, :, bit::8].astype(np.intp) * n_bytes
            offsets += np.arange(offsets.shape[2])
            for table, start in zip(tables, starts):
                window = offsets[
                    max(0, start - max_shift) : max(0, start + stride + max_shift)
                ]
                table.ravel()[window.ravel()] &= ALL_BITS ^ 128 >> bit
        tables[:, NO_GRAM] = 0
        return [table for table in tables for _ in range(stride)]


def _lookup_by_length[T](choices: dict[int, T], length: int) -> T:
    return choices[max(min_length for min_length in choices if min_length <= length)]


def _centred_grams(texts: np.ndarray, sizes: range, bits: int) -> np.ndarray:
    """Return n-gram hashes of the centre-aligned texts, indexed by (end position, size, text)."""
    width, offset = max(map(len, texts)), 0
    grams = np.full((width, len(sizes), len(texts)), NO_GRAM, np.uint16)
    for batch in _split_blocks(texts, max(1, TEXT_BATCH_CHARS // width)):
        lengths = np.fromiter(map(len, batch), np.int64, len(batch))
        starts, positions = width // 2 - lengths // 2, np.arange(width)[:, None]
        padded = (
            (" " * start + text).ljust(width)
            for start, text in zip(starts.tolist(), batch)
        )
        codes = code_points("".join(padded) + " " * sizes[-1])
        for i, size in enumerate(sizes):
            hashes = (
                gram_hashes(codes, size)[: len(batch) * width] >> 64 - bits
            ).astype(np.uint16)
            in_bounds = (positions >= starts) & (positions <= starts + lengths - size)
            out = grams[size - 1 :, i, offset : offset + len(batch)]
            out[:] = np.where(in_bounds, hashes.reshape(-1, width).T, NO_GRAM)[
                : len(out)
            ]
        offset += len(batch)
    return grams


def _missing_grams(
    sizes: range,
    step: int,
    grams: np.ndarray,
    absence_tables: list[np.ndarray],
    rows: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield bitmaps with one bit per pair that sum to the probe's count of disjoint missing n-grams.

    Only the probes at `rows` are checked, at every `step`-th position. `step` must divide the
    smallest n-gram size, and sizes that it does not divide are skipped.
    """

    def lookup_missing(pos: int, size: int) -> np.ndarray:
        return absence_tables[pos].take(grams[pos, size - sizes[0]].take(rows), axis=0)

    last, sizes = len(grams) - 1, sizes[::step]
    positions = range(last % step, last + 1, step)
    if step == sizes[-1]:
        yield from (lookup_missing(pos, step) for pos in positions)
        return
    eligible = np.full((len(rows), absence_tables[0].shape[1]), ALL_BITS, np.uint8)
    recent_misses = deque([~eligible] * sizes[-1], sizes[-1] // step)
    for pos in positions:
        # Count an n-gram ending here if it is missing and overlaps none already counted.
        missing = lookup_missing(pos, sizes[-1])
        for size in sizes[-2::-1]:
            missing &= ~recent_misses[-size // step]
            missing |= lookup_missing(pos, size)
        missing &= eligible
        eligible ^= missing
        recent_misses.append(missing)

        # A window of the smallest size has at most one counted n-gram, so one bitmap covers it.
        if (last - pos) % sizes[0] == 0:
            yield ~eligible
        eligible ^= recent_misses[-sizes[0] // step]


def _verify_pairs(
    texts: np.ndarray, roots: np.ndarray, pairs: np.ndarray, batch_size: int
) -> None:
    """Prefilter and verify (probe, candidate, max_edits) rows, about `batch_size` at a time.

    If they fill several batches, one pair per probe is processed first to merge dense clusters early.
    """
    batches = [pairs]
    if len(pairs) >= 2 * batch_size:
        first_idx = np.unique(pairs[:, 0], return_index=True)[1]
        batches = _split_blocks(pairs[first_idx], batch_size) + _split_blocks(
            np.delete(pairs, first_idx, 0), batch_size
        )
    for batch in batches:
        probes, candidates, max_edits = batch[
            roots[batch[:, 0]] != roots[batch[:, 1]]
        ].T
        remaining = may_be_within(texts, probes, candidates, max_edits)
        remaining = remaining[np.argsort(probes[remaining])]
        for group in (remaining[run] for run in run_slices(probes[remaining])):
            _verify(
                texts,
                roots,
                probes[group[0]],
                candidates[group],
                int(max_edits[group[0]]),
            )


def _verify(
    texts: np.ndarray,
    roots: np.ndarray,
    probe: int,
    candidates: np.ndarray,
    max_edits: int,
) -> None:
    """Merge the components of `probe` and each candidate within `max_edits`, updating `roots`.

    Removing equal-length suffixes from two strings never increases their distance, so comparing
    prefixes prunes most pairs. One string per root is checked first to merge dense clusters early.
    """
    text = texts[probe]
    candidates = candidates[roots[candidates] != roots[probe]]
    suffix_len = max(0, len(text) - 8 - 8 * max_edits // 5)
    first_idx = np.unique(roots[candidates], return_index=True)[1]
    for pending in (candidates[first_idx], np.delete(candidates, first_idx)):
        for batch in _split_blocks(pending, max(1, TEXT_BATCH_CHARS // len(text))):
            if not len(batch := batch[roots[batch] != roots[probe]]):
                continue
            if len(batch) * len(text) > QUICK_CHARS:
                prefixes = [
                    candidate[: len(candidate) - suffix_len]
                    for candidate in texts[batch]
                ]
                batch = batch[
                    edit_distances(text[: len(text) - suffix_len], prefixes)
                    <= max_edits
                ]
            for candidate in batch:
                min_root, max_root = sorted(roots[[probe, candidate]])
                if min_root != max_root and within_edits(
                    text, texts[candidate], max_edits
                ):
                    roots[roots == max_root] = min_root
