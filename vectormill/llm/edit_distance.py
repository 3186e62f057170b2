"""Levenshtein distance, with a threshold check that stays fast on long, similar strings."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np

from vectormill.llm.arrays import TEXT_BATCH_CHARS, code_points, padded_code_points

ANCHOR_LENGTH = 16

# A strip of the dynamic programming (DP) matrix has one row per bit of a machine word.
STRIP, LETTER_BINS = 64, 64

# Smaller batches do not amortize the NumPy overhead per strip; larger ones exceed the CPU cache.
MIN_PAIRS, MAX_PAIRS = 64, 4096


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm.

    Each DP column is encoded as bit vectors: `vp`/`vn` and `hp`/`hn` mark the positive/negative
    vertical and horizontal deltas, and `d0` marks the zero diagonal deltas.
    """
    if len(left) < len(right):
        left, right = right, left
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    vp = mask = (1 << len(left)) - 1
    vn = 0
    for char in right:
        eq = char_masks.get(char, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp, vn = (hn | ~(d0 | hp)) & mask, hp & d0 & mask
    return len(right) + vp.bit_count() - vn.bit_count()


def edit_distances(text: str, candidates: Sequence[str]) -> np.ndarray:
    """Compute `edit_distance` to all candidates, packed into one integer with separator bits."""
    codes = code_points("\n".join(candidates) + "\n")
    offsets = np.cumsum([0, *(len(candidate) + 1 for candidate in candidates)])

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def count_bits_per_candidate(bit_vector: int) -> np.ndarray:
        packed = np.frombuffer(
            bit_vector.to_bytes(len(codes) // 8 + 1, "little"), np.uint8
        )
        bits = np.unpackbits(packed, bitorder="little")
        return np.add.reduceat(bits, offsets[:-1], dtype=np.int64)

    is_separator = np.zeros(len(codes), bool)
    is_separator[offsets[1:] - 1] = True
    mask = pack_bits(~is_separator)
    start_bits = pack_bits(np.roll(is_separator, 1))
    char_masks = {char: pack_bits(codes == ord(char)) & mask for char in set(text)}
    vp, vn = mask, 0
    for char in text:
        eq = char_masks[char] | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | (mask ^ (d0 | vp))) << 1 | start_bits
        hn = (vp & d0) << 1
        vp = (hn | (mask ^ (d0 | hp))) & mask
        vn = hp & d0 & mask
    return len(text) + count_bits_per_candidate(vp) - count_bits_per_candidate(vn)


def may_be_within(
    texts: np.ndarray, longer: np.ndarray, shorter: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return the indices of all pairs of `texts` within `max_edits`, plus a few false positives.

    Computes a banded DP matrix for all pairs together, one strip at a time. A pair is pruned once
    the diagonal through its final cell exceeds `max_edits`. Characters are binned and both strings
    get the same padding, neither of which can increase a distance.
    """
    if len(max_edits) < MIN_PAIRS:
        return np.arange(len(max_edits))
    text_ids, inverse = np.unique(np.r_[longer, shorter], return_inverse=True)
    lengths, (row_ids, col_ids) = np.fromiter(
        map(len, texts[text_ids]), np.int64
    ), np.split(inverse, 2)
    gaps = lengths[row_ids] - lengths[col_ids]
    width = STRIP * (1 + lengths.max() // STRIP)
    batches = np.array_split(
        texts[text_ids], 1 + len(text_ids) * width // TEXT_BATCH_CHARS
    )
    codes = np.vstack(
        [padded_code_points(batch, width).astype(np.uint8) for batch in batches]
    )
    codes &= LETTER_BINS - 1
    deltas = np.ones((len(gaps), width), np.int8)

    def prune_pairs(batch: np.ndarray, top: int, bottom: int) -> np.ndarray:
        behind, ahead = (
            (max_edits[batch] + gap).max() // 2 for gap in (gaps[batch], -gaps[batch])
        )
        band = slice(max(0, top - behind), bottom + ahead)
        strip = (
            codes[row_ids[batch], top:bottom],
            codes[col_ids[batch], band],
            deltas[batch, band],
        )
        new_deltas = _propagate_strip_deltas(*(array.T.copy() for array in strip))
        deltas[batch, band] = new_deltas.T
        new_deltas *= (
            band.start + np.arange(len(new_deltas))[:, None] < bottom - gaps[batch]
        )
        prefix = deltas[batch, : band.start].sum(axis=1, dtype=np.int32)
        return batch[
            bottom + prefix + new_deltas.sum(axis=0, dtype=np.int32) <= max_edits[batch]
        ]

    # Batch pairs with similar length differences to keep the band narrow.
    candidates = np.argsort(gaps)
    candidates = candidates[gaps[candidates] <= max_edits[candidates]]
    for top in range(0, width, STRIP):
        if len(candidates) >= MIN_PAIRS:
            batches = np.array_split(candidates, 1 + len(candidates) // MAX_PAIRS)
            candidates = np.concatenate(
                [prune_pairs(batch, top, top + STRIP) for batch in batches]
            )
    return candidates


def _propagate_strip_deltas(
    row_codes: np.ndarray, col_codes: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Propagate each pair's horizontal DP deltas from the top of a strip to its bottom."""
    offsets = np.arange(row_codes.shape[1]) * LETTER_BINS
    char_masks = np.zeros(len(offsets) * LETTER_BINS, np.uint64)
    for i, codes in enumerate(row_codes):
        char_masks[offsets + codes] |= 1 << i
    vn = np.zeros(len(offsets), np.uint64)
    vp, new_deltas = ~vn, np.empty_like(deltas)
    for i, (codes, hp_carry, hn_carry) in enumerate(
        zip(col_codes, deltas > 0, deltas < 0)
    ):
        eq = char_masks.take(offsets + codes) | vn | hn_carry
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        new_deltas[i] = (hp >> STRIP - 1) - (hn >> STRIP - 1)
        hp, hn = hp << 1 | hp_carry, hn << 1 | hn_carry
        vp, vn = hn | ~(d0 | hp), hp & d0
    return new_deltas


def allowed_edits(longer_length: int, min_similarity: float) -> int:
    """Return the maximum edit count for which `1 - edits / longer_length >= min_similarity`."""
    return int(round((1 - min_similarity) * longer_length, 6))


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Check exactly whether the distance is at most `max_edits`. Cheap bounds decide most cases."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        _upper_bound(left, right) <= max_edits
        or edit_distance(*_trim_common_affixes(left, right)) <= max_edits
    )


def _trim_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the distance by anchoring the alignment at common substrings."""
    left, right = _trim_common_affixes(left, right)
    if len(left) >= 2 * ANCHOR_LENGTH:
        for split in (len(left) // 2, len(left) // 3, len(left) // 4):
            anchor, expected = left[split : split + ANCHOR_LENGTH], split * len(
                right
            ) // len(left)
            nearby = {
                right.find(anchor, expected),
                right.rfind(anchor, 0, expected + len(anchor)),
            }
            if positions := sorted(nearby - {-1}):
                match_pos = min(positions, key=lambda pos: abs(pos - expected))
                prefix_cost = _upper_bound(left[:split], right[:match_pos])
                return prefix_cost + _upper_bound(left[split:], right[match_pos:])
    return edit_distance(left, right)
