"""SimHash signatures of normalised lines, and a pigeonhole similarity join on Hamming distance.

If 64 bits are split into `max_bits + 1` blocks, two signatures that differ in at most `max_bits`
bits match on at least one block. This applies recursively to the remaining bits (Manku et al.,
2007). Blocks are nested until random collisions leave only a few signatures per bucket, first
through a shuffle and then within each task. No similar pair is missed at any input size.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from vectormill.frames import Materializer
from vectormill.functions.literals import nested_literal
from vectormill.llm.arrays import (
    CharacterTable,
    gram_hashes,
    concat_ranges,
    run_bounds,
    mix64,
)
from vectormill.llm.components import union_roots
from vectormill.llm.spreading import broadcast_if_small, map_group_batches

# Very long lines contain most of a language's short n-grams, so they need longer ones to differ.
# Signatures are not comparable across the LONG_LINE threshold, so distance cannot exclude such pairs.
GRAM, LONG_GRAM, LONG_LINE = 5, 32, 10_000
BLANK, NEWLINE = ord(" "), ord("\n")

# Target sizes of shuffle buckets and comparison buckets, assuming random signatures.
SHUFFLED_BUCKET, COMPARED_BUCKET = 100_000, 8

# Buckets above these sizes are assumed to be near duplicates and are grouped without comparison.
SHUFFLED_CROWD, COMPARED_CROWD = 4_000_000, 1000

GRAM_BITS = 40
ONE_PER_BYTE, MAX_BYTE = 0x0101010101010101, 255


class LineSimHasher:
    """Normalises lines and computes their SimHash signatures in batches.

    Normalisation lowercases the text and collapses separators between words into a single space.
    """

    def __init__(self) -> None:
        self._folded = CharacterTable(_normalize_char)

    def normal_forms(self, lines: str) -> list[str]:
        return self._normalised(lines).tobytes().decode("utf-32-le").split("\n")[:-1]

    def sign(self, lines: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the line number, 64-bit hash and SimHash of each non-empty normalised line.

        Features are the distinct character n-grams. A line with none uses its hash as its signature.
        """
        codes = self._normalised(lines)
        ends = np.flatnonzero(codes == NEWLINE)
        starts = np.r_[0, ends[:-1] + 1]
        line_numbers = np.flatnonzero(ends > starts)
        starts, ends = starts[line_numbers], ends[line_numbers]
        line_codes = (
            codes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, line_codes), np.uint64, len(line_numbers)
        )

        hashes = gram_hashes(codes, GRAM)
        is_long = ends - starts > LONG_LINE
        for start, end in zip(starts[is_long], ends[is_long]):
            hashes[start : end - LONG_GRAM + 1] = gram_hashes(
                codes[start:end], LONG_GRAM
            )
        n_grams = np.maximum(0, ends - starts - np.where(is_long, LONG_GRAM, GRAM) + 1)
        grams = hashes[concat_ranges(starts, n_grams)] >> (64 - GRAM_BITS)
        grams |= np.repeat(
            np.arange(len(line_numbers), dtype=np.uint64) << GRAM_BITS, n_grams
        )
        grams.sort()
        grams = grams[run_bounds(grams)[:-1]]
        features = mix64(grams & ((1 << GRAM_BITS) - 1))
        signatures = digests.copy()
        signatures[n_grams > 0] = _majority_bits(
            features, run_bounds(grams >> GRAM_BITS)
        )
        return line_numbers, digests.view(np.int64), signatures.view(np.int64)

    def _normalised(self, lines: str) -> np.ndarray:
        codes = self._folded(f"\n{lines}\n")
        codes = codes[1:][(codes[1:] != BLANK) | (codes[:-1] > BLANK)]
        return codes[np.r_[(codes[:-1] != BLANK) | (codes[1:] != NEWLINE), True]]


def hamming_distance(left: np.ndarray, right: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def build_nested_masks(base_mask: int, max_bits: int, target_bits: float) -> list[int]:
    """Extend `base_mask` into masks of at least `target_bits` bits.

    Similar signatures that match on `base_mask` also match on at least one returned mask.
    """
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    if 64 - len(free_bits) >= target_bits or len(free_bits) <= max_bits:
        return [base_mask]
    bounds = [len(free_bits) * block // (max_bits + 1) for block in range(max_bits + 2)]
    weights = [-(1 << 63) if bit == 63 else 1 << bit for bit in free_bits]
    blocks = [base_mask | sum(weights[start:end]) for start, end in pairwise(bounds)]
    return sorted(
        {
            mask
            for block in blocks
            for mask in build_nested_masks(block, max_bits, target_bits)
        }
    )


def group_similar_signatures(
    signatures: DataFrame, max_bits: int, materialize: Materializer
) -> DataFrame:
    """Cluster materialized, distinct signatures by similarity into (group, signature) rows."""
    n_signatures = max(1, signatures.count())
    masks = build_nested_masks(
        0, max_bits, max(1, math.log2(n_signatures / SHUFFLED_BUCKET))
    )
    bucket = expr("xxhash64(mask, signature & mask)")
    rows = signatures.select(
        "signature", explode(nested_literal(masks, "array<bigint>")).alias("mask")
    )
    hot_rows = rows.select(bucket.alias("group"), "signature").limit(0)
    if n_signatures > SHUFFLED_CROWD:
        sizes = rows.groupBy(bucket.alias("group")).count()
        hot_buckets = broadcast_if_small(
            materialize(sizes.filter(col("count") > SHUFFLED_CROWD))
        )
        hot_rows = rows.join(hot_buckets, bucket == col("group")).select(
            "group", "signature"
        )
        rows = rows.join(hot_buckets, bucket == col("group"), "left_anti")
    compare = partial(
        _group_buckets, max_bits, math.log2(n_signatures / COMPARED_BUCKET)
    )
    grouped = map_group_batches(rows, bucket, compare, "group bigint, signature bigint")
    return grouped.union(hot_rows)


def _group_buckets(
    max_bits: int, target_bits: float, table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Label each connected component of similar signatures with its minimum signature."""
    masks = table["mask"].to_numpy()
    all_signatures = table["signature"].to_numpy()
    for base_mask in np.unique(masks).tolist():
        signatures = np.sort(all_signatures[masks == base_mask])
        roots = np.arange(len(signatures))
        for mask in build_nested_masks(base_mask, max_bits, target_bits):
            for left, right in _find_similar_pairs(signatures, mask, max_bits):
                union_roots(roots, left, right)
        has_match = np.bincount(roots)[roots] > 1
        columns = {
            "group": signatures[roots[has_match]],
            "signature": signatures[has_match],
        }
        yield pa.record_batch(columns)


def _find_similar_pairs(
    signatures: np.ndarray, mask: int, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of similar signatures, comparing at increasing offsets in each bucket."""
    order = np.argsort(signatures & mask)
    signatures = signatures[order]
    bounds = run_bounds(signatures & mask)
    sizes = np.diff(bounds)
    positions = np.arange(len(signatures))
    n_following = np.repeat(bounds[1:], sizes) - positions - 1
    in_hot_bucket = np.repeat(sizes > COMPARED_CROWD, sizes)
    yield order[in_hot_bucket], order[(positions + n_following)[in_hot_bucket]]
    positions, offset = positions[~in_hot_bucket], 1
    while len(positions := positions[n_following[positions] >= offset]):
        distances = hamming_distance(
            signatures[positions], signatures[positions + offset]
        )
        if len(matches := positions[distances <= max_bits]):
            yield order[matches], order[matches + offset]
        offset += 1


def _majority_bits(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each run of features, counting eight bits per addition."""
    starts = np.union1d(bounds[:-1], np.arange(0, len(features), MAX_BYTE))
    lanes = [
        np.add.reduceat((features >> bit) & ONE_PER_BYTE, starts) for bit in range(8)
    ]
    counters = np.stack(lanes, axis=1).view(np.uint8)
    votes = np.add.reduceat(
        counters, np.searchsorted(starts, bounds[:-1]), dtype=np.int64
    )
    return np.packbits(2 * votes > np.diff(bounds)[:, None]).view(np.uint64)


def _normalize_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return ord(character.lower()[0])
    return NEWLINE if character == "\n" else BLANK
