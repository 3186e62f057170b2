"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate number of code points per text batch, independent of Spark's batch size.
TEXT_BATCH_CHARS = 1 << 18


def iter_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Iterate over the strings in an Arrow column, treating nulls as empty strings."""
    return (value.as_py() or "" for value in column)


def batch_texts(
    texts: Iterable[str], max_chars: int = TEXT_BATCH_CHARS
) -> Iterator[list[str]]:
    """Batch consecutive texts, yielding each batch once it reaches `max_chars` code points."""
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += len(text) + 1
        if n_chars >= max_chars:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def padded_code_points(texts: Sequence[str], width: int) -> np.ndarray:
    """Return one row of code points per text, truncated or zero-padded to `width`."""
    return np.array(texts, f"U{width}").view(np.uint32).reshape(-1, width)


class CharacterTable:
    """Lookup table from code points to positive integers, computed lazily once per character."""

    def __init__(self, rule: Callable[[str], int]) -> None:
        self._rule = rule
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        codes = code_points(text)
        mapped = self._table.take(codes)
        if mapped.all():
            return mapped
        uncached = np.unique(codes[mapped == 0])
        self._table[uncached] = [self._rule(chr(code)) for code in uncached.tolist()]
        return self._table.take(codes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def gram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each n-gram in `symbols`."""
    count = max(0, len(symbols) - n + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes += symbols[offset : offset + count]
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by `len(keys)`."""
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(keys)]])
        if len(keys)
        else np.zeros(1, np.int64)
    )


def run_slices(keys: np.ndarray) -> Iterator[slice]:
    return (slice(*bounds) for bounds in pairwise(run_bounds(keys).tolist()))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_column(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *rows])
    )


def list_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Return the rows of a list column as NumPy views. The column must not contain nulls."""
    rows = []
    for chunk in column.chunks:
        values = chunk.values.to_numpy()
        rows += [
            values[start:end] for start, end in pairwise(chunk.offsets.to_pylist())
        ]
    return rows
