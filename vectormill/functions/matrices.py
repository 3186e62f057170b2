"""Helpers for processing vector columns as NumPy matrices on executors.

Spark SQL has no matrix multiplication or binary search, and its higher-order functions are
interpreted one element at a time. Steps that need either operation process each Arrow batch as a
matrix, while Spark partitions the rows and combines the results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target number of values per intermediate array, small enough to fit in the CPU cache.
BLOCK_VALUES = 1 << 15


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix view with one row per vector, raising if any vector is invalid."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten()
    if not (vectors.null_count or values.null_count):
        np_values = values.to_numpy()
        if (vectors.value_lengths().to_numpy() == dim).all() and np.isfinite(
            np_values
        ).all():
            return np_values.reshape(-1, dim)
    raise ValueError(f"every vector must have exactly {dim} elements, all finite")


def get_labels(batch: pa.RecordBatch) -> np.ndarray:
    if batch["label"].null_count:
        raise ValueError("every training row must have a label")
    return batch["label"].to_numpy()


def to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def digest(*arrays: np.ndarray) -> str:
    """Return a SHA-256 hex digest of the arrays' shapes and values."""
    hasher = hashlib.sha256()
    for array in arrays:
        hasher.update(str(array.shape).encode() + array.astype("<f8").tobytes())
    return hasher.hexdigest()


def row_blocks(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Return row slices that bound the size of intermediate arrays of the given width."""
    step = max(16, BLOCK_VALUES // max(1, values_per_row))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def matrix_udf(
    compute: Callable[..., pa.Array], dim: int, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a vector column and any extra columns. Null vectors produce null.

    `compute` receives a batch of vectors as a matrix, followed by the extra columns as 1D arrays.
    """

    def evaluate(*columns: pa.Array) -> pa.Array:
        vectors, *extra_cols = columns
        if not vectors.null_count:
            return compute(
                to_matrix(vectors, dim), *(column.to_numpy() for column in extra_cols)
            )
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        results = evaluate(*(column.filter(not_null) for column in columns))
        return results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    evaluate.__name__ = compute.__name__
    return arrow_udf(evaluate, return_type)
