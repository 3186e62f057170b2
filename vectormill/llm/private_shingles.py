"""Corpus-wide counts of the shingles that occur in exactly one set.

Shingles are shuffled in arrays at 12 bytes per shingle, and are deduplicated within each batch.
Truncated hashes may collide, which can only cause an undercount.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectormill.batches import BatchStream
from vectormill.frames import task_slots
from vectormill.llm.arrays import run_bounds, iter_texts
from vectormill.llm.shingles import set_digest, shingle_set

SHINGLES_PER_BUCKET = 4_000_000
BUCKETS_PER_SLOT = 8
SHARED = 0


def count_exclusive_shingles(
    texts: DataFrame, width: int, fraction: float, n_shingles: int
) -> DataFrame:
    """Return `n_private`, a lower bound on the exclusive shingle count, for each set's `digest`.

    Only a `fraction` of the hash range is counted. `n_shingles` is the total size of all sets.
    """
    min_buckets = math.ceil(fraction * n_shingles / SHINGLES_PER_BUCKET)
    n_buckets = max(min_buckets, BUCKETS_PER_SLOT * task_slots(texts.sparkSession))
    bucketize = partial(_bucket_shingles, width, round(fraction * 2**64), n_buckets)
    bucketed = texts.select("text").mapInArrow(
        bucketize, "bucket int, keys array<int>, owners array<long>"
    )
    counts = bucketed.groupBy("bucket").applyInArrow(
        _count_bucket, "digest bigint, n bigint"
    )
    return counts.groupBy("digest").agg(F.sum("n").alias("n_private"))


def _bucket_shingles(
    width: int, limit: int, n_buckets: int, batches: BatchStream
) -> BatchStream:
    for batch in filter(len, batches):
        sets = (shingle_set(text, width) for text in iter_texts(batch["text"]))
        sampled_sets = {set_digest(s)[0]: s[s.view(np.uint64) < limit] for s in sets}
        hashes = np.concatenate(list(sampled_sets.values())).view(np.uint64)
        owners = np.repeat(list(sampled_sets), [len(s) for s in sampled_sets.values()])
        keys, owners = _exclusive_owners(
            hashes % n_buckets << 32 | hashes >> 24 & 0xFFFFFFFF, owners
        )
        bounds = run_bounds(buckets := (keys >> 32).astype(np.int32))
        yield pa.record_batch(
            {
                "bucket": buckets[bounds[:-1]],
                "keys": pa.ListArray.from_arrays(bounds, keys.astype(np.int32)),
                "owners": pa.ListArray.from_arrays(bounds, owners),
            }
        )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    flattened = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "owners")
    )
    _, owners = _exclusive_owners(*flattened)
    digests, counts = np.unique(owners[owners != SHARED], return_counts=True)
    return pa.table({"digest": digests, "n": counts})


def _exclusive_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's owner, or `SHARED` if it has several."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = run_bounds(keys)[:-1]
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return keys[starts], np.where(min_owner == max_owner, min_owner, SHARED)
