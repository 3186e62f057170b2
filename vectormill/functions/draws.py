"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike `rand` and `sample`, the values do not depend on partitioning or row order, so they are
reproducible across reruns and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from vectormill.functions.literals import quoted

DEFAULT_SEED = 42


def uniform(seed: int, *keys: str) -> Column:
    """Return a value in `[0, 1)` from the top 53 bits of a hash of the seed and key columns."""
    hash_expr = f"xxhash64({int(seed)}L, {', '.join(map(quoted, keys))})"
    return expr(f"shiftrightunsigned({hash_expr}, 11) / {2**53}D")
