"""Global row indexes, running totals and top-N rows without a single-partition sort.

Rows are range-partitioned on boundaries drawn from a sample of the sort keys. Each task processes
one range and adds the total of the preceding ranges as an offset. Boundaries use the full sort key,
so a skewed value in the first column is spread over many ranges. A row's range depends only on its
key, so task retries are deterministic. All sorts are ascending, with nulls first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType, StructType

from vectormill.frames import with_pushdown_barrier, partition_count, task_slots
from vectormill.functions.draws import DEFAULT_SEED
from vectormill.functions.literals import nested_literal, quoted

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 1 << 16
SAMPLED_KEYS_PER_RANGE = 200
MAX_SAMPLED_KEYS = 1 << 20

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
IDS_PER_PARTITION = 1 << 33

# The largest top-N result that is indexed in a single task.
MAX_LISTED_ROWS = 100_000

# Row budget per top-N merge task. It determines the fan-in, which is always at least two.
MAX_MERGED_ROWS = 500_000


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions rows by `key` into `2 ** depth` similar-sized ranges that begin at `starts`."""

    key: StructType
    starts: Column
    depth: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        n_rows: int | None = None,
        rows_per_range: int | None = None,
    ) -> RangePartitioner:
        """Build a partitioner from evenly spaced distinct keys in a bounded-size sample."""
        n_rows = df.count() if n_rows is None else n_rows
        required_ranges = n_rows / (rows_per_range or ROWS_PER_RANGE)
        target_ranges = min(
            max(2, task_slots(df.sparkSession), required_ranges), MAX_RANGES
        )
        depth = math.ceil(math.log2(target_ranges))
        sample_size = min(SAMPLED_KEYS_PER_RANGE << depth, MAX_SAMPLED_KEYS)

        keys_df = df.selectExpr(*map(quoted, order_by))
        sample = keys_df.sample(
            min(1.0, sample_size / max(1, n_rows)), DEFAULT_SEED
        ).toArrow()
        distinct_keys = sample.group_by(list(order_by)).aggregate([])
        sort_order = [(key, "ascending") for key in order_by]
        sorted_keys = distinct_keys.sort_by(sort_order, null_placement="at_start")
        indices = (np.arange(1 << depth) * len(sorted_keys)) >> depth
        starts = (
            sorted_keys.take(indices).to_pylist()
            if len(sorted_keys)
            else [None] * len(indices)
        )
        key_type = keys_df.schema.toNullable()
        return cls(key_type, nested_literal(starts, ArrayType(key_type)), depth)

    def __len__(self) -> int:
        return 1 << self.depth

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `_range` by binary search, one bit per step. It is non-decreasing in the key."""
        key = expr(f"struct({_column_list_sql(self.key.names)})").cast(self.key)
        ranged_df = df.withColumns(
            {"_starts": self.starts, "_key": key, "_range": lit(0)}
        )
        for bit in reversed(range(self.depth)):
            probe_sql = f"_range + {1 << bit}"
            range_sql = (
                f"if(_key >= _starts[{probe_sql}], {probe_sql}, _range) AS _range"
            )
            ranged_df = ranged_df.selectExpr("* EXCEPT (_range)", range_sql)
        result_df = ranged_df.selectExpr(
            "* EXCEPT (_starts, _key, _range)", "_range AS _found"
        )
        return with_pushdown_barrier(result_df, "_found", "_range").drop("_found")

    def earlier_total(self, ranged_df: DataFrame, weight: str = "1") -> Column:
        """Sum the SQL expression `weight` over all ranges before a row's own. Scans `ranged_df`."""
        totals = dict(ranged_df.groupBy("_range").agg(expr(f"sum({weight})")).collect())
        offsets = accumulate(
            (totals.get(index, 0) for index in range(len(self))), initial=0
        )
        return nested_literal(list(offsets), "array<bigint>")[col("_range")]

    def partition(self, ranged_df: DataFrame) -> DataFrame:
        """Repartition into one partition per `_range`, in range order."""
        return ranged_df.repartitionById(len(self), "_range")


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_pos",
    n_rows: int | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row index.

    The `order_by` columns should form a unique key. The output partitions follow the sort order.
    Pass `n_rows`, an upper estimate of the row count, to avoid counting the table.
    """
    partitioner = RangePartitioner.of(df, order_by, n_rows)
    ranged_df = partitioner.assign(df)
    sorted_df = partitioner.partition(ranged_df).sortWithinPartitions(
        *map(quoted, order_by)
    )
    # This id is deterministic here because every partition is exactly one sorted range.
    local_index = expr(f"monotonically_increasing_id() % {IDS_PER_PARTITION}L")
    return sorted_df.withColumn(
        name, partitioner.earlier_total(ranged_df) + local_index
    ).drop("_range")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: str, name: str
) -> DataFrame:
    """Add the sum of the integer column `weight` over all preceding rows."""
    partitioner = RangePartitioner.of(df, order_by)
    ranged_df = partitioner.assign(df)
    local_total = expr(preceding_sum_sql(weight, ["_range"], order_by))
    total = partitioner.earlier_total(ranged_df, quoted(weight)) + local_total
    return partitioner.partition(ranged_df).withColumn(name, total).drop("_range")


def preceding_sum_sql(
    weight: str, group: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build SQL to sum `weight` over a group's preceding rows. Each group must fit in one task."""
    window = f"PARTITION BY {_column_list_sql(group)} ORDER BY {_column_list_sql(order_by)} ROWS UNBOUNDED PRECEDING"
    return f"(sum({quoted(weight)}) OVER ({window}) - {quoted(weight)})"


def top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows, merging per-partition results with a bounded fan-in."""
    sort_columns = list(map(quoted, order_by))
    n_tasks = partition_count(df)
    fan_in = max(2, MAX_MERGED_ROWS // max(1, limit))
    while n_tasks > fan_in:
        n_tasks = math.ceil(n_tasks / fan_in)
        within_limit = f"monotonically_increasing_id() % {IDS_PER_PARTITION}L < {limit}"
        top_df = df.sortWithinPartitions(sort_columns).filter(within_limit)
        keyed_df = top_df.selectExpr(
            "*", f"int(spark_partition_id() div {fan_in}) AS _merger"
        )
        df = keyed_df.repartitionById(n_tasks, "_merger").drop("_merger")
    return df.orderBy(sort_columns).limit(limit)


def top_rows_with_index(
    df: DataFrame, order_by: Sequence[str], limit: int, name: str
) -> DataFrame:
    """Return `top_rows` with a zero-based row index."""
    if limit > MAX_LISTED_ROWS:
        return with_row_index(df, order_by, name).filter(col(name) < limit)
    entry = f"struct(struct({_column_list_sql(order_by)}) AS key, struct(*) AS content)"
    array_df = top_rows(df, order_by, limit).selectExpr(
        f"sort_array(collect_list({entry})) AS rows"
    )
    indexed_df = array_df.selectExpr("posexplode(rows) AS (place, entry)")
    return indexed_df.selectExpr("entry.content.*", f"bigint(place) AS {quoted(name)}")


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))
