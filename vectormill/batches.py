"""Scans that aggregate a table into a small result, such as a gradient or cluster totals.

Each task reduces its own Arrow batches and emits one partial aggregate, so input rows are never
shuffled and key skew has no effect.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from vectormill.frames import persisted, partition_count

BatchStream = Iterator[pa.RecordBatch]

# Maximum number of partial aggregate values to collect directly. Above it, Spark merges them first.
MAX_COLLECTED_PARTIALS = 250_000

# Target size of a serialized batch, small enough to stay in the CPU cache during processing.
PACKED_BYTES = 1 << 18


@dataclass(frozen=True)
class Batches:
    """A DataFrame processed as Arrow batches. `Batches(df)` rereads `df` on every scan."""

    table: DataFrame
    packed: bool = False

    @classmethod
    @contextmanager
    def cached(cls, df: DataFrame) -> Iterator[Batches]:
        """Cache `df` as serialized Arrow batches for repeated scans.

        Converting rows to Arrow costs more than an iteration's arithmetic, so it is done once.
        Lineage is preserved, so partitions are recomputed if an executor is lost.
        """
        with persisted(df.mapInArrow(_serialize_batches, "batch binary")) as table:
            yield cls(table, packed=True)

    @cached_property
    def n_tasks(self) -> int:
        return partition_count(self.table)

    def map(
        self, partition_func: Callable[[BatchStream], BatchStream], schema: str
    ) -> DataFrame:
        """Apply `partition_func` to the Arrow batches of each partition."""
        read = _deserialize_batches if self.packed else iter

        def map_partition(batches: BatchStream) -> BatchStream:
            _freeze_worker_gc()
            return partition_func(read(batches))

        return self.table.mapInArrow(map_partition, schema)

    def partials(
        self,
        partition_func: Callable[[BatchStream], BatchStream],
        schema: str,
        size: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> pa.Table:
        """Collect the partial aggregates from `partition_func`, at most `size` values per task.

        With many tasks, `merge` first reduces them in Spark to at most `size` values in total.
        """
        partials_df = self.map(partition_func, schema)
        if self.n_tasks * size > MAX_COLLECTED_PARTIALS:
            # Two-level tree aggregation: each task writes one shuffle block, not one per reducer.
            keyed_df = partials_df.withColumn("_task", spark_partition_id())
            partials_df = merge(keyed_df.repartition(math.isqrt(self.n_tasks), "_task"))
        return partials_df.toArrow()

    def sum(
        self, func: Callable[[pa.RecordBatch], np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Apply `func` to each batch and sum the resulting arrays of the given shape."""
        size = math.prod(shape)

        def sum_partition(batches: BatchStream) -> BatchStream:
            total = sum(map(func, batches), np.zeros(shape))
            yield pa.record_batch({"slot": np.arange(size), "value": total.ravel()})

        def sum_by_slot(partials_df: DataFrame) -> DataFrame:
            return partials_df.groupBy("slot").agg(F.sum("value").alias("value"))

        partial_sums = self.partials(
            sum_partition, "slot bigint, value double", size, sum_by_slot
        )
        total = np.zeros(size)
        np.add.at(
            total, partial_sums["slot"].to_numpy(), partial_sums["value"].to_numpy()
        )
        return total.reshape(shape)


def _freeze_worker_gc() -> None:
    """Exclude imported modules from garbage collection, once per Python worker.

    Spark runs the garbage collector after every task. Traversing NumPy, pandas and Arrow objects
    each time would take longer than a short task itself.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _serialize_batches(batches: BatchStream) -> BatchStream:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            rows_per_slice = max(1, PACKED_BYTES * len(batch) // max(1, batch.nbytes))
            writer.write_table(pa.table(batch), rows_per_slice)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: BatchStream) -> BatchStream:
    for batch in batches:
        for serialized in batch["batch"]:
            yield from pa.ipc.open_stream(serialized.as_buffer())
