"""Batch and streaming readers for Parquet tables with an explicit schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from vectormill import storage
from vectormill.frames import task_slots

# Spark's minimum file split size for a scan task. Row groups are never split across tasks.
SCAN_BYTES_PER_TASK = 4 << 20

# Cap the micro-batch size per core so that little work is lost if a stream stops mid-backlog.
BATCH_BYTES_PER_TASK = 1 << 30


def read_table(
    spark: SparkSession, path: str, schema: str, bytes_per_task: int | None = None
) -> DataFrame:
    """Read a Parquet table. Set `bytes_per_task` when downstream per-row work is expensive.

    If set, a table too small for its scan to use all task slots is repartitioned by `id`, targeting
    at least `bytes_per_task` per partition. Larger tables are never repartitioned.
    """
    df = spark.read.schema(schema).parquet(path)
    if bytes_per_task is None or not storage.exists(spark, path):
        return df
    size_bytes = storage.size_in_bytes(spark, path)
    n_slots = task_slots(spark)
    n_partitions = min(n_slots, size_bytes // bytes_per_task)
    if n_partitions > 1 and size_bytes <= (n_slots - 1) * SCAN_BYTES_PER_TASK:
        return df.repartition(n_partitions, "id")
    return df


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder. A path to a single file yields one micro-batch."""
    if storage.is_file(spark, path):
        # The streaming file source only accepts folders and glob patterns.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, "{" + file_name + "}")
    return create_stream_reader(spark, max_files_per_batch).schema(schema).parquet(path)


def create_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by file count if given, otherwise by bytes."""
    if max_files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger", task_slots(spark) * BATCH_BYTES_PER_TASK
    )
